"""Structured Streaming forms of the metering and recording jobs."""
