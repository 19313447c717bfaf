"""End-to-end jobs: each takes a Spark session and the folder of stored tables.

These wire operators to the stored tables with their business parameters.
Jobs that must persist results write under the session's shared checkpoint
folder (``spark.checkpoint.dir``), one fresh sub-folder per run.
"""
