"""DataFrame-to-DataFrame jobs. Operators read no paths and write nothing."""
