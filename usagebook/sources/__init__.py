"""Sources and sinks: explicit schemas, stored tables, snapshot listings, appends."""
