"""Usage metering, pricing, ledger and chargeback reports on Spark.

The package turns hourly inventory snapshots of a cloud platform's apps and
service instances into usage measurements, prices them in exact integer
microcredits, posts monthly totals to a double-entry ledger and reports cost
along the organisation / space / resource hierarchy.

Layout:

* ``sources``   - explicit schemas, table loading, snapshot scans, sinks.
* ``functions`` - reusable Column expressions (slugs, paths, periods, money).
* ``operators`` - DataFrame -> DataFrame jobs (meters, recording, pricing,
  ledger, hierarchy, reports, catalog maintenance, data quality).
* ``plans``     - end-to-end jobs that load the stored tables from a folder,
  run operators with their business parameters and write results.
* ``streaming`` - Structured Streaming forms of the metering and recording jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
