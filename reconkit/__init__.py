"""reconkit: transaction reconciliation on Apache Spark.

Matches internal ledger bookings against external statement lines, classifies
breaks, tracks their lifecycle, checks data quality and produces the reporting
views, worklists, control counts and CSV extracts a reconciliation team needs.

Layout:

* ``reconkit.sources``   typed table scans, statement-line de-duplication, CSV extracts
* ``reconkit.functions`` reusable Column expressions (aging, reference status, ...)
* ``reconkit.operators`` DataFrame -> DataFrame operators (matching, reports, checks)
* ``reconkit.plans``     end-to-end jobs that take ``(spark, data_dir)``
* ``reconkit.streaming`` Structured Streaming jobs over statement lines and results
"""

__version__ = "0.1.0"
