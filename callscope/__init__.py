"""Call-centre recording manifests and audits on Spark.

The package turns a dialer's call detail records and recording log into the
day-by-day recording manifests that downstream recipients load, and into the
audits that explain why a call or a recording is missing from them.

Layout:

- ``sources``   declared input schemas, Parquet and JDBC scans, schema checks
- ``functions`` column expressions (durations, timestamps, ids, paths)
- ``operators`` relational building blocks (day filters, pairing, lookups,
                fan-out weights, one-row-per-key reductions)
- ``plans``     the reports and audits, each a lazy DataFrame
- ``sinks``     the CSV manifest writer and the day-partitioned table writer
- ``streaming`` continuous versions of the manifests and counters
- ``jobs``      one entry point per report taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
