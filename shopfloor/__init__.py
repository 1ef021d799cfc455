"""shopfloor: supermarket back-office data jobs on Apache Spark.

The package turns the routines of a store back office (quarterly VAT,
cold-chain audits, price history, shelf allocation, stock admission,
loyalty points, staff and payroll upkeep, data-quality rules and
row-level governance) into set-based Spark jobs.

Layout:

* ``sources``   declared table schemas, scans, text loaders and sinks.
* ``functions`` reusable column expressions and join helpers.
* ``operators`` pure DataFrame-in, DataFrame-out transforms.
* ``plans``     runnable jobs ``(spark, data_dir)`` that read the store
  tables, apply operators and write their outputs.
* ``streaming`` Structured Streaming versions of the recurring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
