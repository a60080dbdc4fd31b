"""mercantil: a PySpark pipeline for online-marketplace order data.

Raw CSV exports (orders, lines, payments, reviews and five snapshots) are
profiled, landed in a day-partitioned raw layer (Bronze), typed and
deduplicated into Silver with a validity-interval history of order status,
and published as a star schema (Gold) for Spark SQL.  Quality gates between
the layers reject a whole batch on any violation.

Every operator is a function from DataFrames to a DataFrame built only from
built-in Spark SQL expressions, so Catalyst plans it and whole-stage codegen
runs it.
"""

__version__ = "0.1.0"
