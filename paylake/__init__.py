"""paylake: a payments warehouse built from change-data-capture tables on Spark.

The package turns duplicated CDC feeds (customers, payment methods,
transactions, ledger legs, refunds, disputes, fees, mandates, payouts) into
clean staging tables, a double-entry ledger, a star schema, KPI marts,
analytical reports and data-quality checks. Every model is a pure function
from DataFrames to a DataFrame; writing is separate (``paylake.sources.sinks``).

Layout:

* ``paylake.sources``   raw schemas, readers, the JSON envelope parser, sinks
* ``paylake.functions`` column expressions: value maps, keys, dates, ratios
* ``paylake.operators`` reusable DataFrame operators: CDC cleaning, calendar,
  quality checks, incremental upsert
* ``paylake.plans``     the models and reports, wired by ``Warehouse``
* ``paylake.streaming`` continuous staging of transactions
* ``paylake.jobs``      one entry point per published query, taking
  ``(spark, location)`` where ``location`` holds the raw Parquet tables
"""

__version__ = "0.1.0"
