"""Layered (raw, cleaned and historized, summarized) batch analytics on Apache Spark.

The package turns raw hospital-admission records into typed, cleaned rows,
assigns hashed or readable patient keys, keeps patient history as a Type 2
slowly changing dimension and publishes summary tables.  Every operator is a
plain DataFrame-to-DataFrame function, so Catalyst plans the work and the
same code runs on a laptop or a large cluster.

Subpackages:

* ``strata.functions``  column expressions: strict parsing, name
  normalization, exact money rounding, readable key formatting.
* ``strata.operators``  DataFrame operators: cleaning, quality reports,
  keys, Type 2 history and summary tables.
* ``strata.sources``    reading tables, raw CSV files and stored layers,
  and writing layers safely.
* ``strata.plans``      the runnable jobs and reports, each a function of
  ``(spark, data_dir)``.
* ``strata.streaming``  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
