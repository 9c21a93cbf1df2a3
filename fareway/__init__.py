"""fareway: trip-data ELT, reporting, quality checks, streaming and models on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``fareway.sources``   - typed file scans, monthly file sets, API page tables, recorded topics
* ``fareway.functions`` - Column expressions (row hashes, labels, durations, JSON codecs, names)
* ``fareway.operators`` - reusable relational, window, load-strategy, check, nesting and model steps
* ``fareway.streaming`` - Structured Streaming jobs over ride-message topics
* ``fareway.plans``     - the finished jobs and reports, each ``(spark, data_dir, ...) -> DataFrame``
"""

__all__ = ["session"]
