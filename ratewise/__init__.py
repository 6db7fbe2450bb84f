"""ratewise: interest-rate and price-index analytics on Spark.

The library turns raw, irregular rate-decision files and report-style price
sheets into compounded monthly and annual indicators over business-day
calendars, loads them into an insert-only star schema, and computes
data-quality checks and time-series statistics for every series of a keyed
table at once.

Sub-packages:

* ``sources``   -- declared schemas, raw-text ingest, HTML/ZIP extraction, sinks
* ``functions`` -- column expressions (parsing, calendar arithmetic, special functions)
* ``operators`` -- DataFrame -> DataFrame building blocks keyed by series
* ``plans``     -- the named jobs and queries built from the operators
* ``streaming`` -- Structured Streaming variants of the ingest and compounding jobs
"""

__version__ = "0.1.0"
