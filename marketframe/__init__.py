"""marketframe: a PySpark refinery for exchange rates and market prices.

Raw rate documents and price downloads are landed as files, loaded into raw
tables, cleaned into keyed tables (one rate per currency and day, one price
per asset and day) and joined into an analysis table that carries the asset
prices forward along each currency's history.  Every step is a
DataFrame -> DataFrame function built from Spark built-ins; jobs compose
them and store results as Parquet tables.

Sub-packages:

* ``functions`` -- column expressions (date parsing, payload checks, maps).
* ``sources``   -- file scans, landing writers and the Parquet table store.
* ``operators`` -- DataFrame operators (normalize, deduplicate, pivot, join,
  fill, merge, analytics, quality checks).
* ``plans``     -- jobs and named queries composed from the operators.
* ``streaming`` -- Structured Streaming forms of the loading jobs.
"""

__version__ = "0.1.0"
