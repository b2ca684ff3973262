"""marketbars: end-of-day equity bar processing on Apache Spark.

The package turns landed daily exchange files into one typed table of price
bars, loads them into a history exactly once, derives daily metrics and
technical indicators, and scores user-supplied predictions.  Every step is a
DataFrame transform so that Catalyst plans the work and Spark distributes it.

Sub-packages:

* ``functions`` - Column expressions (CSV cell splitting, dates, metrics).
* ``sources``   - Readers: landed CSV lines, zipped downloads, stored tables.
* ``operators`` - DataFrame-to-DataFrame transforms (filters, rankings,
  indicators, incremental-load decisions, reports).
* ``sinks``     - Writers: clean CSV files, history tables, ledgers.
* ``plans``     - End-to-end jobs that read a folder of tables and return a
  DataFrame; one job per published query.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
