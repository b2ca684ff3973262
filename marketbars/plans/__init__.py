"""End-to-end jobs.  Each takes a SparkSession and a folder of Parquet tables
(``bhav_rows``, ``bar_history``, ``import_ledger``, ``stock_master``,
``predictions``, ``day_archives``) and returns a DataFrame.  Jobs that write
put their output in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back."""
