"""Analysis jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame;
``data_dir`` holds the input tables as ``<name>.parquet``."""
