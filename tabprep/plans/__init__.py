"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``, reads the named Parquet
tables of ``data_dir`` and returns a DataFrame.  Jobs whose result SQL can state exactly
carry that SQL as a module constant named after what it computes, used by the tests."""
