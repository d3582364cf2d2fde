"""End-to-end jobs: each takes ``(spark, data_dir)``, reads the stored tables
under ``data_dir`` and returns the result DataFrame."""
