"""End-to-end jobs. Each job has a DataFrame-level function and a
``name_job(spark, data_dir)`` wrapper that reads the named tables of a data
folder."""
