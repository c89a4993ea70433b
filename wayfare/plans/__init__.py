"""Named jobs. Each takes ``(spark, data_dir)``, reads the input tables of
``data_dir`` and returns the result as a DataFrame, without collecting it.

Where a result can be stated in SQL, the module keeps that statement beside the
job as a ``*_SQL`` constant; it runs in DuckDB over the same Parquet tables and
serves as an independent check of the job.
"""
