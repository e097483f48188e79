"""Predefined queries over a directory of Parquet tables. Each is a function of ``(spark, data_dir)``.

Queries call the operators and jobs with preset parameters and write any output to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, ``sql/`` holds the equivalent statement.
"""
