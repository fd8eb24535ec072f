"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

The directory holds the tables in ``shelfrank.schemas.TABLE_SCHEMAS`` as ``NAME.parquet``. Queries that write
output use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the
matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the two.
"""
