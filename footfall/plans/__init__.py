"""Predefined queries over a directory of the shop's tables. Each is a function taking ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query holds the equivalent DuckDB SQL,
and the tests compare the two.
"""
