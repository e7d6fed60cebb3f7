"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

The directory holds one Parquet table per input (see ``feedtide.sources.dataset``). Queries that
write tables create a scratch directory in the shared workspace and return the output read back
from it. Where a query can be expressed in SQL, an equivalent DuckDB ``*_SQL`` constant is defined
above it, and the tests check that both return the same result.
"""
