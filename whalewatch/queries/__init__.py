"""Predefined queries using the default configuration, each a function of `(spark, folder)`.

`folder` is a catalog directory with the tables defined in `whalewatch.sources.schemas`. Queries that
write output take a `target` directory, which is overwritten on rerun. If it is omitted, they write
to a new scratch directory under `spark.checkpoint.dir` and log its path.
Each `<area>_sql` module provides equivalent DuckDB SQL, which the tests use as a reference.
"""
