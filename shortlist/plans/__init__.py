"""Named queries that run each job and report against the tables in a data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame; other parameters have defaults.
Unless noted otherwise, a log row is included if it has both ids and its advertiser is active.
Queries never modify the data directory. Those that write use a scratch directory and return
the data read back from it, so they are safe to use as dry runs on production inputs.

Each query is paired with a ``*_SQL`` constant, an independent reference implementation in
DuckDB SQL over the same tables. The tests compare their results.
"""
