"""Jobs and queries over the input tables.

Each query is a function of ``(spark, tables_dir)`` that reads the tables it
needs from a folder of ``<name>.parquet`` tables and returns a DataFrame; the
DataFrame-level builders beside it (and in :mod:`tarmac.operators`) do the
work and can be reused on any Silver dataset. Most queries keep a reference
SQL statement beside them, a restatement used by the test suite.
"""
