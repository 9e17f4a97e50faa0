"""Named reports over a directory of retail tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Reports that run a job
give it a new output path in the shared scratch directory. Each ``*_SQL`` constant is the DuckDB
reference query for the report above it, and the tests check that their results match.
"""
