"""Entry points for running each job and report against an extract.

Each function takes a SparkSession and the extract directory and returns a DataFrame. Jobs that
write tables use a new directory under `spark.checkpoint.dir` and return the output read back from
it; the extract is never modified. Each module has a `<module>_sql` counterpart with equivalent
DuckDB queries, and the tests compare their results.
"""
