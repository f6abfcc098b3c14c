"""Built-in jobs that run against a data directory.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables use their own
namespace under `spark.checkpoint.dir` and return results read back from those tables.
"""
