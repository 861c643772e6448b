"""Entry points for every job and report: `query(spark, tables_dir)` runs on a tables directory and returns the result.

Queries that publish output write to a new directory under `spark.checkpoint.dir`. To set the output path or any other
parameter, call the underlying function in `plans`, `reports`, `streaming` or `learning` directly.
"""
