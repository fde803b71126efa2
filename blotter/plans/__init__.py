"""Ready-to-run jobs that read from a data directory.

A job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write tables also
take a `target` directory, which defaults to a new directory under `spark.checkpoint.dir`.
"""
