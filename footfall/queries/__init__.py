"""Named jobs and reports, each taking a Spark session and a directory of input tables.

Queries that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Any other keyword arguments are query-specific parameters.
"""
