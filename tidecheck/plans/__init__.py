"""Batch jobs, grouped by pipeline stage.

Every job takes a Spark session and a data directory and returns a DataFrame. Jobs that write output
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A
``.sql`` file next to a job is a plain SQL reference implementation that the job is tested against.
"""
