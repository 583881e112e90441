"""Built-in jobs that run on a folder of input tables.

Each job takes a Spark session and the input folder, and returns a DataFrame. Jobs that write output
accept ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Time-dependent
jobs accept ``now``, which defaults to a fixed timestamp so that runs are reproducible.
"""
