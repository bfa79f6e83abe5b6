"""Job entry points. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write outputs also take ``output_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir`` and log its path.
"""
