"""Built-in jobs. Each takes a SparkSession and the directory of input tables and returns a DataFrame.

Jobs that write tables also take an ``output`` directory, which defaults to a new one under the shared directory.
"""
