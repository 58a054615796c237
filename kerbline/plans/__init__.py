"""Named queries: each takes a Spark session and a data directory and returns a DataFrame.

Plans only wire tables to the library's operators and jobs. Plans that write output also accept a
``target`` directory, which defaults to a new directory under ``spark.checkpoint.dir``. The data
directory itself is never modified.
"""
