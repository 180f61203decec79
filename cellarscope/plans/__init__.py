"""Jobs and queries on the laboratory's tables, composed from the operators.

A query takes a session and the directory that holds the tables, and returns a DataFrame. A job
also writes tables to a caller-specified output directory; a query that runs a job passes it a new
directory under ``spark.checkpoint.dir``.
"""
