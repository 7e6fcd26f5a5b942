"""Ready-made jobs over a data folder.

Every job is a function ``job(spark, data_dir, **parameters)`` that reads the
tables it needs from ``data_dir`` (one Parquet dataset per table) and returns
a lazy DataFrame.  Jobs that also store tables write them under the session's
shared folder (see :mod:`shoplens.session`).  Where a job's result can be
stated in plain SQL, the module keeps that SQL beside the job as a constant
named for what it computes; the test suite runs it in DuckDB over the same
tables and compares.
"""
