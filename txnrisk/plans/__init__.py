"""Batch jobs. Each takes a session and the folder of the source tables, and returns its result.

Jobs that publish something also take ``out_dir``. Without it they write to scratch space that lasts
as long as the application. A module ``<name>_sql`` states the results of ``<name>`` as plain DuckDB
SQL, which the tests hold the jobs to.
"""
