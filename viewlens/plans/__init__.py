"""Runnable jobs over a dataset folder.

Each job has the form ``job(spark, root, **params)``: it reads the input tables
of ``root`` with their declared schemas, applies operators and returns a
DataFrame; report jobs also write their keyed table to the report store.
Parameters default to the span of the view log in ``viewlens.defaults``.

Where a job's result can be stated in SQL, the module that holds it also holds
that statement as a constant named after what it computes; the tests run it in
DuckDB over the same Parquet files and compare.
"""
