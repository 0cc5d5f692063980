"""Entry points for every job and report, as functions of ``(spark, data_dir)`` that run on a folder of input tables.

Jobs that write output accept a ``target`` folder. If it is omitted, they use scratch storage that lasts until the
application exits. ``sql/`` reimplements the queries with exact results in DuckDB as an independent test.
"""
