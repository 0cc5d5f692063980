"""Order analytics on Spark: load CSV snapshots, build a star schema, run data quality checks and generate reports."""

__version__ = "0.1.0"
