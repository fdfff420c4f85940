"""Batch jobs.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write tables, models or
reports accept an `output` directory, which defaults to temporary storage kept for the lifetime of the application.

Some modules have a companion `_sql` module with DuckDB reference queries. The tests compare job output against them.
"""
