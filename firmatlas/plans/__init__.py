"""Predefined jobs that run on a directory of input tables.

Each job takes a SparkSession and a data directory laid out as :class:`firmatlas.sources.tables.Tables`
describes, and returns a DataFrame. Jobs that write output also accept an ``output_dir``, which defaults
to a scratch directory that lasts for the lifetime of the application. ``sql/`` contains the equivalent
plain SQL queries that the jobs are tested against.
"""
