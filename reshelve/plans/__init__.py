"""Batch job definitions.

Each job takes a SparkSession and a delivery directory and returns its result as a DataFrame. Jobs that write output
also take an ``out_dir``, and jobs that depend on the library being migrated take a ``site``.
"""
