"""Jobs and reports for each domain, composed from the operators.

Each entry point takes a SparkSession and the source table directory, and returns a DataFrame.
Jobs that write output also take ``output_dir``, which defaults to a new directory in the cluster's
shared storage. Each ``*_sql`` module holds the DuckDB reference queries used to test its sibling.
"""
