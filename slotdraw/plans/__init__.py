"""Batch jobs. Each takes a SparkSession and the directory containing the input tables, and returns a DataFrame.

Jobs that write output also take ``output_dir`` (see ``sources.outputs``).
"""
