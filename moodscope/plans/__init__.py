"""Runnable jobs: each takes a SparkSession and the folder of study tables.

Every job reads the study tables (or tables Spark derived from them), runs
the operators, writes its outputs where its description says so, and
returns a DataFrame of its result.
"""
