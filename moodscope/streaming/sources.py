"""Streaming reads of study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path``, usable by file stream sources.

    File stream sources want a folder or a glob; a table stored as a single
    file is matched by turning its last character into a one-letter class.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table (a folder of files or one file), schema taken from the table."""
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(stream_glob(path))
