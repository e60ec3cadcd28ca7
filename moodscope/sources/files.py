"""Daily news archives, which come as zipped tab-separated files, and CSV exports."""

from __future__ import annotations

import io
import itertools
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.sources.tables import ARCHIVE_COLUMNS


_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("file_date", T.DateType()), T.StructField("loaded", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ARCHIVE_COLUMNS]
)
ARCHIVE_NAME = r"^(\d{8})\.export\.CSV\.zip$"
_DAMAGED = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError)


def _archive_lines(content: bytes) -> Iterator[str]:
    """Lines of an archive's first member, unpacked as they are read; raises on any damage."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if not archive.namelist():
            return
        with archive.open(archive.infolist()[0]) as member:
            for line in io.TextIOWrapper(member, "utf-8", newline="\n"):
                yield line.rstrip("\n")


def _is_whole(content: bytes) -> bool:
    """Whether an archive unpacks intact, has lines, and none of them has too many fields."""
    n = 0
    try:
        for line in _archive_lines(content):
            if line.count("\t") >= len(ARCHIVE_COLUMNS):
                return False
            n += 1
    except _DAMAGED:
        return False
    return n > 0


def _unzip_archives(batches: Iterator[pd.DataFrame], chunk_rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Lines of the whole archives in bounded chunks, and one row without fields for each other archive."""
    names = _ARCHIVE_SCHEMA.fieldNames()
    for files in batches:
        for path, day, content in zip(files["path"], files["file_date"], files["content"]):
            if not _is_whole(content):
                yield pd.DataFrame([(path, day, 0, *[None] * len(ARCHIVE_COLUMNS))], columns=names)
                continue
            lines = _archive_lines(content)
            while chunk := list(itertools.islice(lines, chunk_rows)):
                fields = ([x or None for x in line.split("\t")] for line in chunk)
                yield pd.DataFrame([(path, day, 1, *f, *[None] * (len(ARCHIVE_COLUMNS) - len(f))) for f in fields], columns=names, dtype=object)


def unpack_event_archives(files: DataFrame, start=None, end=None) -> DataFrame:
    """Lines of daily event archives, each archive whole or not at all.

    files has path and content.  Archives are chosen by the day in their name.
    Gives path, file_date, loaded and the 58 text columns: a row for each line
    with loaded 1, or a single row with loaded 0 for an archive that is damaged,
    empty or holds a line with too many fields.
    """
    name = F.element_at(F.split("path", "/"), -1)
    day = F.try_to_date(F.regexp_extract(name, ARCHIVE_NAME, 1), "yyyyMMdd")
    named = files.where(name.rlike(ARCHIVE_NAME)).select("path", day.alias("file_date"), "content")
    if start is not None:
        named = named.where(F.col("file_date") >= F.lit(start))
    if end is not None:
        named = named.where(F.col("file_date") <= F.lit(end))
    return named.mapInPandas(_unzip_archives, _ARCHIVE_SCHEMA)


def read_event_archives(spark: SparkSession, path_glob: str, start=None, end=None) -> DataFrame:
    """The lines of a folder of ``yyyyMMdd.export.CSV.zip`` archives as 58 text columns plus ``file_date``.

    Files outside the days are not opened.  Damaged archives are left out whole;
    :func:`unpack_event_archives` reports them.  A zip can't be split, so
    parallelism is across archives.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path_glob)
    day = F.substring("_metadata.file_name", 1, 8)
    if start is not None:
        files = files.where(day >= F.date_format(F.lit(start).cast("date"), "yyyyMMdd"))
    if end is not None:
        files = files.where(day <= F.date_format(F.lit(end).cast("date"), "yyyyMMdd"))
    return unpack_event_archives(files.select("path", "content"), start, end).where("loaded = 1").select(*ARCHIVE_COLUMNS, "file_date")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite a folder of headed CSV files; text holding commas, quotes or line breaks is quoted."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Stands for "no value" while parsing exports; never written itself.
NULL_MARKER = "\u0000"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_table` back with the given schema.

    Empty unquoted fields read as null and ``""`` as empty text, so both
    survive a round trip: the reader's null marker is set to a control
    character no exported field holds, which makes the parser report unquoted
    empty fields by that marker (read as null) and quoted ones as ``""``.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", NULL_MARKER)
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )


def csv_round_trip(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, read it back and compare as multisets: one summary row."""
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.schema)
    sides = df.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(-1)))
    rows = sides.groupBy(*df.columns).agg(F.sum("_side").alias("_more"), F.count_if(F.col("_side") == 1).alias("_written"), F.count_if(F.col("_side") == -1).alias("_read"))
    return rows.agg(F.coalesce(F.sum("_written"), F.lit(0)).alias("n_written"), F.coalesce(F.sum("_read"), F.lit(0)).alias("n_read"), (F.count_if(F.col("_more") != 0) == 0).alias("equal")).select(
        F.lit(name).alias("table_name"), "n_written", "n_read", "equal")
