"""Shared plumbing for jobs: the salt, the tables and output locations."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from moodscope import config as C
from moodscope.sources.store import workspace, write_table
from moodscope.sources.tables import Tables


def resolve_salt(spark: SparkSession, salt: str | None = None) -> str:
    """The pseudonym salt: the argument, else ``spark.moodscope.salt``, else ``MOODSCOPE_SALT``.

    There is no default: with a salt that others know, pseudonyms can be turned back.
    """
    found = salt or spark.conf.get(C.SALT_CONF, None) or os.environ.get(C.SALT_VARIABLE)
    if not found:
        raise ValueError(f"no pseudonym salt: pass salt=, or set {C.SALT_CONF} or the environment variable {C.SALT_VARIABLE}")
    return found


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# Bumped whenever the layout of written tables or stream state changes, so a
# new release never resumes from state written by an incompatible one.
LAYOUT_VERSION = 4


def output_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Output folder for a job over ``base_dir``; studies in different folders never share outputs."""
    # a folder in a remote store is named in full; only a local one depends on the working directory
    place = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:10]
    return workspace(spark, f"study-{tag}-layout{LAYOUT_VERSION}", *parts)


def new_output(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A fresh folder for one run's output of a job table.

    Runs never write over each other, so results of an earlier one stay readable.
    Names sort by time; :func:`current_output` finds the latest that is complete.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return output_path(spark, base_dir, *parts, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def current_output(spark: SparkSession, base_dir: str, *parts: str) -> str | None:
    """The folder of the latest complete run's output of a job table, or None."""
    done = spark._jvm.org.apache.hadoop.fs.Path(output_path(spark, base_dir, *parts, "run-*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((f.getPath().getParent().toString() for f in found), default=None)


def write_output(spark: SparkSession, base_dir: str, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write this run's output of the job table ``name`` and return a scan of it."""
    return write_table(df, new_output(spark, base_dir, name), partition_by)
