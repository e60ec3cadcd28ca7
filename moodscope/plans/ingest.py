"""From a delivery of raw phone files to the participant-day features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodscope.plans.common import new_output, tables, write_output
from moodscope.plans.features import build_features, wide_features, write_feature_tables
from moodscope.sources.phone import phone_records, study_tables
from moodscope.sources.store import write_tables


def ingest_phone_files(spark: SparkSession, files: DataFrame, participants: DataFrame, study_dir: str) -> None:
    """Write a study folder, one table per file kind and the roster, from files (path, content).

    Every file is read once; a rerun overwrites the folder's tables.  Records are written
    as they come: a folder for each kind would make every task sort all of its records.
    """
    records = write_output(spark, study_dir, "phone_records", phone_records(files))
    found = study_tables(records) | {"participants": participants}
    write_tables({name: (df, f"{study_dir}/{name}.parquet") for name, df in found.items()})


def study_from_raw_files(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Build the study from the delivered phone files, then its feature tables side by side."""
    t = tables(spark, base_dir)
    study_dir = new_output(spark, base_dir, "raw_study")
    ingest_phone_files(spark, spark.read.parquet(t.path("raw_files")), t.participants, study_dir)
    written = write_feature_tables(spark, study_dir, build_features(spark, study_dir, salt), salt)
    return wide_features(written, [(written["dark"], ["dark_hours"]), (written["conversation"], ["conversation_hours"])])
