"""Where jobs write their tables, and how they write them.

Outputs go under a shared folder: ``spark.moodscope.outputDir`` when set,
else ``<spark.checkpoint.dir>/moodscope``.  Only a local-mode session with
neither setting gets a fresh temporary folder, so a cluster job never writes
to a machine-local path.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.moodscope.outputDir"
_local_roots: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one only in local mode."""
    cp = spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        return cp.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running moodscope jobs")
    root = _local_roots.get(sc.applicationId)
    if root is None:
        root = tempfile.mkdtemp(prefix="moodscope-")
        _local_roots[sc.applicationId] = root
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root + "/rdd")
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the job output root."""
    root = spark.conf.get(OUTPUT_CONF, None) or checkpoint_dir(spark) + "/moodscope"
    return "/".join([root.rstrip("/"), *parts])


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a lazy scan of what was written.

    A partitioned write first rebalances rows on the partition column:
    adaptive execution then splits a partition value that holds a large share
    of the rows across several tasks and merges small ones, so no single task
    writes a hot day and small days do not scatter into many tiny files.
    """
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(jobs: dict[str, tuple[DataFrame, str]], max_parallel: int = 6) -> dict[str, DataFrame]:
    """Write several independent tables at once; returns a scan of each by name.

    Each write is its own Spark job; submitting them from threads lets the
    scheduler run their stages side by side when one job alone cannot fill
    the cluster (a small table, a file that splits into few tasks).
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(jobs)))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return False
        raise
