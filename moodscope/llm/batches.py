"""Streaming documents through Python tasks in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from moodscope.llm.shared import settled

#: Rows turned into Python objects at a time, and bytes of output held before a batch is sent on.
SLICE_ROWS = 512
SEND_BYTES = 4 << 20

#: A missing document id sorts after every other one.
NO_ID = (1 << 63) - 1


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """Columns key (NO_ID for a null id), text (UTF-8 bytes, empty for null) and others."""
    return docs.select(
        F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("key"),
        F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text"),
        *others,
    )


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds _number, which tells texts apart that share an id or have none.

    Numbers follow the order of ids, null last.  Where no two different texts share
    an id, they are the ids themselves.
    """
    key, text = F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)), F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    known = docs.withColumns({"_key": key, "_digest": F.sha2(text, 256)})
    shared = known.groupBy("_key").agg((F.min("_digest") < F.max("_digest")).alias("shared"))
    if not shared.agg(F.bool_or("shared")).first()[0]:
        return docs.withColumn("_number", docs[id_col].cast("long"))
    pairs = known.select("_key", "_digest").distinct().repartitionByRange("_key", "_digest").sortWithinPartitions("_key", "_digest")
    numbers = settled(pairs.withColumn("_number", F.monotonically_increasing_id()))
    return known.join(numbers, ["_key", "_digest"]).drop("_key", "_digest")


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[[Iterator[tuple]], Iterable[tuple]]]) -> DataFrame:
    """Rows of `schema` from a generator over the input rows as tuples.

    start() runs once in each task and returns the generator function.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(at, SLICE_ROWS)
                    yield from zip(*(c.to_pylist() for c in part.columns), strict=True)

        held: list[tuple] = []
        size = 0
        for row in start()(rows()):
            held.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, bytes | str | list))
            if size > SEND_BYTES:
                yield _batch(held, arrow)
                held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, kind)


def map_arrays(df: DataFrame, schema: str, start: Callable[[], Callable[[Iterator[tuple]], Iterable[tuple]]]) -> DataFrame:
    """As map_rows, but the generator yields NumPy columns: a tuple of equally long arrays each time."""
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    yield from zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns), strict=True)

        held: list[tuple] = []
        size = 0
        for columns in start()(rows()):
            held.append(columns)
            size += len(columns[0])
            if size > SEND_BYTES // 32:
                yield _joined(held, arrow)
                held, size = [], 0
        if held:
            yield _joined(held, arrow)

    return df.mapInArrow(run, kind)


def _joined(parts: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = (np.concatenate(c) for c in zip(*parts, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def restored_id(column: str = "key") -> F.Column:
    """The document id of a key: null for NO_ID."""
    return F.when(F.col(column) != NO_ID, F.col(column))
