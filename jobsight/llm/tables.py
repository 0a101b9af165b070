"""Helpers to run column functions over whole texts and to stage tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from jobsight.llm.words import text_slices
from jobsight.session import new_run_dir


def stage(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    Later steps then start from the written table: executors that are lost do
    not cause earlier steps to run again, and a table used twice is made once.
    """
    folder = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_text_columns(
    rows: DataFrame,
    text: str,
    added: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Append columns that ``compute`` derives from slices of the text column.

    Every input column and row is passed on.  No text is cut: a slice holds a
    few megabytes of whole texts, or a single longer one.
    """
    position = rows.columns.index(text)
    schema = StructType([*rows.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_slices(batch.column(position)):
                part = batch.slice(first, end - first)
                columns = [*part.columns, *compute(part.column(position))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one array of ``values`` per row."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat).cast(kind))
