"""Builders for small hand-made posting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsight.sources.tables import POSTINGS_SCHEMA


def postings_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A posting table with the declared columns; unnamed columns are null."""
    names = POSTINGS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], POSTINGS_SCHEMA)


def column(df: DataFrame, name: str, order: str = "job_id") -> list:
    return [r[0] for r in df.orderBy(order).select(name).collect()]
