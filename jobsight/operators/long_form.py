"""Tables of different shapes as one long table, so that their numbers can be compared or checked."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from jobsight.operators.geography import GEO_LEVELS

KEY_TYPES = {
    "period": "date",
    "geo_level": "string",
    "state": "string",
    "city": "string",
    "zip": "string",
    "month": "date",
    "ymd_open": "date",
    "onet_norm": "string",
    "category_type": "string",
    "category": "string",
}

# Columns that hold a category of the kind they are named for.
CATEGORY_COLUMNS = ["stem_group", "job_zone", "education"]

# Columns that say what kind of category the column ``value`` holds.
KIND_COLUMNS = ["credential", "dimension"]


def _keys_of(table: DataFrame) -> dict[str, Column]:
    found = {c: F.col(c) for c in table.columns if c in KEY_TYPES}
    for column in table.columns:
        if column in CATEGORY_COLUMNS:
            found |= {"category_type": F.lit(column), "category": F.col(column)}
        elif column in KIND_COLUMNS:
            found |= {"category_type": F.col(column), "category": F.col("value")}
        elif column == "geo":
            found |= {level: F.when(F.col("geo_level") == level, F.col("geo")) for level in GEO_LEVELS}
    return found


def measures(name: str, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per row and numeric column: ``table``, the ``keys``, ``measure`` and ``value``.

    Keys that the table lacks are null.
    """
    found = _keys_of(table)
    numbers = [f.name for f in table.schema if isinstance(f.dataType, NumericType)]
    held = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    return table.select(
        F.lit(name).alias("table"),
        *[found.get(k, F.lit(None)).cast(KEY_TYPES[k]).alias(k) for k in keys],
        F.inline(held),
    )


def long_form(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """The ``measures`` of all ``tables``, told apart by their names."""
    return reduce(DataFrame.unionByName, [measures(name, table, keys) for name, table in tables.items()])
