"""Counts and posting-age statistics by place, for all geography levels at once.

A place is a state, a (state, city) pair or a (state, ZIP) pair.  Rather than
one pass per level, every row is expanded into one row per level it has a
complete key for, and a single aggregation groups by ``geo_level`` and the
place columns.  Partial aggregation runs before the shuffle, so the shuffle
carries one row per place and partition, whatever the skew of the input.

Zero-filled cells (place x category) come from a pivot over the known
category list, then an unpivot back to long form: one aggregation, no cross
join of places with categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEO_LEVELS = ("state", "city", "zip")

# Place columns that make up each level's key.
LEVEL_KEYS = {"state": ("state",), "city": ("state", "city"), "zip": ("state", "zip")}

PLACE_COLUMNS = ["geo_level", "state", "city", "zip"]


def _check_levels(levels: Sequence[str]) -> None:
    bad = [lv for lv in levels if lv not in GEO_LEVELS]
    if bad:
        raise ValueError(f"unknown geography level(s) {bad}; use state, city or zip")


def age_stats(df: DataFrame, keys: Sequence[str], age: str = "post_age") -> DataFrame:
    """``rows``, ``aged_rows`` (rows with an age), exact ``median`` and ``mean`` age per key group.

    Rows are counted per age first, in a plain hash aggregation that shrinks
    the data before the shuffle; the median is taken over those counts.
    """
    counts = df.groupBy(*keys, F.col(age).alias("_age")).agg(F.count(F.lit(1)).alias("_n"))
    aged = F.sum(F.when(F.col("_age").isNotNull(), F.col("_n")))
    return counts.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.coalesce(aged, F.lit(0)).alias("aged_rows"),
        F.percentile("_age", 0.5, F.col("_n")).alias("median"),
        (F.sum(F.col("_age") * F.col("_n")) / aged).alias("mean"),
    )


def explode_levels(df: DataFrame, levels: Sequence[str] = GEO_LEVELS) -> DataFrame:
    """One row per input row and level whose key is complete.

    Adds ``geo_level``; ``state``, ``city`` and ``zip`` hold the level's key
    and null for columns outside it.
    """
    _check_levels(levels)
    entries = []
    for level in levels:
        keys = LEVEL_KEYS[level]
        entries.append(
            F.struct(
                F.lit(level).alias("geo_level"),
                *[
                    (F.col(c) if c in keys else F.lit(None).cast("string")).alias(c)
                    for c in ("state", "city", "zip")
                ],
            )
        )
    complete = {
        level: F.col("state").isNotNull()
        & (F.col(LEVEL_KEYS[level][-1]).isNotNull())
        for level in levels
    }
    # Only keep entries whose key is complete before exploding.
    kept = [F.when(complete[lv], e) for lv, e in zip(levels, entries)]
    rest = [c for c in df.columns if c not in ("state", "city", "zip")]
    return (
        df.select(*rest, F.explode(F.filter(F.array(*kept), lambda e: e.isNotNull())).alias("_p"))
        .select(*rest, "_p.*")
    )


def explode_geo(df: DataFrame, levels: Sequence[str] = GEO_LEVELS) -> DataFrame:
    """One row per input row and level with a non-null value, as ``geo``.

    ``geo`` is the state, the city or the ZIP alone; city and ZIP do not
    include the state, so one city name in two states is one place.
    """
    _check_levels(levels)
    kept = [
        F.when(F.col(lv).isNotNull(), F.struct(F.lit(lv).alias("geo_level"), F.col(lv).alias("geo")))
        for lv in levels
    ]
    rest = [c for c in df.columns if c not in ("state", "city", "zip")]
    return (
        df.select(*rest, F.explode(F.filter(F.array(*kept), lambda e: e.isNotNull())).alias("_p"))
        .select(*rest, "_p.*")
    )


def every_category(
    cells: DataFrame,
    keys: Sequence[str],
    category: str,
    categories: Sequence[str],
    fields: dict[str, str],
    fill: Column,
) -> DataFrame:
    """One row per key group and listed category, from cells that exist.

    ``fields`` names the source column of each output column; a missing or null
    cell becomes ``fill``.  Categories stay values, so any text may be one.
    """
    held = F.struct(*[F.col(source).alias(out) for out, source in fields.items()])
    by_key = cells.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(category), held))).alias("held")
    )

    def row(value: Column) -> Column:
        cell = F.try_element_at("held", value)
        return F.struct(value.alias(category), *[F.coalesce(cell[out], fill).alias(out) for out in fields])

    listed = F.array(*[F.lit(value) for value in categories]).cast("array<string>")
    return by_key.select(*keys, F.inline(F.transform(listed, row)))


def category_columns(table: DataFrame, keys: Sequence[str], category: str, categories: Sequence[str]) -> DataFrame:
    """A zero-filled table (``zero_filled_counts``) with one column per category (the report form).

    Columns are filled by position, so any text may name one.
    """
    place = F.array_position(F.array(*[F.lit(value) for value in categories]).cast("array<string>"), F.col(category))
    counts = table.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "postings"))).alias("_counts"))
    return counts.select(*keys, *[F.col("_counts")[i]["postings"].alias(value) for i, value in enumerate(categories)])


def zero_filled_counts(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    categories: Sequence[str],
    out: str = "postings",
) -> DataFrame:
    """Rows per key group and category, with every category present (0 if none).

    Only key groups with at least one row of a listed category appear.
    """
    rows = df.filter(F.col(category).isin(list(categories)))
    cells = rows.groupBy(*keys, category).agg(F.count(F.lit(1)).alias("rows"))
    return every_category(cells, keys, category, categories, {out: "rows"}, F.lit(0).cast("bigint"))


def zero_filled_age_stats(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    categories: Sequence[str],
    age: str = "post_age",
) -> DataFrame:
    """Exact median and mean of ``age`` per key group and category, 0 when empty."""
    rows = df.filter(F.col(category).isin(list(categories)) & F.col(age).isNotNull())
    cells = age_stats(rows, [*keys, category], age)
    return every_category(cells, keys, category, categories, _AGE_FIELDS, F.lit(0.0))


_AGE_FIELDS = {"median_post_age": "median", "mean_post_age": "mean"}


def category_cells(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    categories: Sequence[str],
    age: str = "post_age",
) -> DataFrame:
    """One row per key group and listed category: ``rows``, ``aged_rows``
    (rows with an age), and the exact ``median`` and ``mean`` age.

    A single aggregation over row-level data from which both the zero-filled
    counts and the zero-filled age statistics can be read
    (``counts_from_cells``, ``age_stats_from_cells``).
    """
    return age_stats(df.filter(F.col(category).isin(list(categories))), [*keys, category], age)


def counts_from_cells(
    cells: DataFrame, keys: Sequence[str], category: str, categories: Sequence[str], out: str = "postings"
) -> DataFrame:
    """``zero_filled_counts`` read from ``category_cells``."""
    return every_category(cells, keys, category, categories, {out: "rows"}, F.lit(0).cast("bigint"))


def age_stats_from_cells(
    cells: DataFrame, keys: Sequence[str], category: str, categories: Sequence[str]
) -> DataFrame:
    """``zero_filled_age_stats`` read from ``category_cells``."""
    aged = cells.filter(F.col("aged_rows") > 0)
    return every_category(aged, keys, category, categories, _AGE_FIELDS, F.lit(0.0))


def geo_postings(cohort: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """``postings_seen`` per place at every level."""
    keys = [*by, *PLACE_COLUMNS]
    return explode_levels(cohort).groupBy(*keys).agg(F.count(F.lit(1)).alias("postings_seen"))


def geo_category_counts(
    rows: DataFrame, category: str, categories: Sequence[str], by: Sequence[str] = ("period",)
) -> DataFrame:
    """Zero-filled counts per place and category, at every level."""
    return zero_filled_counts(explode_levels(rows), [*by, *PLACE_COLUMNS], category, categories)


def geo_category_age_stats(
    rows: DataFrame, category: str, categories: Sequence[str], by: Sequence[str] = ("period",)
) -> DataFrame:
    """Zero-filled median and mean age per place and category, at every level."""
    return zero_filled_age_stats(
        explode_levels(rows), [*by, *PLACE_COLUMNS], category, categories
    )
