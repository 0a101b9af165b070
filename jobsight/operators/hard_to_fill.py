"""Hard-to-fill occupations: long-open expired postings per occupation,
nationally and per place, the top occupation per place, and the map table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.operators.geography import GEO_LEVELS, age_stats, explode_geo
from jobsight.operators.lookups import join_state_fips

AGE_THRESHOLD = 30
MIN_POSTINGS = 10

# Territories left off the state map.
UNMAPPED_TERRITORIES = ["GU", "AS", "VI", "MP"]


def _long_open(aged: DataFrame, age_threshold: int) -> DataFrame:
    # post_age is only set for expired postings, so this also requires expiry.
    return aged.filter(F.col("post_age") >= F.lit(age_threshold))


def _htf_stats(rows: DataFrame, keys: Sequence[str], min_postings: int) -> DataFrame:
    stats = age_stats(rows, keys).filter(F.col("rows") >= F.lit(min_postings))
    return stats.select(
        *keys,
        F.col("rows").alias("hard_to_fill_count"),
        F.col("mean").alias("avg_posting_age"),
        F.col("median").alias("median_posting_age"),
    )


def hard_to_fill(
    aged: DataFrame,
    age_threshold: int = AGE_THRESHOLD,
    min_postings: int = MIN_POSTINGS,
    by: Sequence[str] = ("period",),
) -> DataFrame:
    """Per occupation: count, mean and exact median age of long-open postings."""
    return _htf_stats(_long_open(aged, age_threshold), [*by, "onet_norm"], min_postings)


def hard_to_fill_by_geo(
    aged: DataFrame,
    levels: Sequence[str] = GEO_LEVELS,
    age_threshold: int = AGE_THRESHOLD,
    min_postings: int = MIN_POSTINGS,
    by: Sequence[str] = ("period",),
) -> DataFrame:
    """As ``hard_to_fill`` per place, for the given levels in one aggregation.

    ``geo`` is the state, city or ZIP alone (city and ZIP without state).
    Any level other than state, city or zip raises ``ValueError``.
    """
    rows = explode_geo(_long_open(aged, age_threshold).select(
        *by, "state", "city", "zip", "onet_norm", "post_age"
    ), levels)
    return _htf_stats(rows, [*by, "geo_level", "geo", "onet_norm"], min_postings)


def hard_to_fill_by_state_city(
    aged: DataFrame,
    age_threshold: int = AGE_THRESHOLD,
    min_postings: int = MIN_POSTINGS,
    by: Sequence[str] = ("period",),
) -> DataFrame:
    """As ``hard_to_fill`` per city within its state.

    Equally named cities of two states are two places, and each must reach
    ``min_postings`` by itself.  Rows without a state or city are left out.
    """
    placed = aged.filter(F.col("state").isNotNull() & F.col("city").isNotNull())
    return _htf_stats(_long_open(placed, age_threshold), [*by, "state", "city", "onet_norm"], min_postings)


def top_per_group(
    df: DataFrame, keys: Sequence[str], count_col: str, tie_col: str
) -> DataFrame:
    """The one row with the largest ``count_col`` per key group, ties to the
    smallest ``tie_col``.  The rank filter is applied per partition before
    the shuffle, so only one candidate per group and task moves."""
    order = Window.partitionBy(*keys).orderBy(F.desc(count_col), F.asc(tie_col))
    return df.withColumn("_rn", F.row_number().over(order)).filter("_rn = 1").drop("_rn")


def top_occupation_per_geo(htf_geo: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    return top_per_group(htf_geo, [*by, "geo_level", "geo"], "hard_to_fill_count", "onet_norm")


def htf_map_table(
    top: DataFrame, fips: DataFrame, areas: DataFrame, by: Sequence[str] = ("period",)
) -> DataFrame:
    """Top occupations joined to their map areas; unmatched places dropped.

    States (less GU, AS, VI and MP) match state areas by FIPS code; ZIPs
    match ZIP areas exactly.
    """
    cols = [*by, "area_level", "statefp", "stusps", "zcta5", "onet_norm", "hard_to_fill_count"]
    states = (
        top.filter((F.col("geo_level") == "state") & ~F.col("geo").isin(UNMAPPED_TERRITORIES))
        .withColumnRenamed("geo", "state")
        .transform(lambda d: join_state_fips(d, fips))
        .join(
            areas.filter(F.col("area_level") == "state").withColumnRenamed("statefp", "fips_code"),
            "fips_code",
        )
        .withColumnRenamed("fips_code", "statefp")
        .select(*cols)
    )
    zips = (
        top.filter(F.col("geo_level") == "zip")
        .withColumnRenamed("geo", "zcta5")
        .join(areas.filter(F.col("area_level") == "zip"), "zcta5")
        .select(*cols)
    )
    return states.unionByName(zips)
