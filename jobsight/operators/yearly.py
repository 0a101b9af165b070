"""Yearly hard-to-fill summary built from the monthly per-state HTF files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.codes import soc_code
from jobsight.functions.numbers import decimal_value
from jobsight.functions.text import strip_ws
from jobsight.operators.lookups import clean_stem_lookup
from jobsight.operators.panels import summary_rows

HTF_SOURCE = "hard_to_fill_signals_state"
STATE_COUNTS_SOURCE = "by_state_postings_seen"
UNCATEGORIZED = "Uncategorized"

YEARLY_COLUMNS = ["state", "onet_norm", "stem_group", "total_htf", "avg_htf"]


def yearly_hard_to_fill(stacked: DataFrame, stem_lookup: DataFrame, year: int) -> DataFrame:
    """Total and mean monthly hard-to-fill counts per state and occupation.

    Counts are first summed per state, occupation and month (over runs and
    rows); ``total_htf`` sums the months and ``avg_htf`` is their mean over
    months present.  ``stem_group`` joins the SOC part of the code to the
    cleaned lookup (a repeated code repeats the row; unmatched is null).
    """
    rows = summary_rows(
        stacked.filter((F.col("source") == HTF_SOURCE) & (F.year("period") == F.lit(year))),
        ["state", "onet_norm", "hard_to_fill_count"],
    ).select(
        strip_ws(F.col("state")).alias("state"),
        strip_ws(F.col("onet_norm")).alias("onet_norm"),
        "period",
        decimal_value(F.col("hard_to_fill_count")).alias("n"),
    )
    monthly = (
        rows.filter(F.col("state").isNotNull() & F.col("onet_norm").isNotNull() & F.col("n").isNotNull())
        .groupBy("state", "onet_norm", "period")
        .agg(F.sum("n").alias("n"))
    )
    yearly = monthly.groupBy("state", "onet_norm").agg(
        F.sum("n").alias("total_htf"), F.avg("n").alias("avg_htf")
    )
    groups = clean_stem_lookup(stem_lookup).select(
        F.col("soc_code").alias("_soc"), "stem_group"
    ).filter(F.col("_soc") != F.lit(""))
    return (
        yearly.withColumn("_soc", soc_code(F.col("onet_norm")))
        .join(groups, "_soc", "left")
        .select(*YEARLY_COLUMNS)
    )


def label_top_occupation(yearly: DataFrame) -> DataFrame:
    """Add each state's ``top_onet_norm`` by ``total_htf``, ties to the smallest code.

    The window runs over aggregated rows, one per state and occupation.
    """
    by_state = Window.partitionBy("state").orderBy(F.desc("total_htf"), F.asc("onet_norm"))
    return yearly.withColumn("top_onet_norm", F.first("onet_norm").over(by_state.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))


def complete_geographies(yearly: DataFrame, stacked: DataFrame, year: int) -> DataFrame:
    """Add a placeholder row for each state seen in the year's state counts
    but missing from the yearly summary."""
    seen = (
        stacked.filter(
            (F.col("source") == STATE_COUNTS_SOURCE)
            & (F.year("period") == F.lit(year))
            & (F.col("column") == F.lit("state"))
        )
        .select(strip_ws(F.col("cell")).alias("state"))
        .filter(F.col("state").isNotNull())
        .distinct()
    )
    missing = seen.join(yearly.select("state"), "state", "left_anti").select(
        "state",
        F.lit(None).cast("string").alias("onet_norm"),
        F.lit(UNCATEGORIZED).alias("stem_group"),
        F.lit(0.0).alias("total_htf"),
        F.lit(0.0).alias("avg_htf"),
    )
    return yearly.select(*YEARLY_COLUMNS).unionByName(missing)


def yearly_htf_by_zip(htf: DataFrame, seen: DataFrame, stem_lookup: DataFrame) -> DataFrame:
    """Yearly hard-to-fill counts per ZIP code, occupation and STEM group.

    ``htf`` has monthly counts per place and occupation, ``seen`` the places with
    postings.  ZIP codes shorter than five characters lost leading zeros, which
    are put back.  A ZIP code seen in a year without hard-to-fill postings gets
    one uncategorized row of zeros.
    """

    def at_zip(rows: DataFrame, text: str) -> DataFrame:
        whole = F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(F.col(text))
        return rows.filter("geo_level = 'zip'").withColumns({"zip": whole, "year": F.year("period")})

    place = ["year", "zip"]
    monthly = at_zip(htf, "geo").groupBy(*place, "onet_norm", "period").agg(F.sum("hard_to_fill_count").alias("n"))
    yearly = monthly.groupBy(*place, "onet_norm").agg(
        F.sum("n").cast("double").alias("total_htf"), F.avg("n").alias("avg_htf")
    )
    largest = Window.partitionBy(*place).orderBy(F.desc("total_htf"), "onet_norm")
    yearly = yearly.withColumn("top_onet_norm", F.first("onet_norm").over(
        largest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    groups = clean_stem_lookup(stem_lookup).filter("soc_code != ''").select("soc_code", "stem_group").distinct()
    found = yearly.withColumn("soc_code", soc_code(F.col("onet_norm"))).join(groups, "soc_code", "left")
    columns = [*place, "onet_norm", "stem_group", "total_htf", "avg_htf", "top_onet_norm"]
    none = F.lit(None).cast("string")
    others = at_zip(seen, "zip").select(*place).subtract(yearly.select(*place)).select(
        *place,
        none.alias("onet_norm"),
        F.lit(UNCATEGORIZED).alias("stem_group"),
        F.lit(0.0).alias("total_htf"),
        F.lit(0.0).alias("avg_htf"),
        none.alias("top_onet_norm"),
    )
    return found.select(*columns).unionByName(others)


def group_folder(yearly: DataFrame) -> DataFrame:
    """Add ``folder``: the STEM group (null as Uncategorized) made safe for a
    folder name; characters other than letters, digits, '_', white space,
    '&' and '-' become '_'."""
    name = F.coalesce(F.col("stem_group"), F.lit(UNCATEGORIZED))
    return yearly.withColumn("folder", F.regexp_replace(name, r"(?U)[^\w\s&\-]", "_"))
