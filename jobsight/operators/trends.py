"""Monthly demand per occupation, compared with earlier months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def occupation_trends(cohort: DataFrame, periods: Sequence[date]) -> DataFrame:
    """``postings`` per SOC code in each of ``periods``, with its share and changes.

    ``periods`` are the months that have a posting file.  A code without
    postings in such a month counts 0; a comparison with a month that has no
    file is null.  Rows without a period are not counted.
    """
    counts = cohort.filter(F.col("period").isNotNull()).groupBy("soc_code", "period").agg(F.count(F.lit(1)).alias("n"))
    # One map entry per month that a code occurs in.
    codes = counts.groupBy("soc_code").agg(F.map_from_entries(F.collect_list(F.struct("period", "n"))).alias("by_period"))
    known = F.array(*map(F.lit, periods)).cast("array<date>")

    def months_back(months: int) -> Column:
        month = F.add_months("period", -months)
        return F.when(F.array_contains(known, month), F.coalesce(F.try_element_at("by_period", month), F.lit(0).cast("bigint")))

    now = months_back(0)
    every = codes.select("soc_code", "by_period", F.explode(known).alias("period")).select(
        "period",
        "soc_code",
        now.alias("postings"),
        (now - months_back(1)).alias("change_month"),
        (now - months_back(12)).alias("change_year"),
        ((now + months_back(1) + months_back(2)) / 3).alias("mean_3m"),
    )
    share = F.try_divide(F.col("postings"), F.sum("postings").over(Window.partitionBy("period")))
    return every.select("period", "soc_code", "postings", share.alias("share"), "change_month", "change_year", "mean_3m")
