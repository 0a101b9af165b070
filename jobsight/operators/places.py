"""Mend the place of a posting from its other place fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsight.functions.text import empty_to_null, strip_ws


def five_digit_zip(col: Column) -> Column:
    """Five digits from a ZIP that lost its leading zeros or carries four more digits."""
    return F.when(col.rlike(r"\A[0-9]{1,5}\z"), F.lpad(col, 5, "0")).when(
        col.rlike(r"\A[0-9]{5}-[0-9]{4}\z"), F.left(col, F.lit(5))
    )


def mended_places(postings: DataFrame, states: DataFrame, areas: DataFrame) -> DataFrame:
    """``postings`` with ``state``, ``city`` and ``zip`` mended, and two flags.

    A state that ``states`` doesn't list is taken from the ZIP's map area, if that
    lies in one state.  A blank city becomes the one that most postings of the same
    state and ZIP name, the smallest of several.  ``state_inferred`` and
    ``city_inferred`` tell which values were found so.  Every row stays one row.
    """
    cut = {c: strip_ws(F.col(c)) for c in ("state", "city", "zipcode")}
    rows = postings.withColumns({**cut, "city": empty_to_null(cut["city"]), "zip": five_digit_zip(cut["zipcode"])})
    listed = states.select(F.col("state_abbr").alias("_listed")).distinct()
    zips = areas.where("area_level = 'zip'").groupBy(F.col("zcta5").alias("zip"))
    zips = zips.agg(F.min("stusps").alias("_low"), F.max("stusps").alias("_high")).where("_low = _high")
    rows = rows.join(listed, F.upper("state") == F.col("_listed"), "left").join(zips.drop("_high"), "zip", "left")
    rows = rows.withColumns(
        {
            "state": F.coalesce("_listed", "_low"),
            "state_inferred": F.col("_listed").isNull() & F.col("_low").isNotNull(),
        }
    ).drop("_listed", "_low")

    named = rows.dropna(subset=["state", "zip", "city"]).groupBy("state", "zip", "city").count()
    usual = named.groupBy("state", "zip").agg(F.min(F.struct(-F.col("count"), "city"))["city"].alias("_usual"))
    return rows.join(usual, ["state", "zip"], "left").withColumns(
        {
            "city": F.coalesce("city", "_usual"),
            "city_inferred": F.col("city").isNull() & F.col("_usual").isNotNull(),
        }
    ).drop("_usual")
