"""Posting summaries: occupations, credentials, pay, age trends, daily series,
top-N and the review sample.

Every summary takes leading grouping keys ``by`` (``("period",)`` by
default) so one job covers all periods at once instead of a pass per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.dates import utc_day
from jobsight.operators.geography import age_stats, zero_filled_counts

BY = ("period",)

# Credential kind -> posting column, in report order.
CREDENTIAL_COLUMNS = {
    "education": "requirements_min_education",
    "experience": "requirements_experience",
    "license": "requirements_license",
}

UNSPECIFIED = "Unspecified"


def occupation_counts(cohort: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``postings`` per ``onet_norm`` (exact text; '' would be its own group)."""
    return cohort.groupBy(*by, "onet_norm").agg(F.count(F.lit(1)).alias("postings"))


def occupation_job_zone_pivot(
    zoned: DataFrame, zones: Sequence[str], by: Sequence[str] = BY
) -> DataFrame:
    """Zero-filled counts per occupation and job zone."""
    return zero_filled_counts(zoned, [*by, "onet_norm"], "job_zone", zones)


def credential_counts(cohort: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``postings`` per credential kind and raw value; null or '' is Unspecified.

    The three columns are unpivoted into one, so a single aggregation (and
    a single shuffle) counts all of them.  A credential column missing from
    the input contributes no rows.
    """
    present = {k: c for k, c in CREDENTIAL_COLUMNS.items() if c in cohort.columns}
    if not present:
        schema = ", ".join([f"{b} date" if b == "period" else f"{b} string" for b in by])
        spark = cohort.sparkSession
        return spark.createDataFrame(
            [], f"{schema + ', ' if schema else ''}credential string, value string, postings bigint"
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(kind).alias("credential"),
                F.coalesce(F.when(F.col(col) != "", F.col(col)), F.lit(UNSPECIFIED)).alias("value"),
            )
            for kind, col in present.items()
        ]
    )
    return (
        cohort.select(*by, F.inline(entries))
        .groupBy(*by, "credential", "value")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The exact median of each of ``columns`` per key group, null if a group has no value.

    Values are counted, then sorted with running counts until the middle ones are
    found.  Sorting spills to disk, so no group has to fit into memory, however many
    different values it has.
    """
    held = F.array(*[F.struct(F.lit(c).alias("_of"), F.col(c).cast("double").alias("_value")) for c in columns])
    values = rows.select(*keys, F.inline(held)).filter(F.col("_value").isNotNull())
    counts = values.groupBy(*keys, "_of", "_value").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys, "_of")
    until = F.sum("_n").over(group.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumns({"_until": until, "_all": F.sum("_n").over(group)})
    # Of an even number of values, the median is the mean of the two in the middle.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    covers = lambda place: (F.col("_until") >= place) & (F.col("_until") - F.col("_n") < place)
    middle = placed.filter(covers(low) | covers(high))
    median = lambda c: F.avg(F.when(F.col("_of") == c, F.col("_value"))).alias(c)
    return middle.groupBy(*keys).agg(*[median(c) for c in columns])


def pay_by_occupation(priced: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Exact median hourly bounds per occupation, over rows with either bound."""
    keys = [*by, "onet_norm"]
    rows = priced.filter(F.col("pay_min_hr").isNotNull() | F.col("pay_max_hr").isNotNull())
    counts = rows.groupBy(*keys).agg(F.count("job_id").alias("n_with_pay")).alias("c")
    medians = exact_medians(rows, keys, ["pay_min_hr", "pay_max_hr"]).alias("m")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys]
    return counts.join(medians, same).select(
        "c.*", F.col("pay_min_hr").alias("median_min_hr"), F.col("pay_max_hr").alias("median_max_hr")
    )


def approx_pay_by_occupation(
    priced: DataFrame, by: Sequence[str] = BY, accuracy: int = 10_000
) -> DataFrame:
    """Approximate medians with a fixed-size sketch per group.

    ``percentile_approx`` with accuracy A returns a value present in the
    group whose rank is within n / A of the middle rank; the default keeps
    the error well inside 1% of the group's non-null count.
    """
    rows = priced.filter(F.col("pay_min_hr").isNotNull() | F.col("pay_max_hr").isNotNull())
    return rows.groupBy(*by, "onet_norm").agg(
        F.count("job_id").alias("n_with_pay"),
        F.percentile_approx("pay_min_hr", 0.5, accuracy).alias("approx_median_min_hr"),
        F.percentile_approx("pay_max_hr", 0.5, accuracy).alias("approx_median_max_hr"),
    )


def posting_age_trends(aged: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean, exact median and count of ``post_age`` per month of acquisition."""
    rows = aged.filter(F.col("post_age").isNotNull() & F.col("acquired_ts").isNotNull())
    rows = rows.withColumn("month", F.trunc(utc_day(F.col("acquired_ts")), "month"))
    return age_stats(rows, [*by, "month"]).select(
        *by,
        "month",
        F.col("mean").alias("avg_posting_age"),
        F.col("median").alias("median_posting_age"),
        F.col("rows").alias("postings_count"),
    )


def daily_occupation_series(national: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``postings`` per open day and occupation; days without rows are absent."""
    return (
        national.filter(F.col("ymd_open").isNotNull())
        .groupBy(*by, "ymd_open", "onet_norm")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def daily_total_series(national: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``postings`` per open day."""
    return (
        national.filter(F.col("ymd_open").isNotNull())
        .groupBy(*by, "ymd_open")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def work_modes(flagged: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Postings per occupation by whether they offer remote work, on-site work, both or neither."""
    remote, onsite = (F.coalesce(F.col(c), F.lit(False)) for c in ("is_remote", "is_onsite"))
    return flagged.groupBy(*by, "onet_norm").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(remote & ~onsite).alias("remote_only"),
        F.count_if(~remote & onsite).alias("onsite_only"),
        F.count_if(remote & onsite).alias("both"),
        F.count_if(~remote & ~onsite).alias("neither"),
        F.avg(remote.cast("double")).alias("remote_share"),
    )


# Dimensions ranked by top_n: report name -> column.
TOP_N_DIMENSIONS = ["state", "onet_norm", "application_company"]


def top_n(cohort: DataFrame, n: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """The n most frequent non-null values per dimension, ties by value.

    The dimensions are unpivoted so one aggregation counts all of them; the
    rank filter becomes a per-partition group limit before the shuffle.
    """
    entries = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in TOP_N_DIMENSIONS]
    )
    counts = (
        cohort.select(*by, F.inline(entries))
        .filter(F.col("value").isNotNull())
        .groupBy(*by, "dimension", "value")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    order = Window.partitionBy(*by, "dimension").orderBy(F.desc("postings"), F.asc("value"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(*by, "dimension", "rank", "value", "postings")
    )


QA_COLUMNS = ["job_id", "ymd_open", "state", "city", "zip", "onet_norm", "title"]


def qa_sample(cohort: DataFrame, size: int = 25, by: Sequence[str] = BY) -> DataFrame:
    """The first ``size`` rows per period in a fixed order, for review by eye.

    Rows are ordered by every shown column ascending with nulls first, so
    the sample does not depend on file order.  Each task keeps only its own
    first rows before the shuffle.
    """
    order = Window.partitionBy(*by).orderBy(*[F.asc_nulls_first(c) for c in QA_COLUMNS])
    return (
        cohort.select(*by, *QA_COLUMNS)
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") <= size)
        .drop("_rn")
    )
