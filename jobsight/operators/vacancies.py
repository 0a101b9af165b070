"""Postings followed through the monthly files that carry them.

A posting appears in every monthly file while it is open, often with changed or
missing fields.  Here each posting counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions.codes import soc_code
from jobsight.functions.text import clean_token, strip_ws

KEPT_FIELDS = ["state", "city", "zip", "onet_norm", "title", "application_company"]


def posting_history(postings: DataFrame) -> DataFrame:
    """One row per ``job_id``: its periods and the latest known value of each field.

    Needs ``period``, ``expired`` and ``KEPT_FIELDS``.  Each field is decided
    alone: the value of the latest period that has one (not null, not ''), and
    the smallest of several there.  Undated rows count as the earliest.
    ``periods`` lists the distinct months, oldest first.

    Rows are first merged per posting and month, so repeated rows add nothing
    and the second step sees one row per month.
    """
    monthly = postings.groupBy("job_id", "period").agg(
        F.max(F.col("expired") == 1).alias("closed"),
        *[F.min(F.nullif(F.col(c), F.lit(""))).alias(c) for c in KEPT_FIELDS],
    )
    age = F.coalesce("period", F.to_date(F.lit("0001-01-01")))

    def latest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), age)).alias(name)

    return monthly.groupBy("job_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("period").alias("periods_seen"),
        F.min(F.when(F.col("closed"), F.col("period"))).alias("closed_period"),
        *[latest(c) for c in KEPT_FIELDS],
        F.array_sort(F.collect_list("period")).alias("periods"),
    )


def vacancy_flow(history: DataFrame, last_file: date | None) -> DataFrame:
    """Postings seen, opened, closed and vanished per period and state.

    ``history`` comes from ``posting_history``.  A posting has vanished when it
    was never marked closed and is missing after its last period; in
    ``last_file``, the latest period of all files, nothing can have vanished yet.
    """
    month = F.col("period")
    gone = (F.col("last_period") == month) & F.col("closed_period").isNull() & (month < F.lit(last_file))
    return (
        history.withColumn("period", F.explode("periods"))
        .groupBy("period", "state")
        .agg(
            F.count(F.lit(1)).alias("seen"),
            F.count_if(F.col("first_period") == month).alias("opened"),
            F.count_if(F.col("closed_period") == month).alias("closed"),
            F.count_if(gone).alias("vanished"),
        )
    )


def _latest_known(name: str) -> Column:
    # As in posting_history, for jobs that need few fields and no months.
    age = -F.unix_date(F.coalesce("period", F.to_date(F.lit("0001-01-01"))))
    known = F.when(F.col(name) != "", F.struct(age.alias("age"), F.col(name).alias("value")))
    return F.min(known)["value"].alias(name)


def open_lengths(postings: DataFrame) -> DataFrame:
    """(job_id, soc_code, days, closed): how long each posting was seen open.

    Needs ``period``, ``onet_norm``, ``expired`` and the timestamps of
    ``with_open_seen_dates``, cut to days.  A posting opens on its earliest day of
    acquisition.  One marked expired closes on the earliest expiry day of the rows
    that say so; any other is known to be open until its latest compilation.
    Postings without one of these days are left out; a negative length counts as 0.
    """
    expired = F.coalesce(F.col("expired") == 1, F.lit(False))
    found = postings.groupBy("job_id").agg(
        _latest_known("onet_norm"),
        F.bool_or(expired).alias("closed"),
        F.min("acquired_day").alias("opened"),
        F.min(F.when(expired, F.col("expired_day"))).alias("ended"),
        F.max("compiled_day").alias("seen"),
    )
    days = F.date_diff(F.when(F.col("closed"), F.col("ended")).otherwise(F.col("seen")), "opened")
    known = found.select("job_id", soc_code(F.col("onet_norm")).alias("soc_code"), days.alias("days"), "closed").where("days is not null")
    return known.withColumn("days", F.greatest("days", F.lit(0)).cast("bigint"))


def vacancy_duration(lengths: DataFrame) -> DataFrame:
    """Share of each occupation's postings still open after so many days (Kaplan-Meier).

    A posting that was still open when last seen counts as at risk up to then, so
    long searches that haven't ended aren't ignored.  One row per occupation and
    length at which a posting closed.  Postings are counted per length first, so
    the windows hold one row per day, however many postings there are.
    """
    counts = lengths.groupBy("soc_code", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("closed"))
    by_length = Window.partitionBy("soc_code").orderBy("days")
    at_least = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(at_least)).where("closed > 0")
    stay = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_length)
    return at_risk.select("soc_code", "days", "at_risk", "closed", stay.alias("open_share"))


SPELL_KEYS = ["company", "soc_code", "state"]


def hiring_spells(postings: DataFrame, gap_days: int = 30) -> DataFrame:
    """Periods in which a company kept advertising for an occupation in a state.

    A posting runs from the first to the last day on which any of its rows was
    opened or seen.  The next posting belongs to the same spell if it begins at most
    ``gap_days`` days after the latest end so far.  Company names are trimmed and
    lower-cased; postings without a company, occupation, state or day are left out.

    Postings that begin on the same day are merged before the windows, so a company
    with very many postings has one row per day there.
    """
    found = postings.groupBy("job_id").agg(
        *[_latest_known(c) for c in ("application_company", "onet_norm", "state")],
        F.least(F.min("ymd_open"), F.min("ymd_seen")).alias("first_day"),
        F.greatest(F.max("ymd_open"), F.max("ymd_seen")).alias("last_day"),
    )
    found = found.withColumns({"company": clean_token(F.col("application_company")), "soc_code": soc_code(F.col("onet_norm"))})
    found = found.where((strip_ws(F.col("state")) != "") & (F.col("soc_code") != "")).dropna(subset=["company", "first_day"])
    days = found.groupBy(*SPELL_KEYS, "first_day").agg(F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("postings"))
    in_order = Window.partitionBy(*SPELL_KEYS).orderBy("first_day")
    reached = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.date_diff("first_day", reached) > gap_days, F.lit(True)).cast("int")
    spells = days.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order))
    return spells.groupBy(*SPELL_KEYS, "spell").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("postings").alias("postings")
    ).drop("spell")
