"""Faults in monthly posting files, counted before the files are summarised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.operators import cleaning
from jobsight.operators.lookups import clean_stem_lookup


def file_faults(postings: DataFrame, stem_lookup: DataFrame, state_fips: DataFrame) -> DataFrame:
    """``file_rows`` and ``faulty_rows`` per ``source_file`` and ``fault``.

    Every fault has a row for every file, also when none of its rows has it;
    a row can have several.  Of equal rows, all but one are ``repeated_row``.
    """
    # Hashes skip nulls, so which columns are null is hashed as well.
    content = [*map(F.col, postings.columns), *[F.col(c).isNull() for c in postings.columns]]
    rows = postings.withColumns({"row_a": F.xxhash64(*content), "row_b": F.xxhash64(F.lit(1), *content)})
    for step in (
        cleaning.with_occupation_codes, cleaning.with_open_seen_dates, cleaning.with_post_age, cleaning.with_hourly_pay_range
    ):
        rows = rows.transform(step)
    states = state_fips.select(F.col("state_abbr").alias("state"), F.lit(True).alias("known_state")).distinct()
    codes = clean_stem_lookup(stem_lookup).filter("soc_code != ''").select("soc_code", F.lit(True).alias("listed")).distinct()
    rows = rows.join(states, "state", "left").join(codes, "soc_code", "left")

    dates = {"date_compiled": "compiled_ts", "date_acquired": "acquired_ts", "expired_date": "expired_ts"}
    unread = [F.col(text).isNotNull() & F.col(read).isNull() for text, read in dates.items()]
    given = F.coalesce("parameters_salary_min", "parameters_salary_max").isNotNull()
    faults = {
        "bad_date": unread[0] | unread[1] | unread[2],
        "negative_age": F.col("post_age") < 0,
        "unknown_state": F.col("state").isNotNull() & F.col("known_state").isNull(),
        "unlisted_occupation": F.col("listed").isNull(),
        "unusable_pay": given & F.col("pay_min_hr").isNull() & F.col("pay_max_hr").isNull(),
    }
    distinct = rows.groupBy("source_file", "row_a", "row_b").agg(
        F.count(F.lit(1)).alias("n"), *[F.bool_or(F.coalesce(has, F.lit(False))).alias(fault) for fault, has in faults.items()]
    )
    per_file = distinct.groupBy("source_file").agg(
        F.sum("n").alias("file_rows"),
        F.sum(F.col("n") - 1).alias("repeated_row"),
        *[F.sum(F.when(F.col(fault), F.col("n")).otherwise(0)).alias(fault) for fault in faults],
    )
    return per_file.unpivot(["source_file", "file_rows"], ["repeated_row", *faults], "fault", "faulty_rows").select(
        "source_file", "fault", "file_rows", "faulty_rows"
    )
