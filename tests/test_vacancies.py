"""Postings followed through monthly files, work modes, and places within states."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from helpers import postings_frame
from jobsight.operators import cleaning, hard_to_fill, summaries, vacancies

JAN, FEB, MAR = (date(2024, m, 1) for m in (1, 2, 3))

# Made-up postings: one that moves and closes, one that vanishes, one that stays,
# with repeated rows, a tie within a month, and fields missing in later months.
ROWS = [
    {"job_id": 1, "source_file": "2024-01.parquet", "state": "OR", "city": "Salem", "title": "Nurse", "expired": 0},
    {"job_id": 1, "source_file": "2024-02.parquet", "state": "WA", "city": "", "title": "nurse", "expired": 1},
    {"job_id": 1, "source_file": "2024-02.parquet", "state": "WA", "city": None, "title": "Nurse ", "expired": 0},
    {"job_id": 2, "source_file": "2024-01.parquet", "state": "OR"},
    {"job_id": 2, "source_file": "2024-01.parquet", "state": "OR"},
    {"job_id": 3, "source_file": "2024-01.parquet", "city": "Bend"},
    {"job_id": 3, "source_file": "2024-03.parquet"},
]


def _history(spark):
    rows = postings_frame(spark, ROWS).transform(cleaning.with_period).transform(cleaning.with_occupation_codes)
    return vacancies.posting_history(rows.withColumn("zip", F.col("zipcode")))


def test_history_keeps_the_latest_known_value(spark):
    got = {r.job_id: r for r in _history(spark).collect()}
    one = got[1]
    assert (one.first_period, one.last_period, one.periods_seen, one.closed_period) == (JAN, FEB, 2, FEB)
    assert (one.state, one.city, one.title, one.zip) == ("WA", "Salem", "Nurse ", None)
    assert (got[2].periods_seen, got[2].closed_period, got[2].city) == (1, None, None)
    assert (got[3].last_period, got[3].city, got[3].state) == (MAR, "Bend", None)


def test_flow_counts_each_posting_once(spark):
    got = {(r.period, r.state): (r.seen, r.opened, r.closed, r.vanished) for r in vacancies.vacancy_flow(_history(spark), MAR).collect()}
    assert got == {
        (JAN, "WA"): (1, 1, 0, 0),
        (FEB, "WA"): (1, 0, 1, 0),
        (JAN, "OR"): (1, 1, 0, 1),
        (JAN, None): (1, 1, 0, 0),
        (MAR, None): (1, 0, 0, 0),
    }


def test_work_modes_add_up(spark):
    rows = [("a", True, False), ("a", True, True), ("a", False, False), ("b", None, True)]
    got = summaries.work_modes(spark.createDataFrame(rows, "onet_norm string, is_remote boolean, is_onsite boolean"), by=())
    assert sorted(map(tuple, got.collect())) == [("a", 3, 1, 0, 1, 1, 2 / 3), ("b", 1, 0, 1, 0, 0, 0.0)]


def test_equally_named_cities_stay_apart(spark):
    rows = [("OR", "Salem", 40), ("OR", "Salem", 50), ("OR", "Salem", 90), ("MA", "Salem", 70), (None, "Salem", 70), ("MA", None, 70)]
    aged = spark.createDataFrame(rows, "state string, city string, post_age bigint").withColumn("onet_norm", F.lit("x"))
    got = hard_to_fill.hard_to_fill_by_state_city(aged, min_postings=2, by=())
    assert list(map(tuple, got.collect())) == [("OR", "Salem", "x", 3, 60.0, 50.0)]
