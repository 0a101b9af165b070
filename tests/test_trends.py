"""Occupation trends, file faults and the yearly ZIP summary on small made-up rows."""

from __future__ import annotations

import os
from datetime import date

import pytest

from helpers import postings_frame
from jobsight.operators import file_check, trends, yearly
from jobsight.plans import postings

LOOKUP = "soc_code string, stem_group string, education string"


def test_trends_compare_only_with_months_that_have_a_file(spark):
    months = [date(2023, 3, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
    rows = [("a", months[0])] * 2 + [("a", months[1])] * 3 + [("a", months[3])] * 1 + [("b", months[3])] * 3 + [("b", None)]
    got = trends.occupation_trends(spark.createDataFrame(rows, "soc_code string, period date"), months).collect()
    assert {(r.soc_code, r.period): tuple(r)[2:] for r in got} == {
        ("a", months[0]): (2, 1.0, None, None, None),
        ("a", months[1]): (3, 1.0, None, None, None),
        ("a", months[2]): (0, None, -3, None, None),
        ("a", months[3]): (1, 0.25, 1, -1, 4 / 3),
        ("b", months[0]): (0, 0.0, None, None, None),
        ("b", months[1]): (0, 0.0, None, None, None),
        ("b", months[2]): (0, None, 0, None, None),
        ("b", months[3]): (3, 0.75, 3, 3, 1.0),
    }
    assert trends.occupation_trends(spark.createDataFrame([], "soc_code string, period date"), []).count() == 0


def test_each_fault_is_counted_per_file(spark):
    good = {"source_file": "2024-01.parquet", "state": "OR", "classifications_onet_code": "11-1011.00", "date_compiled": "2024-01-05"}
    rows = [
        {**good, "job_id": 1}, {**good, "job_id": 1}, {**good, "job_id": 1},
        {**good, "job_id": 2, "state": "or", "date_compiled": "soon"},
        {**good, "job_id": 3, "state": None, "city": "x"}, {**good, "job_id": 3, "state": None, "title": "x"},
        {**good, "job_id": 4, "classifications_onet_code": None, "source_file": "2024-02.parquet"},
    ]
    lookup = spark.createDataFrame([("11-1011", "STEM", None), ("11-1011", None, None)], LOOKUP)
    fips = spark.createDataFrame([("OR", "41"), ("OR", "41")], "state_abbr string, fips_code string")
    got = file_check.file_faults(postings_frame(spark, rows), lookup, fips).collect()
    assert len(got) == 12 and {r.file_rows for r in got if r.source_file.startswith("2024-01")} == {6}
    assert {(r.source_file[:7], r.fault): r.faulty_rows for r in got if r.faulty_rows} == {
        ("2024-01", "repeated_row"): 2, ("2024-01", "bad_date"): 1, ("2024-01", "unknown_state"): 1,
        ("2024-02", "unlisted_occupation"): 1,
    }


def test_a_missing_required_column_is_an_error(spark, scratch):
    spark.range(1).withColumnRenamed("id", "job_id").write.parquet(os.path.join(scratch, "postings.parquet"))
    with pytest.raises(ValueError, match="state"):
        postings.posting_file_check(spark, scratch)


def test_yearly_zip_summary(spark):
    jan, feb, old = date(2024, 1, 1), date(2024, 2, 1), date(2022, 5, 1)
    htf = [
        (jan, "zip", "1001", "11-1011.00", 4), (jan, "zip", "01001", "11-1011.00", 2), (feb, "zip", "01001", "11-1011.00", 3),
        (feb, "zip", "01001", "10-1000.00", 9), (feb, "state", "OR", "11-1011.00", 50),
    ]
    seen = [(jan, "zip", "1001"), (old, "zip", "01001"), (jan, "zip", "97301-2"), (jan, "state", None)]
    lookup = [("11-1011", "A", None), ("11-1011", "A", "x"), ("11-1011", None, None), ("10-1000", "B", None)]
    got = yearly.yearly_htf_by_zip(
        spark.createDataFrame(htf, "period date, geo_level string, geo string, onet_norm string, hard_to_fill_count bigint"),
        spark.createDataFrame(seen, "period date, geo_level string, zip string"),
        spark.createDataFrame(lookup, LOOKUP),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (2024, "01001", "11-1011.00", "A", 9.0, 4.5, "10-1000.00"),
        (2024, "01001", "11-1011.00", None, 9.0, 4.5, "10-1000.00"),
        (2024, "01001", "10-1000.00", "B", 9.0, 9.0, "10-1000.00"),
        (2022, "01001", None, "Uncategorized", 0.0, 0.0, None),
        (2024, "97301-2", None, "Uncategorized", 0.0, 0.0, None),
    ], key=str)
