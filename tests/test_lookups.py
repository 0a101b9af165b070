"""Lookup joins: unmatched, repeated, blank and null keys."""

from __future__ import annotations

import pytest

from helpers import column, postings_frame
from jobsight.operators import cleaning, lookups

STEM = [
    (" 15-1121*", "S&E", None),
    ("15-1132", "S&E-related", None),
    ("15-1132", "STEM Middle-skill", None),
    ("25-1000", "non-stem", "Postsecondary"),
    ("25-2000", "S&E", "K-12"),
    ("15-1199", None, None),
    ("", "S&E", None),
]


def _stem(spark):
    return spark.createDataFrame(STEM, "soc_code string, stem_group string, education string")


def _postings(spark):
    codes = ["15-1121.00", "15-1132.00", "25-1000.00", "25-2000.00", "15-1199.00", "99-9999.00", None]
    return postings_frame(
        spark, [{"job_id": i, "classifications_onet_code_25": c} for i, c in enumerate(codes)]
    ).transform(cleaning.with_occupation_codes)


def test_clean_lookup_codes_and_membership(spark):
    rows = lookups.clean_stem_lookup(_stem(spark)).collect()
    assert [r["soc_code"] for r in rows] == ["15-1121", "15-1132", "15-1132", "25-1000", "25-2000", "15-1199", ""]
    assert [r["is_stem"] for r in rows] == [True, True, True, False, True, False, True]
    assert [r["is_educator"] for r in rows] == [False, False, False, True, True, False, False]


def test_stem_cohort_keeps_each_posting_once(spark):
    out = lookups.stem_cohort(_postings(spark), _stem(spark))
    assert column(out, "job_id") == [0, 1, 3]


def test_educator_cohort_ignores_stem_status(spark):
    out = lookups.educator_cohort(_postings(spark), _stem(spark))
    assert column(out, "job_id") == [2, 3]


def test_repeated_lookup_key_repeats_rows_and_unmatched_stay(spark):
    out = lookups.join_stem_groups(_postings(spark), _stem(spark))
    got = sorted((r["job_id"], r["stem_group"]) for r in out.collect())
    assert got == [
        (0, "S&E"), (1, "S&E-related"), (1, "STEM Middle-skill"), (2, "non-stem"),
        (3, "S&E"), (4, None), (5, None), (6, None),
    ]


def test_job_zone_needs_the_full_code(spark):
    zones = spark.createDataFrame(
        [("15-1121.00", "4"), ("15-1132", "2"), ("", "3"), ("25-1000.00", None)], "code string, job_zone string"
    )
    out = lookups.join_job_zones(_postings(spark), zones)
    got = {r["job_id"]: r["job_zone"] for r in out.collect()}
    assert got == {0: "4", 1: None, 2: None, 3: None, 4: None, 5: None, 6: None}


def test_state_fips_unmatched_is_null(spark):
    fips = spark.createDataFrame([("CA", "06"), ("NY", "36"), ("TX", "48")], "state_abbr string, fips_code string")
    df = postings_frame(spark, [{"job_id": 1, "state": "CA"}, {"job_id": 2, "state": "ZZ"}, {"job_id": 3}])
    assert column(lookups.join_state_fips(df, fips), "fips_code") == ["06", None, None]


def test_pivot_values_come_from_the_lookup(spark):
    assert lookups.stem_groups(_stem(spark)) == ["S&E", "S&E-related", "STEM Middle-skill"]
    assert lookups.educator_categories(_stem(spark)) == ["K-12", "Postsecondary"]


def test_category_lists_have_no_limit(spark):
    from jobsight.operators.lookups import category_values

    small = spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "job_zone string")
    assert category_values(small, "job_zone") == ["a", "b"]
    assert len(category_values(spark.range(1001).selectExpr("cast(id as string) as job_zone"), "job_zone")) == 1001
