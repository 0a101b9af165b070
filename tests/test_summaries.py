"""Summaries on hand-made rows with known answers, and invariants on the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsight.operators import geography, hard_to_fill, summaries
from jobsight.plans import postings as jobs

# Post age, expired flag, occupation and place.  Made up: an odd and an even
# group, a tie of ages, a posting still open, a short one, and missing places.
HTF_ROWS = [
    (31, 1, "29-1141.00", "OR", "Salem", "97301"),
    (33, 1, "29-1141.00", "OR", "Salem", "97301"),
    (92, 1, "29-1141.00", "OR", "Bend", None),
    (60, 1, "17-2051.00", "OR", "Salem", "97302"),
    (60, 1, "17-2051.00", None, "Salem", "97302"),
    (44, 1, "17-2051.00", "MA", "Salem", "01970"),
    (88, 0, "17-2051.00", "MA", "Salem", "01970"),
    (12, 1, "29-1141.00", "MA", "Salem", "01970"),
]
HTF_SCHEMA = "post_age bigint, expired bigint, onet_norm string, state string, city string, zip string"


def _aged(spark, rows):
    # post_age is set only for expired postings, as the age rule does.
    df = spark.createDataFrame(rows, HTF_SCHEMA)
    return df.withColumn("post_age", F.when(F.col("expired") == 1, F.col("post_age")))


def _stats(df, *keys):
    return {
        tuple(r[k] for k in keys): (r["hard_to_fill_count"], r["avg_posting_age"], r["median_posting_age"])
        for r in df.collect()
    }


def test_hard_to_fill_national(spark):
    out = hard_to_fill.hard_to_fill(_aged(spark, HTF_ROWS), min_postings=3, by=())
    assert _stats(out, "onet_norm") == {
        ("29-1141.00",): (3, 52.0, 33.0),
        ("17-2051.00",): (3, pytest.approx(164 / 3), 60.0),
    }
    assert _stats(hard_to_fill.hard_to_fill(_aged(spark, HTF_ROWS), min_postings=4, by=()), "onet_norm") == {}


def test_hard_to_fill_by_state(spark):
    out = hard_to_fill.hard_to_fill_by_geo(_aged(spark, HTF_ROWS), ["state"], min_postings=1, by=())
    assert _stats(out, "geo", "onet_norm") == {
        ("OR", "29-1141.00"): (3, 52.0, 33.0),
        ("OR", "17-2051.00"): (1, 60.0, 60.0),
        ("MA", "17-2051.00"): (1, 44.0, 44.0),
    }


def test_hard_to_fill_by_city_and_zip(spark):
    out = hard_to_fill.hard_to_fill_by_geo(_aged(spark, HTF_ROWS), ["city", "zip"], min_postings=2, by=())
    assert _stats(out, "geo_level", "geo", "onet_norm") == {
        ("city", "Salem", "29-1141.00"): (2, 32.0, 32.0),
        ("city", "Salem", "17-2051.00"): (3, pytest.approx(164 / 3), 60.0),
        ("zip", "97301", "29-1141.00"): (2, 32.0, 32.0),
        ("zip", "97302", "17-2051.00"): (2, 60.0, 60.0),
    }


def test_unknown_geography_level_is_an_error(spark):
    with pytest.raises(ValueError):
        hard_to_fill.hard_to_fill_by_geo(_aged(spark, HTF_ROWS), ["county"], by=())


def test_top_occupation_per_place_breaks_ties_by_code(spark):
    rows = [
        ("OR", "17-2051.00", 4), ("OR", "29-1141.00", 9), ("OR", "15-1252.00", 9),
        ("VT", "29-1141.00", 1),
        ("GU", "19-1023.00", 3), ("GU", "19-1013.00", 3),
    ]
    df = spark.createDataFrame(rows, "geo string, onet_norm string, hard_to_fill_count bigint")
    df = df.withColumn("geo_level", F.lit("state"))
    top = hard_to_fill.top_occupation_per_geo(df, by=())
    assert {r["geo"]: r["onet_norm"] for r in top.collect()} == {
        "OR": "15-1252.00", "VT": "29-1141.00", "GU": "19-1013.00",
    }


def test_posting_age_trends(spark):
    rows = [("2024-02-29", 7), ("2024-02-01", 7), ("2024-02-11", 100), ("2024-03-01", 3), ("2023-12-31", 0), (None, 9)]
    df = spark.createDataFrame(rows, "d string, post_age bigint").withColumn(
        "acquired_ts", F.to_timestamp("d")
    )
    out = {
        r["month"]: (r["avg_posting_age"], r["median_posting_age"], r["postings_count"])
        for r in summaries.posting_age_trends(df, by=()).collect()
    }
    assert out == {
        dt.date(2024, 2, 1): (38.0, 7.0, 3), dt.date(2024, 3, 1): (3.0, 3.0, 1), dt.date(2023, 12, 1): (0.0, 0.0, 1),
    }


def test_credentials_count_blank_as_unspecified(spark):
    rows = [("Bachelor's", "", None), ("Bachelor's", "2 years", "None"), (None, "2 years", "RN")]
    df = spark.createDataFrame(
        rows, "requirements_min_education string, requirements_experience string, requirements_license string"
    )
    got = {(r[0], r[1]): r[2] for r in summaries.credential_counts(df, by=()).collect()}
    assert got == {
        ("education", "Bachelor's"): 2,
        ("education", "Unspecified"): 1,
        ("experience", "Unspecified"): 1,
        ("experience", "2 years"): 2,
        ("license", "Unspecified"): 1,
        ("license", "None"): 1,
        ("license", "RN"): 1,
    }


def test_top_n_ties_by_value(spark):
    rows = [("CA", "a", "X"), ("TX", "a", "Y"), ("NY", "b", "Y"), (None, "b", "Z")]
    df = spark.createDataFrame(rows, "state string, onet_norm string, application_company string")
    out = summaries.top_n(df, n=2, by=())
    got = {(r["dimension"], r["rank"]): (r["value"], r["postings"]) for r in out.collect()}
    assert got == {
        ("state", 1): ("CA", 1), ("state", 2): ("NY", 1),
        ("onet_norm", 1): ("a", 2), ("onet_norm", 2): ("b", 2),
        ("application_company", 1): ("Y", 2), ("application_company", 2): ("X", 1),
    }


def test_zero_fill_gives_every_category(spark):
    rows = [("CA", "S&E"), ("CA", "S&E"), ("NY", "STEM Middle-skill")]
    df = spark.createDataFrame(rows, "state string, stem_group string").withColumns(
        {"city": F.lit(None).cast("string"), "zip": F.lit(None).cast("string")}
    )
    out = geography.geo_category_counts(df, "stem_group", ["S&E", "S&E-related", "STEM Middle-skill"], by=())
    got = {(r["state"], r["stem_group"]): r["postings"] for r in out.collect()}
    assert got == {
        ("CA", "S&E"): 2, ("CA", "S&E-related"): 0, ("CA", "STEM Middle-skill"): 0,
        ("NY", "S&E"): 0, ("NY", "S&E-related"): 0, ("NY", "STEM Middle-skill"): 1,
    }


def test_stem_cells_sum_to_postings_seen(spark, sf_medium):
    """Each STEM posting has one STEM group unless its code repeats in the
    lookup, so per place the group cells sum to at least postings_seen, and
    job-zone cells (postings without a zone drop out) to at most it."""
    keys = ["period", "geo_level", "state", "city", "zip"]
    # Place keys hold nulls outside their level; join on one null-free key.
    place = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("-")) for k in keys]).alias("place")
    seen = jobs.geo_postings(spark, sf_medium).select(place, "postings_seen")
    groups = jobs.geo_stem_pivot(spark, sf_medium).groupBy(place).agg(F.sum("postings").alias("g"))
    zones = jobs.geo_job_zone_pivot(spark, sf_medium).groupBy(place).agg(F.sum("postings").alias("z"))
    joined = seen.join(groups, "place", "left").join(zones, "place", "left").fillna(0, ["g", "z"])
    assert joined.filter("g < postings_seen OR z > postings_seen").count() == 0
    assert joined.count() == seen.count() > 0


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from jobsight.sources.tables import DataFolder

    data = DataFolder(spark, sf_small)
    cohort = jobs.stem_postings(data)
    one = hard_to_fill.hard_to_fill_by_geo(cohort.coalesce(1), min_postings=1)
    many = hard_to_fill.hard_to_fill_by_geo(cohort.repartition(13), min_postings=1)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_counts_and_ages_from_shared_cells_match_the_direct_forms(spark):
    # Place, category and age: 'b' in CA has rows but no ages; NY has no 'b'.
    rows = [
        ("CA", "a", 10),
        ("CA", "a", 30),
        ("CA", "a", None),
        ("CA", "b", None),
        ("NY", "a", 7),
        ("NY", "c", 3),
        (None, "a", 5),
    ]
    df = spark.createDataFrame(rows, "state string, job_zone string, post_age bigint")
    keys, cats = ["state"], ["a", "b"]
    cells = geography.category_cells(df, keys, "job_zone", cats)
    counts = geography.counts_from_cells(cells, keys, "job_zone", cats)
    ages = geography.age_stats_from_cells(cells, keys, "job_zone", cats)
    direct_counts = geography.zero_filled_counts(df, keys, "job_zone", cats)
    direct_ages = geography.zero_filled_age_stats(df, keys, "job_zone", cats)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, direct_counts.collect()), key=str)
    assert sorted(map(tuple, ages.collect()), key=str) == sorted(map(tuple, direct_ages.collect()), key=str)
    got = {(r["state"], r["job_zone"]): r["postings"] for r in counts.collect()}
    assert got[("CA", "a")] == 3 and got[("CA", "b")] == 1 and got[("NY", "b")] == 0
    assert got[(None, "a")] == 1
    age = {(r["state"], r["job_zone"]): (r["median_post_age"], r["mean_post_age"]) for r in ages.collect()}
    assert age[("CA", "a")] == (20.0, 20.0)
    assert age[("CA", "b")] == (0.0, 0.0)
    assert age[("NY", "b")] == (0.0, 0.0)


def test_categories_may_differ_only_in_case_or_hold_dots(spark):
    names = ["S&E", "s&e", "1.0", *map(str, range(1001))]
    rows = [("OR", "S&E", 3), ("OR", "s&e", 5), ("OR", "s&e", 7), ("VT", "1.0", None)]
    df = spark.createDataFrame(rows, "state string, kind string, post_age bigint")
    counts = geography.zero_filled_counts(df, ["state"], "kind", names).where("postings > 0").collect()
    assert {tuple(r) for r in counts} == {("OR", "S&E", 1), ("OR", "s&e", 2), ("VT", "1.0", 1)}
    ages = geography.zero_filled_age_stats(df, ["state"], "kind", names)
    assert ages.count() == len(names)
    assert {tuple(r) for r in ages.where("mean_post_age > 0").collect()} == {("OR", "S&E", 3.0, 3.0), ("OR", "s&e", 6.0, 6.0)}


def test_exact_medians_equal_sorted_values(spark):
    import random
    import statistics

    draw = random.Random(6)
    groups = {"odd": [3.0, 1.0, 2.0], "even": [1.0, 2.0, 10.0, 4.0], "tied": [5.0] * 4 + [1.0], "one": [7.5]}
    groups["many"] = [draw.choice([draw.random(), 0.5]) for _ in range(501)]
    rows = [(k, v, -v if i % 2 else None) for k, values in groups.items() for i, v in enumerate(values)]
    got = summaries.exact_medians(spark.createDataFrame(rows, "k string, a double, b double").repartition(5), ["k"], ["a", "b"])
    for row in got.collect():
        assert row.a == statistics.median(groups[row.k])
        others = [-v for v in groups[row.k][1::2]]
        assert row.b == (statistics.median(others) if others else None)
