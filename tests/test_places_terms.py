"""Mended places, terms of occupations, and how long vacancies and searches last."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from helpers import postings_frame
from jobsight.operators import cleaning, places, terms, vacancies


def test_places_are_mended_from_each_other(spark):
    # Made-up places: (state, city, zipcode) as delivered.
    given = [
        (" or ", "Salem", "97301"), ("OR", "Salem", "97301-1234"), ("OR", "Keizer", "97301"), ("Oregon", " ", "97301"),
        (None, None, "1001"), ("XX", "Agawam", "01001 "), ("MA", "Boston", "2108x"), (None, None, "99999"), (None, None, "88888"),
    ]
    rows = postings_frame(spark, [{"job_id": i, "state": s, "city": c, "zipcode": z} for i, (s, c, z) in enumerate(given)])
    states = spark.createDataFrame([("OR", "41"), ("MA", "25")], "state_abbr string, fips_code string")
    areas = [("zip", "OR", "97301"), ("zip", "OR", "97301"), ("zip", "MA", "01001"), ("zip", "OR", "99999"), ("zip", "MA", "99999"), ("state", "MA", "88888")]
    areas = spark.createDataFrame(areas, "area_level string, stusps string, zcta5 string")
    got = places.mended_places(rows, states, areas).orderBy("job_id").select("state", "city", "zip", "state_inferred", "city_inferred")
    assert list(map(tuple, got.collect())) == [
        ("OR", "Salem", "97301", False, False),
        ("OR", "Salem", "97301", False, False),
        ("OR", "Keizer", "97301", False, False),
        ("OR", "Salem", "97301", True, True),
        ("MA", "Agawam", "01001", True, True),
        ("MA", "Agawam", "01001", True, False),
        ("MA", "Boston", None, False, False),
        (None, None, "99999", False, False),
        (None, None, "88888", False, False),
    ]


def test_terms_count_each_posting_once(spark):
    rows = [(1, "a", "C++ and C#, c++"), (1, "a", "AND more"), (1, "b", "and"), (2, "a", None), (3, "b", "Café 24/7 and")]
    got = terms.occupation_terms(spark.createDataFrame(rows, "job_id long, soc_code string, description string"))
    found = {(r.soc_code, r.term): (r.postings, r.share, round(r.lift, 9)) for r in got.collect()}
    assert found[("a", "c++")] == (1, 0.5, 1.5) and found[("a", "and")] == (1, 0.5, 0.75)
    assert found[("b", "and")] == (2, 1.0, 1.5) and ("b", "more") not in found
    assert {t for _, t in found} == {"c++", "c#", "and", "more", "café", "24", "7"}


def test_open_vacancies_count_as_at_risk(spark):
    lengths = [("a", 10, True), ("a", 10, False), ("a", 20, True), ("a", 30, False), ("b", 5, False)]
    got = vacancies.vacancy_duration(spark.createDataFrame(lengths, "soc_code string, days long, closed boolean"))
    assert sorted(map(tuple, got.collect())) == [("a", 10, 4, 1, 0.75), ("a", 20, 2, 1, 0.375)]


def test_spells_end_after_a_long_gap(spark):
    def row(job, opened, seen, **other):
        fields = {"application_company": "Acme", "classifications_onet_code": "15-1252.00", "state": "OR", **other}
        return {"job_id": job, "source_file": "2024-01.parquet", "date_acquired": opened, "date_compiled": seen, **fields}

    # Made-up postings of one company: a long one spans the gap between two others.
    rows = [
        row(1, "2024-01-01", "2024-04-01"), row(2, "2024-01-10", "2024-01-20"), row(3, "2024-05-01", "2024-05-02", application_company=" ACME "),
        row(3, "2024-05-01", "2024-05-02"), row(4, "2024-06-02", None), row(5, "2024-01-01", None, state=" "), row(6, None, None),
    ]
    dated = postings_frame(spark, rows).transform(cleaning.with_period).transform(cleaning.with_occupation_codes)
    got = vacancies.hiring_spells(dated.transform(cleaning.with_open_seen_dates)).select("company", "first_day", "last_day", F.col("postings"))
    assert sorted(map(tuple, got.collect())) == [
        ("acme", date(2024, 1, 1), date(2024, 5, 2), 3),
        ("acme", date(2024, 6, 2), date(2024, 6, 2), 1),
    ]
