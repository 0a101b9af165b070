"""Tables of different shapes in one long table."""

from __future__ import annotations

from datetime import date

from jobsight.operators.long_form import long_form


def test_keys_and_categories_keep_their_places(spark):
    month = date(2024, 1, 1)
    pivot = spark.createDataFrame([(month, "city", "TX", "Austin", "S&E", 3)], "period date, geo_level string, state string, city string, stem_group string, postings bigint")
    hard = spark.createDataFrame([(month, "zip", "00501", "15-1111.00", 12, 40.5)], "period date, geo_level string, geo string, onet_norm string, n int, age double")
    top = spark.createDataFrame([(month, "state", 1, "TX", 9)], "period date, dimension string, rank int, value string, postings bigint")
    keys = ["period", "geo_level", "state", "city", "zip", "onet_norm", "category_type", "category"]
    got = {tuple(r) for r in long_form({"pivot": pivot, "hard": hard, "top": top}, keys).collect()}
    assert got == {
        ("pivot", month, "city", "TX", "Austin", None, None, "stem_group", "S&E", "postings", 3.0),
        ("hard", month, "zip", None, None, "00501", "15-1111.00", None, None, "n", 12.0),
        ("hard", month, "zip", None, None, "00501", "15-1111.00", None, None, "age", 40.5),
        ("top", month, None, None, None, None, None, "state", "TX", "rank", 1.0),
        ("top", month, None, None, None, None, None, "state", "TX", "postings", 9.0),
    }


def test_report_tables_hold_every_row_and_sample_line(spark, sf_small):
    from jobsight.plans import postings, report

    rows = report.geography_report_tables(spark, sf_small).persist()
    assert {r.table for r in rows.select("table").distinct().collect()} == set(report.TABLE_JOBS.values())
    seen = rows.where("table = 'geo_postings'")
    want = postings.geo_postings(spark, sf_small)
    assert (seen.count(), seen.agg({"value": "sum"}).first()[0]) == (want.count(), want.agg({"postings_seen": "sum"}).first()[0])
    assert rows.where("table = 'geo_stem_age_pivot'").count() == 2 * postings.geo_stem_age_pivot(spark, sf_small).count()
    # The first line of a month's sample is its smallest job_id.
    first = {r.period: r.text for r in rows.where("table = 'qa_sample' and category = '1' and measure = 'job_id'").collect()}
    smallest = postings.qa_sample(spark, sf_small).groupBy("period").min("job_id").collect()
    assert first == {r[0]: str(r[1]) for r in smallest}
    rows.unpersist()
