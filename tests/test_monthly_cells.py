"""The monthly tables from cells: long-open ages, odd category names, and written columns."""

from __future__ import annotations

import glob
import os

from helpers import postings_frame

from jobsight.plans import monthly
from jobsight.sources.tables import SCHEMAS, DataFolder


def _folder(spark, root: str, rows: list[dict], stem: list[tuple], zones: list[tuple]) -> DataFolder:
    postings_frame(spark, rows).write.parquet(f"{root}/postings.parquet")
    spark.createDataFrame(stem, SCHEMAS["stem_lookup"]).write.parquet(f"{root}/stem_lookup.parquet")
    spark.createDataFrame(zones, SCHEMAS["job_zone_lookup"]).write.parquet(f"{root}/job_zone_lookup.parquet")
    return DataFolder(spark, root)


def _posting(number: int, code: str, state: str = "CA", days: int = 40, file: str = "2024-01.parquet") -> dict:
    return {
        "job_id": number,
        "classifications_onet_code_25": code,
        "state": state,
        "city": "Austin",
        "date_acquired": "2023-11-01",
        "expired": 1,
        "expired_date": f"2023-{11 + (days > 29)}-{1 + days % 30:02d}",
        "source_file": file,
    }


def test_categories_of_any_name_get_their_own_columns(spark, scratch):
    codes = ["15-1111.00", "15-2222.00", "17-3333.00"]
    rows = [_posting(i, codes[i % 3], "CA" if i < 8 else "TX") for i in range(12)]
    stem = [("15-1111", "S&E", None), ("15-2222", "s&e", None), ("17-3333", "a`b, \"c\"", None)]
    data = _folder(spark, f"{scratch}/in", rows, stem, list(zip(codes, ["1.0", "2.0", "1.0"])))
    out = f"{scratch}/out"
    assert len(monthly.run_monthly_job(spark, data, out)) == 22
    assert spark.conf.get("spark.sql.caseSensitive") == "false"

    def lines(table: str) -> list[str]:
        files = glob.glob(os.path.join(out, table, "period=2024-01-01", "*.csv"))
        return sorted({line for f in files for line in open(f, encoding="utf-8").read().splitlines()})

    assert lines("by_state_job_zones") == ["CA,5,3", "TX,3,1", "state,1.0,2.0"]
    assert lines("by_state_STEM_groups") == ["CA,3,2,3", "TX,1,2,1", 'state,S&E,"a`b, ""c""",s&e']


def test_long_open_postings_are_counted_by_age(spark, scratch):
    ages = [30, 31, 32, 33, 34, 35, 36, 37, 38, 58, 12]
    rows = [_posting(i, "15-1111.00", "CA" if i % 2 else "TX", days) for i, days in enumerate(ages)]
    rows += [_posting(99, "15-1111.00", "CA", 40, "2024-02.parquet"), {"job_id": 100, "source_file": "2024-03.parquet"}]
    data = _folder(spark, f"{scratch}/in", rows, [("15-1111", "S&E", None)], [("15-1111.00", "4")])
    cells = monthly.stage_cells(spark, monthly.count_month_cells(data.postings(), data))
    tables = monthly.month_tables(cells, data)
    assert [tuple(r)[1:] for r in tables["hard_to_fill"].collect()] == [("15-1111.00", 10, 36.4, 34.5)]
    # The city is one place in both states; neither state alone has ten.
    places = [(r.geo_level, r.geo, r.hard_to_fill_count) for r in tables["hard_to_fill_by_geo"].collect()]
    assert places == [("city", "Austin", 10)]
    trend = {str(r.period): (str(r.month), r.postings_count, r.median_posting_age) for r in tables["posting_age_trends"].collect()}
    assert trend == {"2024-01-01": ("2023-11-01", 11, 34.0), "2024-02-01": ("2023-11-01", 1, 40.0)}
    # A month without any posting of the cohort is complete all the same.
    monthly.run_monthly_job(spark, data, f"{scratch}/out")
    assert monthly.pending_periods(spark, data, f"{scratch}/out") == []
    assert monthly.completed_periods(spark, f"{scratch}/out").count() == 3


def test_days_do_not_depend_on_the_time_zone(spark, sf_small):
    from jobsight.plans import postings

    jobs = [postings.open_seen_dates, postings.posting_age_trends, postings.daily_total_series, postings.qa_sample]
    dates = lambda rows: sorted(str([v for k, v in r.asDict().items() if not k.endswith("_ts")]) for r in rows)
    want = [dates(job(spark, sf_small).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [dates(job(spark, sf_small).collect()) for job in jobs] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
