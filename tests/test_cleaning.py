"""Row-level cleaning rules on hand-made rows, including odd spellings."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from helpers import column, postings_frame
from jobsight.operators import cleaning
from jobsight.plans import postings as jobs


def rows_of(spark, field, values, extra=None):
    return postings_frame(
        spark,
        [{"job_id": i, "source_file": "2022-01.parquet", field: v, **(extra or {})} for i, v in enumerate(values)],
    )


def test_clamped_age(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "date_acquired": "2022-01-01", "expired_date": "2022-01-10"},
            {"job_id": 2, "date_acquired": "2022-01-10", "expired_date": "2022-01-01"},
            {"job_id": 3, "date_acquired": None, "expired_date": "2022-01-01"},
            {"job_id": 4, "date_acquired": "invalid", "expired_date": "2022-01-01"},
        ],
    )
    assert column(df.transform(cleaning.with_posting_age_clamped), "posting_age_days") == [9, 0, None, None]


def test_post_age_floors_and_needs_expiry(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "expired": 1, "date_acquired": "2022-01-01 23:00:00", "expired_date": "2022-01-02 01:00:00"},
            {"job_id": 2, "expired": 1, "date_acquired": "2022-01-02 01:00:00", "expired_date": "2022-01-02 00:00:00"},
            {"job_id": 3, "expired": 0, "date_acquired": "2022-01-01", "expired_date": "2022-01-10"},
            {"job_id": 4, "expired": None, "date_acquired": "2022-01-01", "expired_date": "2022-01-10"},
            {"job_id": 5, "expired": 1, "date_acquired": "2022-01-02", "expired_date": "2022-01-12"},
        ],
    )
    assert column(df.transform(cleaning.with_post_age), "post_age") == [0, -1, None, None, 10]


def test_date_forms(spark):
    texts = [
        "2023-02-01 10:00:00",
        "2023-02-01T10:00:00Z",
        "2023-02-01T10:00:00.123456789+00:00",
        "2023-02-01",
        "20230201",
        "n/a",
        "0000-00-00",
        "unknown",
        "2023-02-30",
        None,
    ]
    df = rows_of(spark, "date_compiled", texts).transform(cleaning.with_open_seen_dates)
    seen = [str(d) if d else None for d in column(df, "ymd_seen")]
    assert seen == ["2023-02-01"] * 5 + [None] * 5
    micros = column(df, "compiled_ts")[2]
    assert micros.microsecond == 123456


def test_open_day_falls_back_to_compiled(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "date_acquired": "2022-01-05", "date_compiled": "2022-02-01"},
            {"job_id": 2, "date_acquired": "junk", "date_compiled": "2022-02-01"},
        ],
    ).transform(cleaning.with_open_seen_dates)
    assert [str(d) for d in column(df, "ymd_open")] == ["2022-01-05", "2022-02-01"]


def test_hourly_midpoint(spark):
    cases = [
        (52000.0, 78000.0, "year", 31.25),
        (20.0, None, "hour", 20.0),
        (1000.0, 2000.0, "month", 1500 / (4.33 * 40)),
        (500.0, 500.0, "week", 12.5),
        (100.0, 100.0, "day", 12.5),
        (None, None, "year", None),
        (10.0, 20.0, "per diem", None),
        (10.0, 20.0, " HR ", 15.0),
        (10.0, 20.0, "yearly", None),
    ]
    df = postings_frame(
        spark,
        [
            {"job_id": i, "parameters_salary_min": lo, "parameters_salary_max": hi, "parameters_salary_unit": u}
            for i, (lo, hi, u, _) in enumerate(cases)
        ],
    ).transform(cleaning.with_hourly_pay_midpoint)
    for value, case in zip(column(df, "hourly_pay"), cases):
        want = case[3]
        assert (value is None and want is None) or value == pytest.approx(want)


def test_hourly_range_uses_untrimmed_upper_unit(spark):
    cases = [
        ("YEAR", 2080.0, 1.0),
        ("Yearly", 2080.0, 1.0),
        ("annual", 4160.0, 2.0),
        ("BIWEEKLY", 80.0, 1.0),
        (" hour ", 10.0, None),
        ("hr", 10.0, None),
        ("Monthly", 173.3333, 1.0),
        (None, 10.0, None),
    ]
    df = postings_frame(
        spark,
        [
            {"job_id": i, "parameters_salary_min": amt, "parameters_salary_unit": u}
            for i, (u, amt, _) in enumerate(cases)
        ],
    ).transform(cleaning.with_hourly_pay_range)
    got = column(df, "pay_min_hr")
    for value, (_, _, want) in zip(got, cases):
        assert (value is None and want is None) or value == pytest.approx(want)
    assert column(df, "pay_max_hr") == [None] * len(cases)


def test_compact_occupation_code(spark):
    df = rows_of(
        spark, "classifications_onet_code", ["15-1121", "15-1121.00", "abc", None, "15-1121.", "1234"]
    ).transform(cleaning.with_compact_occupation_code)
    assert column(df, "onet_code_normalized") == ["151121", "151121.00", None, None, "151121", None]


def test_ghost_flag_spellings(spark):
    values = ["1", "true", "yes", "Y", "1.0", "TRUE", " yes ", "no", "0", "False", "", None]
    df = rows_of(spark, "ghostjob", values).transform(cleaning.with_ghost_flag)
    assert column(df, "is_ghost_job") == [True] * 7 + [False] * 5


def test_national_view_keeps_null_flags(spark):
    df = rows_of(spark, "ghostjob", ["0", "1", None, "true", ""])
    assert column(cleaning.national_view(df), "job_id") == [0, 2, 4]


def test_remote_flag(spark):
    values = ["1", "remote", "yes", "REMOTE ", "no", "y", None]
    df = rows_of(spark, "remote_flag", values).transform(cleaning.with_remote_flag)
    assert column(df, "is_remote_job") == [True, True, True, True, False, False, False]
    absent = rows_of(spark, "title", ["x"]).drop("remote_flag").transform(cleaning.with_remote_flag)
    assert column(absent, "is_remote_job") == [False]


def test_clean_education(spark):
    # Made-up credential texts with look-alike apostrophes and full-width letters.
    values = [
        " Bachelor'S ",
        "Bachelor‘s",
        "Bachelor’s",
        "Bachelor‛s",
        "Bachelor′s",
        "Bachelorʼs",
        "Bachelor＇s",
        "ＭＢＡ",
        "",
        "   ",
        None,
    ]
    df = rows_of(spark, "requirements_min_education", values).transform(cleaning.with_clean_education)
    assert column(df, "education_clean") == ["bachelor's"] * 7 + ["mba", None, None, None]


def test_clean_education_matches_python_on_the_tables(spark, sf_small):
    """Brute force: the same rule written with Python's unicodedata, row by row."""

    def rule(v):
        if v is None:
            return None
        v = unicodedata.normalize("NFKC", v)
        for ch in "‘’‛′ʼ＇":
            v = v.replace(ch, "'")
        v = v.strip().lower()
        return v or None

    got = jobs.clean_education(spark, sf_small).collect()
    source = (
        spark.read.parquet(f"{sf_small}/postings.parquet")
        .select("job_id", "source_file", "requirements_min_education")
        .collect()
    )
    want = sorted((r[0], r[1], rule(r[2])) for r in source)
    assert sorted((r[0], r[1], r[2]) for r in got) == want


def test_experience_and_license(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "requirements_experience": " 3 Years ", "requirements_license": " None "},
            {"job_id": 2, "requirements_experience": "", "requirements_license": "\t"},
            {"job_id": 3, "requirements_experience": None, "requirements_license": None},
        ],
    ).transform(cleaning.with_clean_experience_license)
    assert column(df, "experience_clean") == ["3 years", None, None]
    assert column(df, "license_clean") == ["none", None, None]


def test_work_mode_flags(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "description": "Fully REMOTE role"},
            {"job_id": 2, "description": "Loan officer"},
            {"job_id": 3, "description": "Telework or on-site"},
            {"job_id": 4, "description": None, "jobclass": "Virtual"},
            {"job_id": 5, "description": None, "jobclass": None},
        ],
    ).transform(cleaning.with_work_mode_flags)
    assert column(df, "is_remote") == [True, False, True, True, False]
    assert column(df, "is_onsite") == [False, True, True, False, False]


def test_occupation_codes(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "classifications_onet_code_25": "15-1121.00", "classifications_onet_code": "15-1999"},
            {"job_id": 2, "classifications_onet_code_25": None, "classifications_onet_code": " 15-1132.00x"},
            {"job_id": 3, "classifications_onet_code_25": "", "classifications_onet_code": "15-1141"},
            {"job_id": 4},
        ],
    ).transform(cleaning.with_occupation_codes)
    assert column(df, "onet_norm") == ["15-1121.00", "15-1132.00", "", ""]
    assert column(df, "soc_code") == ["15-1121", "15-1132", "", ""]


def test_geo_hygiene_does_not_trim(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "city": "", "zipcode": "", "title": None},
            {"job_id": 2, "city": "Austin ", "zipcode": "1001", "description": None},
        ],
    ).transform(cleaning.with_geo_hygiene)
    assert column(df, "city") == [None, "Austin "]
    assert column(df, "zip") == [None, "1001"]
    assert column(df, "title") == ["", ""]
    assert column(df, "description") == ["", ""]


def test_period_from_file_name(spark):
    df = postings_frame(
        spark,
        [
            {"job_id": 1, "source_file": "2023-04.parquet"},
            {"job_id": 2, "source_file": "postings_2022-12.parquet"},
            {"job_id": 3, "source_file": "misc.parquet"},
        ],
    ).transform(cleaning.with_period)
    assert [str(p) if p else None for p in column(df, "period")] == ["2023-04-01", "2022-12-01", None]


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    from jobsight.functions.dates import parse_utc

    texts = ["2024-03-10", "20240310", "2024-03-10 02:30:00", "2024-03-10T02:30:00.5Z", "2024-02-30", "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "d string").select(F.unix_micros(parse_utc(F.col("d"))).alias("u"))
    utc = [r["u"] for r in df.collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r["u"] for r in df.select("u").collect()] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[0] == utc[1] == 1_710_028_800_000_000 and utc[4:] == [None, None]
