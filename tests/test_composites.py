"""Composite jobs equal the single jobs they combine: the cleaned posting
table against each cleaning job, and the loaded postings against the
education cleaner, on the small folder and the odd one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsight.plans import postings as jobs


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_clean_postings_combines_the_single_cleaning_jobs(spark, folder, request):
    data = request.getfixturevalue(folder)
    both = jobs.clean_postings(spark, data)
    parts = {
        "posting_age_days": jobs.posting_age_clamped,
        "onet_code_normalized": jobs.compact_occupation_code,
        "education_clean": jobs.clean_education,
        "is_ghost_job": jobs.ghost_flag,
        "is_remote_job": jobs.remote_flag,
    }
    for column, job in parts.items():
        assert _same_rows(both.select("job_id", "source_file", column), job(spark, data).select("job_id", "source_file", column)), column
    pair = jobs.clean_experience_license(spark, data).select("job_id", "source_file", "experience_clean", "license_clean")
    assert _same_rows(both.select("job_id", "source_file", "experience_clean", "license_clean"), pair)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_load_postings_cleans_education_in_place_and_keeps_every_row(spark, folder, request):
    data = request.getfixturevalue(folder)
    loaded = jobs.load_postings(spark, data)
    assert loaded.count() == jobs.scan_postings(spark, data).count()
    cleaned = jobs.clean_education(spark, data).select(
        "job_id", "source_file", F.col("education_clean").alias("requirements_min_education")
    )
    # source_file is not among the 21 columns; the period stands in for it.
    got = loaded.select("job_id", "period", "requirements_min_education")
    want = cleaned.select(
        "job_id", F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01"))).alias("period"),
        "requirements_min_education",
    )
    assert _same_rows(got, want)


def test_load_postings_with_no_matching_file_is_empty_with_its_columns(spark, sf_small):
    loaded = jobs.load_postings(spark, sf_small)
    none = jobs.load_postings(spark, sf_small, file_pattern="no-such-month")
    assert none.count() == 0
    assert none.schema == loaded.schema
    some = jobs.load_postings(spark, sf_small, file_pattern=r"^2023-0[1-3]")
    assert some.count() == jobs.postings_by_file_pattern(spark, sf_small, r"^2023-0[1-3]", "regex").count()
