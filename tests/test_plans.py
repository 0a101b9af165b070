"""Physical plans: lookups are broadcast, scans read only the columns a job
needs with filters pushed to Parquet, and Python runs only for NFKC."""

from __future__ import annotations

import re

from jobsight.plans import postings as jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def posting_read_schemas(text: str) -> list[str]:
    """The column lists of the scans of the posting table."""
    return [
        cols
        for cols, line in re.findall(r"FileScan parquet \[([^\]]*)\]([^\n]*)", text)
        if "postings.parquet" in line
    ]


def test_summary_scans_skip_wide_text(spark, sf_small):
    for job in (jobs.hard_to_fill_by_geo, jobs.geo_stem_age_pivot, jobs.pay_by_occupation, jobs.top_n):
        text = plan_text(job(spark, sf_small))
        schemas = posting_read_schemas(text)
        assert schemas, job.__name__
        for schema in schemas:
            assert "description" not in schema and "title" not in schema, job.__name__


def test_lookup_joins_are_broadcast(spark, sf_small):
    for job in (jobs.hard_to_fill_by_geo, jobs.geo_stem_pivot, jobs.join_job_zones, jobs.join_state_fips):
        text = plan_text(job(spark, sf_small))
        assert "BroadcastHashJoin" in text or "BroadcastExchange" in text, job.__name__
        assert "SortMergeJoin" not in text, job.__name__


def test_file_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(jobs.postings_by_file_pattern(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*StringContains\(source_file", text)


def test_python_only_for_unicode_normalisation(spark, sf_small):
    assert "ArrowEvalPython" in plan_text(jobs.clean_education(spark, sf_small))
    for job in (jobs.hard_to_fill_by_geo, jobs.clean_experience_license, jobs.hourly_pay_range, jobs.geo_stem_age_pivot):
        text = plan_text(job(spark, sf_small))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_aggregations_combine_before_the_shuffle(spark, sf_small):
    text = plan_text(jobs.hard_to_fill_by_geo(spark, sf_small))
    # A partial aggregate below the exchange and a final one above it.
    assert text.count("HashAggregate") >= 2 or text.count("ObjectHashAggregate") >= 2

