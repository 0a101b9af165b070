"""Written outputs: partitioned reruns, backfill after a stop, group folders."""

from __future__ import annotations

import os

from jobsight.operators import yearly as yearly_ops
from jobsight.plans import monthly, yearly


def test_write_clean_postings_keeps_every_row(spark, sf_small):
    out = monthly.write_clean_postings(spark, sf_small)
    raw = spark.read.parquet(f"{sf_small}/postings.parquet").count()
    # A repeated lookup code repeats its rows, so never fewer rows than input.
    assert out.count() >= raw
    assert out.columns == [
        "period", "job_id", "state", "onet_norm", "soc_code", "post_age", "stem_group", "job_zone"
    ]


def test_one_period_of_clean_postings_is_replaced_alone(spark, sf_small, scratch):
    path = os.path.join(scratch, "clean")
    first = monthly.save_clean_postings(spark, sf_small, path).groupBy("period").count().orderBy("period").collect()
    period = str(first[-1]["period"])
    again = monthly.save_clean_postings(spark, sf_small, path, periods=[period])
    assert again.groupBy("period").count().orderBy("period").collect() == first
    # The rerun wrote that period only; the others are read where they were.
    months = {d: os.listdir(os.path.join(path, "months", d)) for d in os.listdir(os.path.join(path, "months"))}
    written = sorted(sum(name.startswith("period=") for name in names) for names in months.values())
    assert written == [1, len(first)]


def test_chosen_periods_are_tested_by_the_parquet_reader(spark, sf_small):
    from jobsight.sources.tables import DataFolder

    rows = monthly.postings_of(DataFolder(spark, sf_small), ["2023-01-01"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :].split("]")[0]
    assert "source_file" in pushed


def test_backfill_after_a_stop_equals_a_full_run(spark, sf_small, scratch):
    full = os.path.join(scratch, "full")
    monthly.run_monthly_job(spark, sf_small, full)
    periods = monthly.pending_periods(spark, sf_small, os.path.join(scratch, "none"))
    assert len(periods) > 1

    resumed = os.path.join(scratch, "resumed")
    monthly.run_monthly_job(spark, sf_small, resumed, periods=periods[:1])
    assert monthly.pending_periods(spark, sf_small, resumed) == periods[1:]
    assert monthly.incremental_backfill_run(spark, sf_small, resumed) == periods[1:]
    assert monthly.pending_periods(spark, sf_small, resumed) == []

    def written(root):
        return sorted(map(tuple, monthly.manifest(spark, root).collect()))

    assert written(full) == written(resumed)
    # A second backfill finds nothing to do and changes nothing.
    assert monthly.incremental_backfill_run(spark, sf_small, resumed) == []
    assert written(full) == written(resumed)


def test_monthly_job_writes_the_summary_tables(spark, sf_small, scratch):
    out = os.path.join(scratch, "m")
    names = monthly.run_monthly_job(spark, sf_small, out)
    assert len(names) == 22
    manifest = monthly.manifest(spark, out)
    # Every table with rows is there; hard-to-fill tables may be empty and
    # then leave no period folders.
    present = {r["table"] for r in manifest.select("table").distinct().collect()}
    assert {"by_state_postings_seen", "by_zip_STEM_groups", "occupation_by_onet", "topn_top_states"} <= present


def test_split_by_stem_group_writes_one_folder_per_group(spark, scratch):
    rows = [
        ("CA", "15-1121.00", "S&E", 3.0, 1.5),
        ("NY", "15-1132.00", "S&E-related", 2.0, 2.0),
        ("TX", None, None, 0.0, 0.0),
        ("WA", "15-1199.00", "STEM Middle/skill", 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "state string, onet_norm string, stem_group string, total_htf double, avg_htf double")
    path = os.path.join(scratch, "split")
    back = yearly.write_by_stem_group(df, path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("folder="))
    assert folders == ["folder=S&E", "folder=S&E-related", "folder=STEM Middle_skill", "folder=Uncategorized"]
    assert back.count() == 4
    assert sorted(r["folder"] for r in back.collect()) == [
        "S&E", "S&E-related", "STEM Middle_skill", "Uncategorized"
    ]
    assert yearly_ops.UNCATEGORIZED == "Uncategorized"


def test_empty_year_reads_back_empty(spark, sf_small):
    out = yearly.split_by_stem_group(spark, sf_small, year=1999)
    assert out.count() == 0
    assert out.columns == ["folder", "state", "onet_norm", "stem_group", "total_htf", "avg_htf"]


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_report_tables_from_the_staged_cohort_equal_the_direct_jobs(spark, sf_small, scratch):
    from jobsight.plans import report
    from jobsight.sources.tables import DataFolder

    staged = report.stage_report_postings(
        DataFolder(spark, sf_small), os.path.join(scratch, "cohort")
    )
    for name, job in report.REPORT_TABLES.items():
        assert _same_rows(job(spark, staged), job(spark, sf_small)), name


def test_report_tables_read_from_shared_cells_equal_the_direct_jobs(spark, sf_small, scratch):
    from jobsight.plans import report
    from jobsight.sources.tables import DataFolder

    staged = report.stage_report_postings(
        DataFolder(spark, sf_small), os.path.join(scratch, "cohort")
    )
    shared = []
    tables = report.report_tables(spark, staged, shared)
    assert list(tables) == list(report.REPORT_TABLES)
    assert len(shared) == 3
    try:
        for name, job in report.REPORT_TABLES.items():
            assert tables[name].columns == job(spark, sf_small).columns, name
            assert _same_rows(tables[name], job(spark, sf_small)), name
    finally:
        for frame in shared:
            frame.unpersist()
