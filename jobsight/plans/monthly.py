"""The monthly job and its sinks: clean and classify STEM postings, build the
22 summary tables for every period in one run, write them partitioned by
period, record completion, and rerun only unfinished periods.

Plan shape at scale: one scan of the posting columns the summaries need counts
all of their cells (``operators.monthly_cells``).  The cells are written once to
the shared work folder, which cuts the lineage: the 22 summaries read only their
own part of them, and a lost executor costs a re-read rather than a rescan of the
raw postings.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.dates import period_of_file
from jobsight.operators import cleaning, geography, lookups, monthly_cells, summaries
from jobsight.session import new_run_dir
from jobsight.sources.month_store import MonthStore, read_if_there
from jobsight.sources.sinks import (
    empty_outdated,
    manifest,
    partition_files,
    write_tables,
)
from jobsight.sources.tables import DataFolder, as_folder

log = logging.getLogger(__name__)

COMPLETION_TABLE = "_completed_periods"


def postings_of(data: DataFolder, periods: Sequence[str] | None) -> DataFrame:
    """All postings, or those of ``periods``.

    Months are chosen by the names of their files, which the Parquet reader can
    test before it reads rows; a period computed per row would read everything.
    """
    if periods is None:
        return data.postings()
    files = data.postings().select("source_file").distinct()
    wanted = [F.lit(p).cast("date") for p in periods]
    names = [r[0] for r in files.filter(period_of_file(F.col("source_file")).isin(wanted)).collect()]
    return data.postings().filter(F.col("source_file").isin(names))


def count_month_cells(postings: DataFrame, data: DataFolder, stem_only: bool = True) -> DataFrame:
    """The cells of raw postings, over the STEM cohort by default."""
    rows = (
        postings.transform(cleaning.with_period)
        .transform(cleaning.with_occupation_codes)
        .transform(cleaning.with_place)
        .transform(cleaning.with_post_age)
        .transform(cleaning.with_open_seen_dates)
    )
    return monthly_cells.count_cells(rows, data.stem_lookup(), data.job_zone_lookup(), stem_only)


def stage_cells(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Write cells once, a folder for each part, and read them back (lineage cut)."""
    path = new_run_dir(spark, "monthly-cells")
    cells.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    # With the schema given, a run without any rows reads back as an empty table.
    return spark.read.schema(monthly_cells.CELL_SCHEMA).parquet(path)


def month_tables(cells: DataFrame, data: DataFolder) -> dict[str, DataFrame]:
    """The ten tables of added-up cells, with the categories of the lookups of ``data``."""
    groups, zones = lookups.stem_groups(data.stem_lookup()), lookups.job_zones(data.job_zone_lookup())
    return monthly_cells.tables_of_cells(cells, groups, zones)


def summary_tables(cells: DataFrame, data: DataFolder) -> dict[str, DataFrame]:
    """The 22 monthly tables, by their file names, all keyed by ``period``."""
    groups, zones = lookups.stem_groups(data.stem_lookup()), lookups.job_zones(data.job_zone_lookup())
    found = monthly_cells.tables_of_cells(cells, groups, zones)
    tables: dict[str, DataFrame] = {}
    for level, columns in {"state": ["state"], "city": ["state", "city"], "zip": ["state", "zip"]}.items():
        place = ["period", *columns]
        at = F.col("geo_level") == F.lit(level)
        tables[f"by_{level}_postings_seen"] = found["geo_postings"].filter(at).select(*place, "postings_seen")
        for name, source, category, values in (
            ("STEM_groups", "geo_stem_pivot", "stem_group", groups),
            ("job_zones", "geo_job_zone_pivot", "job_zone", zones),
        ):
            rows = found[source].filter(at)
            tables[f"by_{level}_{name}"] = geography.category_columns(rows, place, category, values)
        tables[f"hard_to_fill_signals_{level}"] = found["hard_to_fill_by_geo"].filter(at).select(
            "period", F.col("geo").alias(level), "onet_norm", *_HTF
        )
    tables["occupation_by_onet"] = found["occupation_counts"]
    tables["occupation_job_zone_stats"] = geography.category_columns(
        found["occupation_job_zone_pivot"], ["period", "onet_norm"], "job_zone", zones
    )
    for kind, column in summaries.CREDENTIAL_COLUMNS.items():
        tables[f"credentials_{kind}_counts"] = found["credential_counts"].filter(
            F.col("credential") == F.lit(kind)
        ).select("period", F.col("value").alias(column), "postings")
    tables["hard_to_fill_signals"] = found["hard_to_fill"]
    tables["posting_age_trends"] = found["posting_age_trends"]
    for dim, name in (("state", "states"), ("onet_norm", "onet"), ("application_company", "companies")):
        tables[f"topn_top_{name}"] = found["top_n"].filter(F.col("dimension") == F.lit(dim)).select(
            "period", "rank", F.col("value").alias(dim), "postings"
        )
    return tables


_HTF = ["hard_to_fill_count", "avg_posting_age", "median_posting_age"]


def write_summary_tables(
    spark: SparkSession, cells: DataFrame, data: DataFolder, out_dir: str, periods: Sequence[str] | None = None
) -> list[str]:
    """Write the 22 tables of staged cells and record their periods as complete.

    ``periods`` are the ones that the run replaces (default: all); a table without
    rows for one of them is left empty there.  Completion is recorded only after
    every table is written.
    """
    tables = summary_tables(cells, data)
    before = partition_files(spark, out_dir)
    written = write_tables(tables, out_dir)
    empty_outdated(spark, tables, out_dir, before, periods)
    # Every period the run covered is done, including one whose postings hold
    # no STEM rows (it has nothing to write but must not stay pending).
    covered = cells.filter((F.col("part") == monthly_cells.COVERED) & F.col("period").isNotNull())
    done = covered.select("period", F.lit(datetime.now(timezone.utc).isoformat()).alias("completed_at"))
    done.write.mode("append").parquet(f"{out_dir}/{COMPLETION_TABLE}")
    return written


def run_monthly_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    periods: Sequence[str] | None = None,
    stem_only: bool = True,
) -> list[str]:
    """Build and write the 22 tables for all periods (or only ``periods``,
    given as 'YYYY-MM-DD' month starts), over STEM postings or all."""
    data = as_folder(spark, data_dir)
    cells = stage_cells(spark, count_month_cells(postings_of(data, periods), data, stem_only))
    written = write_summary_tables(spark, cells, data, out_dir, periods)
    log.info("monthly job wrote %d tables to %s", len(written), out_dir)
    return written


def completed_periods(spark: SparkSession, out_dir: str) -> DataFrame:
    """Periods whose outputs were all written (empty if none yet)."""
    done = read_if_there(spark, f"{out_dir}/{COMPLETION_TABLE}", "period date, completed_at string")
    return done.select("period").distinct()


def _input_periods(data: DataFolder) -> DataFrame:
    """Distinct dated periods of the posting files (a one-column scan)."""
    periods = data.postings().select(period_of_file(F.col("source_file")).alias("period"))
    return periods.filter(F.col("period").isNotNull()).distinct()


def pending_periods(spark: SparkSession, data_dir: str, out_dir: str) -> list[str]:
    """Periods present in the input but not recorded as complete."""
    present = _input_periods(as_folder(spark, data_dir))
    todo = present.join(
        completed_periods(spark, out_dir), "period", "left_anti"
    )
    return sorted(str(r[0]) for r in todo.collect())


def incremental_backfill_run(spark: SparkSession, data_dir: str, out_dir: str) -> list[str]:
    """Run the monthly job only for periods whose outputs are incomplete."""
    todo = pending_periods(spark, data_dir, out_dir)
    if todo:
        run_monthly_job(spark, data_dir, out_dir, periods=todo)
    return todo


# ------------------------------------------------------------ query entries


def monthly_summary_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job into a fresh folder; rows written per table and period."""
    out = new_run_dir(spark, "monthly")
    run_monthly_job(spark, data_dir, out)
    return manifest(spark, out)


def write_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly tables written as CSV folders by period; what was written."""
    return monthly_summary_bundle(spark, data_dir)


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a stop and restart: run part of the periods, then backfill.

    The first run covers the earlier half of the periods; the backfill finds
    the rest incomplete and runs only those.  Returns each period with the
    run that produced it.
    """
    out = new_run_dir(spark, "backfill")
    todo = pending_periods(spark, data_dir, out)
    first = todo[: len(todo) // 2]
    if first:
        run_monthly_job(spark, data_dir, out, periods=first)
    second = incremental_backfill_run(spark, data_dir, out)
    rows = [(p, "first") for p in first] + [(p, "backfill") for p in second]
    return spark.createDataFrame(rows, "period string, run string").select(
        F.col("period").cast("date").alias("period"), "run"
    )


def save_clean_postings(
    spark: SparkSession, data_dir: str, path: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Save enriched postings in the month store at ``path`` and read them back.

    A rerun, of all periods or only ``periods``, replaces these as a whole, also
    those without rows, and leaves the others untouched.  Rows whose file names
    no month have no place in the store and are left out.
    """
    data = as_folder(spark, data_dir)
    rows = (
        postings_of(data, periods)
        .transform(cleaning.with_period)
        .transform(cleaning.with_occupation_codes)
        .transform(cleaning.with_post_age)
        .select("period", "job_id", "state", "onet_norm", "soc_code", "post_age")
    )
    rows = lookups.join_stem_groups(rows, data.stem_lookup()).drop("education")
    rows = lookups.join_job_zones(rows, data.job_zone_lookup()).filter("period is not null")
    rows = rows.select("period", "job_id", "state", "onet_norm", "soc_code", "post_age", "stem_group", "job_zone")
    if periods is None:
        months = [r["period"] for r in _input_periods(data).collect()]
    else:
        months = [date.fromisoformat(p) for p in periods]
    store = MonthStore(spark, path, rows.schema)
    return store.read(store.deliver(rows, months))


def write_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``save_clean_postings`` into a fresh folder."""
    return save_clean_postings(spark, data_dir, f"{new_run_dir(spark, 'clean_postings')}/postings")
