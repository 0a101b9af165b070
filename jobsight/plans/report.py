"""The STEM and educator geography report.

Seven tables per geography level (postings, STEM groups, job zones,
educator categories, and the three age pivots) built from shared cohorts,
plus the daily series, pay, credentials and the review sample.  Each table
covers the state, city and ZIP levels at once and is written partitioned by
period.

Plan shape at scale: the raw postings are scanned once.  Rows of either
cohort (STEM or educator) are kept with the posting columns the tables use
(no description or job class) and written to the run folder; the twelve
tables then read that narrow copy, so a lost executor or a later table
never rescans the raw files.  The count and age tables of one category
(STEM group, job zone, educator category) are both read from one persisted
aggregation per place and category, so the narrow copy is aggregated three
times for those six tables rather than six.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsight.operators import cleaning, geography, lookups, summaries
from jobsight.operators.long_form import KEY_TYPES, long_form
from jobsight.plans import postings as P
from jobsight.session import new_run_dir
from jobsight.sources.sinks import manifest, write_tables_sharing
from jobsight.sources.tables import DataFolder, StagedFolder

REPORT_TABLES = {
    "postings_seen": P.geo_postings,
    "stem_groups": P.geo_stem_pivot,
    "job_zones": P.geo_job_zone_pivot,
    "educator_categories": P.geo_educator_pivot,
    "stem_age": P.geo_stem_age_pivot,
    "job_zone_age": P.geo_job_zone_age_pivot,
    "educator_age": P.geo_educator_age_pivot,
    "daily_occupation": P.daily_occupation_series,
    "daily_total": P.daily_total_series,
    "pay_by_occupation": P.pay_by_occupation,
    "credentials": P.credential_counts,
    "qa_sample": P.qa_sample,
}

# Posting columns the report's tables read.
REPORT_COLUMNS = [
    "job_id",
    "date_compiled",
    "date_acquired",
    "expired",
    "expired_date",
    "state",
    "city",
    "zipcode",
    "classifications_onet_code",
    "classifications_onet_code_25",
    "title",
    "ghostjob",
    "parameters_salary_min",
    "parameters_salary_max",
    "parameters_salary_unit",
    "requirements_min_education",
    "requirements_experience",
    "requirements_license",
    "application_company",
    "source_file",
]


def stage_report_postings(data: DataFolder, path: str) -> StagedFolder:
    """Write the report's cohort rows once and return a folder reading them."""
    base = data.postings().transform(cleaning.with_occupation_codes)
    cohort = lookups.stem_or_educator_cohort(base, data.stem_lookup())
    cohort.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(path)
    return StagedFolder(data.spark, data.root, path, REPORT_COLUMNS)


def _category_sources(staged: DataFolder) -> dict[tuple[str, str], tuple[DataFrame, str, list[str]]]:
    # (count table, age table) -> (rows, category column, category list)
    return {
        ("stem_groups", "stem_age"): (
            P.stem_grouped(staged), "stem_group", lookups.stem_groups(staged.stem_lookup())
        ),
        ("job_zones", "job_zone_age"): (
            P.zoned_stem(staged), "job_zone", lookups.job_zones(staged.job_zone_lookup())
        ),
        ("educator_categories", "educator_age"): (
            P.educator_grouped(staged), "education", lookups.educator_categories(staged.stem_lookup())
        ),
    }


def report_tables(
    spark: SparkSession, staged: DataFolder, shared: list[DataFrame]
) -> dict[str, DataFrame]:
    """The report's tables over a staged cohort.

    Each category's count and age tables read one aggregation, persisted and
    appended to ``shared`` (the caller fills and releases it); the other
    tables are the plain jobs.  Rows equal those of ``REPORT_TABLES``.
    """
    sources = _category_sources(staged)
    from_cells = {name for pair in sources for name in pair}
    tables = {
        name: job(spark, staged) for name, job in REPORT_TABLES.items() if name not in from_cells
    }
    keys = P.GEO_COLS
    for (count_name, age_name), (rows, category, values) in sources.items():
        cells = geography.category_cells(geography.explode_levels(rows), keys, category, values)
        cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
        shared.append(cells)
        tables[count_name] = geography.counts_from_cells(cells, keys, category, values).select(
            *keys, category, "postings"
        )
        tables[age_name] = geography.age_stats_from_cells(cells, keys, category, values).select(
            *keys, category, "median_post_age", "mean_post_age"
        )
    return {name: tables[name] for name in REPORT_TABLES}


def build_geography_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[str]:
    data = DataFolder(spark, data_dir)
    data.require_posting_columns()
    staged = stage_report_postings(data, f"{out_dir}/_cohort")
    shared: list[DataFrame] = []
    tables = report_tables(spark, staged, shared)
    return write_tables_sharing(tables, shared, out_dir)


def geography_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report to a fresh folder; rows written per table and period."""
    out = new_run_dir(spark, "geography_report")
    build_geography_report(spark, data_dir, out)
    return manifest(spark, out)


TABLE_JOBS = {
    "postings_seen": "geo_postings",
    "stem_groups": "geo_stem_pivot",
    "job_zones": "geo_job_zone_pivot",
    "educator_categories": "geo_educator_pivot",
    "stem_age": "geo_stem_age_pivot",
    "job_zone_age": "geo_job_zone_age_pivot",
    "educator_age": "geo_educator_age_pivot",
    "daily_occupation": "daily_occupation_series",
    "daily_total": "daily_total_series",
    "pay_by_occupation": "pay_by_occupation",
    "credentials": "credential_counts",
    "qa_sample": "qa_sample",
}
"""The job that computes each table of the report."""

LONG_KEYS = ["period", "geo_level", "state", "city", "zip", "ymd_open", "onet_norm", "category_type", "category"]


def _sample_lines(sample: DataFrame) -> DataFrame:
    """The review sample in the report's long form: a row per line and column, as text."""
    order = Window.partitionBy("period").orderBy(*[F.asc_nulls_first(c) for c in summaries.QA_COLUMNS])
    shown = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("string").alias("text")) for c in summaries.QA_COLUMNS])
    lines = sample.withColumn("line", F.row_number().over(order)).select("period", "line", F.inline(shown))
    fixed = {"category_type": F.lit("line"), "category": F.col("line").cast("string"), "period": F.col("period")}
    return lines.select(
        F.lit("qa_sample").alias("table"),
        *[fixed.get(k, F.lit(None)).cast(KEY_TYPES[k]).alias(k) for k in LONG_KEYS],
        "measure",
        F.lit(None).cast("double").alias("value"),
        "text",
    )


def geography_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and the hourly pay of its postings; all its tables in long form."""
    out = new_run_dir(spark, "geography_report")
    build_geography_report(spark, data_dir, out)
    staged = StagedFolder(spark, data_dir, f"{out}/_cohort", REPORT_COLUMNS)
    pay = P.hourly_pay_range(spark, staged).filter("pay_min_hr is not null or pay_max_hr is not null")
    pay.write.parquet(f"{out}/_hourly_pay")
    tables = {TABLE_JOBS[name]: job(spark, staged) for name, job in REPORT_TABLES.items()}
    sample = tables.pop("qa_sample")
    numbers = long_form(tables, LONG_KEYS).withColumn("text", F.lit(None).cast("string"))
    return numbers.unionByName(_sample_lines(sample))
