"""Runnable posting jobs: each takes ``(spark, data_dir)`` and returns a
DataFrame over the whole posting table of that folder.  ``data_dir`` may
also be a built ``DataFolder`` (a staged one, for jobs that share a scan).

The shared steps are ``base_postings`` (period and occupation codes) and
``stem_postings`` (the STEM cohort).  All derivations are lazy column
expressions, so each job's plan reads only the columns it needs and
Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.functions.dates import utc_day
from jobsight.operators import cleaning, file_check, geography, hard_to_fill, lookups, places, summaries, terms, trends, vacancies
from jobsight.sources.files import read_postings
from jobsight.sources.tables import STANDARD_POSTING_COLUMNS, DataFolder, as_folder

PASS = ["job_id", "source_file"]


def base_postings(data: DataFolder) -> DataFrame:
    """Postings with ``period``, ``onet_norm`` and ``soc_code``."""
    return data.postings().transform(cleaning.with_period).transform(cleaning.with_occupation_codes)


def stem_postings(data: DataFolder) -> DataFrame:
    """The STEM cohort (ghost jobs included), with places and ``post_age``."""
    cohort = lookups.stem_cohort(base_postings(data), data.stem_lookup())
    return cohort.transform(cleaning.with_place).transform(cleaning.with_post_age)


# ---------------------------------------------------------------- cleaning


def hourly_pay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_hourly_pay_range)
    return df.select(*PASS, "pay_min_hr", "pay_max_hr")


def hourly_pay_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_hourly_pay_midpoint)
    return df.select(*PASS, "hourly_pay")


def compact_occupation_code(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_compact_occupation_code)
    return df.select(*PASS, "onet_code_normalized")


def ghost_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_ghost_flag)
    return df.select(*PASS, "ghostjob", "is_ghost_job")


def remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_remote_flag)
    return df.select(*PASS, "remote_flag", "is_remote_job")


def clean_education(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_clean_education)
    return df.select(*PASS, "education_clean")


def clean_experience_license(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_clean_experience_license)
    return df.select(*PASS, "experience_clean", "license_clean")


def work_mode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_work_mode_flags)
    return df.select(*PASS, "is_remote", "is_onsite")


def occupation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_occupation_codes)
    return df.select(*PASS, "onet_raw", "onet_norm", "soc_code")


def text_geo_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_geo_hygiene)
    return df.select(*PASS, "title", "description", "city", "zip")


def open_seen_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_open_seen_dates)
    return df.select(
        *PASS, "compiled_ts", "acquired_ts", "expired_ts", "ymd_open", "ymd_seen"
    )


def post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_post_age)
    return df.select(*PASS, "post_age")


def posting_age_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.with_posting_age_clamped)
    return df.select(*PASS, "posting_age_days")


def ghost_job_views(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().select(*PASS, "ghostjob")
    return cleaning.ghost_job_views(df).select("view", *PASS, "ghostjob")


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    df = as_folder(spark, data_dir).postings().transform(cleaning.clean_postings)
    return df.select(
        *PASS,
        "posting_age_days",
        "onet_code_normalized",
        "education_clean",
        "experience_clean",
        "license_clean",
        "is_ghost_job",
        "is_remote_job",
    )


def scan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 standard columns and ``source_file`` of every posting, as
    stored: a plain scan that reads only the chosen columns."""
    data = as_folder(spark, data_dir)
    return read_postings(spark, data.path("postings"), [*STANDARD_POSTING_COLUMNS, "source_file"])


def load_postings(
    spark: SparkSession, data_dir: str, file_pattern: str | None = None
) -> DataFrame:
    """The 21 standard columns with education cleaned in place, plus ``period``.

    With ``file_pattern`` (a regular expression), only rows whose file name
    contains a match are kept; no match gives an empty table with the same
    columns.
    """
    df = as_folder(spark, data_dir).postings()
    if file_pattern is not None:
        df = df.filter(F.regexp(F.col("source_file"), F.lit(file_pattern)))
    df = cleaning.with_clean_education(df, into="requirements_min_education")
    return df.transform(cleaning.with_period).select(*STANDARD_POSTING_COLUMNS, "period")


def postings_by_file_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "2023-", mode: str = "substring"
) -> DataFrame:
    """Rows of files whose name matches ``pattern``.

    ``mode='substring'`` is literal, case-sensitive containment (pushed to
    the Parquet reader as a string filter); ``mode='regex'`` is a regular
    expression search anywhere in the name.
    """
    df = as_folder(spark, data_dir).postings()
    name = F.col("source_file")
    if mode == "substring":
        df = df.filter(name.contains(pattern))
    elif mode == "regex":
        df = df.filter(F.regexp(name, F.lit(pattern)))
    else:
        raise ValueError(f"mode must be 'regex' or 'substring', not {mode!r}")
    return df.select("job_id", "source_file", "title")


# ---------------------------------------------------------------- lookups


def clean_stem_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.clean_stem_lookup(as_folder(spark, data_dir).stem_lookup())


def stem_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    postings = data.postings().transform(cleaning.with_occupation_codes)
    return lookups.stem_cohort(postings, data.stem_lookup()).select(*PASS, "soc_code")


def educator_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    postings = data.postings().transform(cleaning.with_occupation_codes)
    return lookups.educator_cohort(postings, data.stem_lookup()).select(*PASS, "soc_code")


def join_stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    postings = data.postings().transform(cleaning.with_occupation_codes)
    joined = lookups.join_stem_groups(postings, data.stem_lookup())
    return joined.select(*PASS, "soc_code", "stem_group", "education")


def join_job_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    postings = data.postings().transform(cleaning.with_occupation_codes)
    joined = lookups.join_job_zones(postings, data.job_zone_lookup())
    return joined.select(*PASS, "onet_norm", "job_zone")


def join_state_fips(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    joined = lookups.join_state_fips(data.postings(), data.state_fips())
    return joined.select(*PASS, "state", "fips_code")


# ---------------------------------------------------------------- geography

GEO_COLS = ["period", "geo_level", "state", "city", "zip"]


def geo_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = stem_postings(as_folder(spark, data_dir))
    return geography.geo_postings(cohort).select(*GEO_COLS, "postings_seen")


def stem_grouped(data: DataFolder) -> DataFrame:
    # Cohort rows with their STEM groups (k rows for k matching STEM rows).
    base = base_postings(data).transform(cleaning.with_place).transform(cleaning.with_post_age)
    return lookups.join_stem_groups(base, data.stem_lookup(), how="inner", stem_only=True)


def geo_stem_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    groups = lookups.stem_groups(data.stem_lookup())
    out = geography.geo_category_counts(stem_grouped(data), "stem_group", groups)
    return out.select(*GEO_COLS, "stem_group", "postings")


def geo_stem_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    groups = lookups.stem_groups(data.stem_lookup())
    out = geography.geo_category_age_stats(stem_grouped(data), "stem_group", groups)
    return out.select(*GEO_COLS, "stem_group", "median_post_age", "mean_post_age")


def zoned_stem(data: DataFolder) -> DataFrame:
    return lookups.join_job_zones(stem_postings(data), data.job_zone_lookup(), how="inner")


def geo_job_zone_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    zones = lookups.job_zones(data.job_zone_lookup())
    out = geography.geo_category_counts(zoned_stem(data), "job_zone", zones)
    return out.select(*GEO_COLS, "job_zone", "postings")


def geo_job_zone_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    zones = lookups.job_zones(data.job_zone_lookup())
    out = geography.geo_category_age_stats(zoned_stem(data), "job_zone", zones)
    return out.select(*GEO_COLS, "job_zone", "median_post_age", "mean_post_age")


def educator_grouped(data: DataFolder) -> DataFrame:
    # Educator-cohort rows with their educator categories.
    base = base_postings(data).transform(cleaning.with_place).transform(cleaning.with_post_age)
    joined = lookups.join_stem_groups(base, data.stem_lookup(), how="inner")
    return joined.filter(F.col("education").isNotNull())


def geo_educator_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    cats = lookups.educator_categories(data.stem_lookup())
    out = geography.geo_category_counts(educator_grouped(data), "education", cats)
    return out.select(*GEO_COLS, "education", "postings")


def geo_educator_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    cats = lookups.educator_categories(data.stem_lookup())
    out = geography.geo_category_age_stats(educator_grouped(data), "education", cats)
    return out.select(*GEO_COLS, "education", "median_post_age", "mean_post_age")


# ---------------------------------------------------------------- summaries


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = stem_postings(as_folder(spark, data_dir))
    return summaries.occupation_counts(cohort).select("period", "onet_norm", "postings")


def occupation_job_zone_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    zones = lookups.job_zones(data.job_zone_lookup())
    out = summaries.occupation_job_zone_pivot(zoned_stem(data), zones)
    return out.select("period", "onet_norm", "job_zone", "postings")


def credential_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = stem_postings(as_folder(spark, data_dir))
    return summaries.credential_counts(cohort).select("period", "credential", "value", "postings")


def _priced_stem(data: DataFolder) -> DataFrame:
    return stem_postings(data).transform(cleaning.with_hourly_pay_range)


def pay_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    out = summaries.pay_by_occupation(_priced_stem(as_folder(spark, data_dir)))
    return out.select("period", "onet_norm", "n_with_pay", "median_min_hr", "median_max_hr")


def approx_pay_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    out = summaries.approx_pay_by_occupation(_priced_stem(as_folder(spark, data_dir)))
    return out.select(
        "period", "onet_norm", "n_with_pay", "approx_median_min_hr", "approx_median_max_hr"
    )


def posting_age_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    aged = stem_postings(as_folder(spark, data_dir)).transform(cleaning.with_open_seen_dates)
    out = summaries.posting_age_trends(aged)
    return out.select(
        "period", "month", "avg_posting_age", "median_posting_age", "postings_count"
    )


def _national_stem(data: DataFolder) -> DataFrame:
    return cleaning.national_view(stem_postings(data)).transform(cleaning.with_open_seen_dates)


def daily_occupation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    out = summaries.daily_occupation_series(_national_stem(as_folder(spark, data_dir)))
    return out.select("period", "ymd_open", "onet_norm", "postings")


def daily_total_series(spark: SparkSession, data_dir: str) -> DataFrame:
    out = summaries.daily_total_series(_national_stem(as_folder(spark, data_dir)))
    return out.select("period", "ymd_open", "postings")


def top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return summaries.top_n(stem_postings(as_folder(spark, data_dir)), n)


def qa_sample(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    cohort = stem_postings(as_folder(spark, data_dir)).transform(cleaning.with_open_seen_dates)
    return summaries.qa_sample(cohort, size).select("period", *summaries.QA_COLUMNS)


def work_mode_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How STEM postings offer remote and on-site work, per month and occupation."""
    return summaries.work_modes(stem_postings(as_folder(spark, data_dir)).transform(cleaning.with_work_mode_flags))


def occupation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which STEM occupations gain or lose demand from month to month."""
    data = as_folder(spark, data_dir)
    # One value per monthly file.
    months = data.postings().transform(cleaning.with_period).select("period").distinct().dropna().collect()
    return trends.occupation_trends(lookups.stem_cohort(base_postings(data), data.stem_lookup()), sorted(r[0] for r in months))


def posting_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each monthly file have which fault."""
    data = as_folder(spark, data_dir)
    data.require_posting_columns()
    return file_check.file_faults(data.postings(), data.stem_lookup(), data.state_fips())


# ---------------------------------------------------------------- vacancies


def _history(data: DataFolder) -> DataFrame:
    # The ZIP code is taken as written.
    return vacancies.posting_history(base_postings(data).withColumn("zip", F.col("zipcode")))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per posting, merged from all monthly files that carry it."""
    return _history(as_folder(spark, data_dir)).drop("periods")


def vacancy_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vacancies seen, opened, closed and vanished per month and state."""
    data = as_folder(spark, data_dir)
    latest = data.postings().transform(cleaning.with_period).agg(F.max("period")).first()[0]
    return vacancies.vacancy_flow(_history(data), latest)


def vacancy_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vacancies stay open per STEM occupation, those still open included."""
    data = as_folder(spark, data_dir)
    dated = base_postings(data).transform(cleaning.with_open_seen_dates)
    days = {f"{c}_day": utc_day(F.col(f"{c}_ts")) for c in ("acquired", "expired", "compiled")}
    lengths = vacancies.open_lengths(dated.withColumns(days))
    return vacancies.vacancy_duration(lookups.stem_cohort(lengths, data.stem_lookup()))


def hiring_spells(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Unbroken periods in which a company advertised for an occupation in a state."""
    dated = base_postings(as_folder(spark, data_dir)).transform(cleaning.with_open_seen_dates)
    return vacancies.hiring_spells(dated, gap_days)


def mended_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting's state, city and ZIP, mended from its other place fields."""
    data = as_folder(spark, data_dir)
    out = places.mended_places(data.postings(), data.state_fips(), data.boundary_areas())
    return out.select(*PASS, "state", "city", "zip", "state_inferred", "city_inferred")


def occupation_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of the descriptions set each STEM occupation apart."""
    data = as_folder(spark, data_dir)
    return terms.occupation_terms(lookups.stem_cohort(base_postings(data), data.stem_lookup()))


# ---------------------------------------------------------------- hard to fill

HTF_STATS = ["hard_to_fill_count", "avg_posting_age", "median_posting_age"]


def hard_to_fill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = hard_to_fill.hard_to_fill(stem_postings(as_folder(spark, data_dir)))
    return out.select("period", "onet_norm", *HTF_STATS)


def hard_to_fill_by_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    out = hard_to_fill.hard_to_fill_by_geo(stem_postings(as_folder(spark, data_dir)))
    return out.select("period", "geo_level", "geo", "onet_norm", *HTF_STATS)


def hard_to_fill_by_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-to-fill occupations per period and city within its state."""
    out = hard_to_fill.hard_to_fill_by_state_city(stem_postings(as_folder(spark, data_dir)))
    return out.select("period", "state", "city", "onet_norm", *HTF_STATS)


def top_occupation_per_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    top = hard_to_fill.top_occupation_per_geo(hard_to_fill_by_geo(spark, data_dir))
    return top.select("period", "geo_level", "geo", "onet_norm", *HTF_STATS)


def htf_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    data = as_folder(spark, data_dir)
    top = top_occupation_per_geo(spark, data_dir)
    return hard_to_fill.htf_map_table(top, data.state_fips(), data.boundary_areas())
