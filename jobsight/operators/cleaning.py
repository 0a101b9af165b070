"""Row-level cleaning and derivation jobs over posting tables.

Each function takes a DataFrame and returns it with columns added (or, for
the views, filtered).  They compose with ``DataFrame.transform`` and stay
narrow: no shuffle, nothing leaves the JVM except the NFKC step of
``with_clean_education``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from jobsight.functions import codes, dates, flags, pay, text


def _dtype(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def is_one(df: DataFrame, name: str) -> Column:
    """True when a flag column equals 1, whether stored as number, bool or text."""
    col, dtype = F.col(name), _dtype(df, name)
    if isinstance(dtype, NumericType):
        return col == F.lit(1)
    return col.cast(StringType()).try_cast("double") == F.lit(1.0)


def with_period(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """``period``: first day of the month named by the YYYY-MM in the file name."""
    return df.withColumn("period", dates.period_of_file(F.col(source_col)))


def with_occupation_codes(df: DataFrame) -> DataFrame:
    """``onet_raw``, ``onet_norm`` and ``soc_code`` from the two code columns."""
    raw = codes.onet_raw(
        F.col("classifications_onet_code_25"), F.col("classifications_onet_code")
    )
    norm = codes.onet_norm(raw)
    return df.withColumns(
        {"onet_raw": raw, "onet_norm": norm, "soc_code": codes.soc_code(norm)}
    )


def with_geo_hygiene(df: DataFrame) -> DataFrame:
    """Null title or description becomes ''; '' city or ZIP becomes null.

    No trimming: padded text and ZIPs missing leading zeros pass unchanged.
    """
    return df.withColumns(
        {
            "title": F.coalesce(F.col("title"), F.lit("")),
            "description": F.coalesce(F.col("description"), F.lit("")),
            "city": text.empty_to_null(F.col("city")),
            "zip": text.empty_to_null(F.col("zipcode")),
        }
    )


def with_place(df: DataFrame) -> DataFrame:
    """Only the place columns of ``with_geo_hygiene`` (``city`` and ``zip``)."""
    return df.withColumns(
        {
            "city": text.empty_to_null(F.col("city")),
            "zip": text.empty_to_null(F.col("zipcode")),
        }
    )


def with_open_seen_dates(df: DataFrame) -> DataFrame:
    """UTC timestamps of the three dates, and the open and seen days."""
    compiled = dates.parse_utc(F.col("date_compiled"))
    acquired = dates.parse_utc(F.col("date_acquired"))
    expired = dates.parse_utc(F.col("expired_date"))
    return df.withColumns(
        {
            "compiled_ts": compiled,
            "acquired_ts": acquired,
            "expired_ts": expired,
        }
    ).withColumns(
        {
            "ymd_open": dates.utc_day(F.coalesce("acquired_ts", "compiled_ts")),
            "ymd_seen": dates.utc_day(F.col("compiled_ts")),
        }
    )


def _age_days(df: DataFrame) -> Column:
    return dates.whole_days_between(
        dates.parse_utc(F.col("date_acquired")), dates.parse_utc(F.col("expired_date"))
    )


def with_post_age(df: DataFrame) -> DataFrame:
    """``post_age``: whole days from acquisition to expiry, expired rows only.

    Negative ages are kept; a missing or unreadable date gives null.
    """
    return df.withColumn("post_age", F.when(is_one(df, "expired"), _age_days(df)))


def with_posting_age_clamped(df: DataFrame) -> DataFrame:
    """``posting_age_days``: the same difference for every row, at least 0."""
    age = _age_days(df)
    return df.withColumn("posting_age_days", F.when(age < 0, F.lit(0)).otherwise(age))


def with_ghost_flag(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "is_ghost_job", flags.ghost_flag(F.col("ghostjob"), _dtype(df, "ghostjob"))
    )


def with_remote_flag(df: DataFrame) -> DataFrame:
    """``is_remote_job``; every row is false when the column is absent."""
    if "remote_flag" not in df.columns:
        return df.withColumn("is_remote_job", F.lit(False))
    return df.withColumn(
        "is_remote_job", flags.remote_flag(F.col("remote_flag"), _dtype(df, "remote_flag"))
    )


def national_view(df: DataFrame) -> DataFrame:
    """Postings without ghost jobs; null or unrecognised flags stay."""
    return df.filter(~flags.ghost_flag(F.col("ghostjob"), _dtype(df, "ghostjob")))


def regional_view(df: DataFrame) -> DataFrame:
    """All postings, ghost jobs included."""
    return df


def ghost_job_views(df: DataFrame) -> DataFrame:
    """Both views stacked, tagged by ``view`` ('regional' or 'national')."""
    return regional_view(df).withColumn("view", F.lit("regional")).unionByName(
        national_view(df).withColumn("view", F.lit("national"))
    )


def with_compact_occupation_code(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "onet_code_normalized",
        codes.compact_occupation_code(F.col("classifications_onet_code")),
    )


def with_clean_education(df: DataFrame, into: str = "education_clean") -> DataFrame:
    return df.withColumn(into, text.clean_education(F.col("requirements_min_education")))


def with_clean_experience_license(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "experience_clean": text.clean_token(F.col("requirements_experience")),
            "license_clean": text.clean_token(F.col("requirements_license")),
        }
    )


def clean_postings(df: DataFrame) -> DataFrame:
    """Add the seven cleaned columns to every posting in one narrow pass."""
    return (
        df.transform(with_posting_age_clamped)
        .transform(with_compact_occupation_code)
        .transform(with_clean_education)
        .transform(with_clean_experience_license)
        .transform(with_ghost_flag)
        .transform(with_remote_flag)
    )


def with_hourly_pay_range(df: DataFrame) -> DataFrame:
    """``pay_min_hr`` and ``pay_max_hr``, each bound converted on its own."""
    unit = F.col("parameters_salary_unit")
    return df.withColumns(
        {
            "pay_min_hr": pay.hourly_bound(F.col("parameters_salary_min"), unit),
            "pay_max_hr": pay.hourly_bound(F.col("parameters_salary_max"), unit),
        }
    )


def with_hourly_pay_midpoint(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hourly_pay",
        pay.hourly_pay_midpoint(
            F.col("parameters_salary_min"),
            F.col("parameters_salary_max"),
            F.col("parameters_salary_unit"),
        ),
    )


def with_work_mode_flags(df: DataFrame) -> DataFrame:
    """``is_remote`` and ``is_onsite`` from keywords in job class or description."""
    jobclass, description = F.col("jobclass"), F.col("description")
    return df.withColumns(
        {
            "is_remote": flags.contains_any(jobclass, flags.REMOTE_KEYWORDS)
            | flags.contains_any(description, flags.REMOTE_KEYWORDS),
            "is_onsite": flags.contains_any(jobclass, flags.ONSITE_KEYWORDS)
            | flags.contains_any(description, flags.ONSITE_KEYWORDS),
        }
    )
