"""Readers for the posting tables and lookups, with declared schemas.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Schemas are declared, never inferred, so a month whose file is missing a
column or an empty selection still yields the full set of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()

# The 21 standard posting columns, in file order.
STANDARD_POSTING_COLUMNS = [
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
    "description",
    "ghostjob",
    "jobclass",
    "parameters_salary_min",
    "parameters_salary_max",
    "parameters_salary_unit",
    "requirements_min_education",
    "requirements_experience",
    "requirements_license",
    "application_company",
]

_POSTING_TYPES = {
    "job_id": L,
    "expired": L,
    "parameters_salary_min": D,
    "parameters_salary_max": D,
}

POSTINGS_SCHEMA = _schema(
    *[(c, _POSTING_TYPES.get(c, S)) for c in STANDARD_POSTING_COLUMNS],
    ("remote_flag", S),
    ("source_file", S),
)

SCHEMAS: dict[str, StructType] = {
    "postings": POSTINGS_SCHEMA,
    "stem_lookup": _schema(("soc_code", S), ("stem_group", S), ("education", S)),
    "job_zone_lookup": _schema(("code", S), ("job_zone", S)),
    "state_fips": _schema(("state_abbr", S), ("fips_code", S)),
    "boundary_areas": _schema(
        ("area_level", S), ("statefp", S), ("stusps", S), ("zcta5", S)
    ),
    "summary_cells": _schema(
        ("source_path", S), ("line_no", L), ("column_name", S), ("cell", S)
    ),
    "regression_points": _schema(("point_id", L), ("x", D), ("y", D)),
    "tag_scores": _schema(
        ("text_id", L),
        ("input_text", S),
        ("true_tag", S),
        ("tag_probs", ArrayType(D)),
        ("short_text", BooleanType()),
        ("mentions_cloud", BooleanType()),
    ),
    "tag_classes": _schema(("tag_index", L), ("tag", S)),
}


REQUIRED_POSTING_COLUMNS = ["job_id", "state", "date_compiled", "title", "ghostjob", "jobclass"]
"""Columns without which summaries would be thin or empty rather than fail."""


class DataFolder:
    """The tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def postings(self) -> DataFrame:
        return self.table("postings")

    def require_posting_columns(self) -> None:
        """Raise an error that names each posting file without a required column."""
        from jobsight.sources.intake import require_columns

        require_columns(self.spark, self.spark.read.schema(POSTINGS_SCHEMA).parquet(self.path("postings")).inputFiles())

    def stem_lookup(self) -> DataFrame:
        return self.table("stem_lookup")

    def job_zone_lookup(self) -> DataFrame:
        return self.table("job_zone_lookup")

    def state_fips(self) -> DataFrame:
        return self.table("state_fips")

    def boundary_areas(self) -> DataFrame:
        return self.table("boundary_areas")

    def summary_cells(self) -> DataFrame:
        return self.table("summary_cells")

    def regression_points(self) -> DataFrame:
        return self.table("regression_points")

    def tag_scores(self) -> DataFrame:
        return self.table("tag_scores")

    def tag_classes(self) -> DataFrame:
        return self.table("tag_classes")


def as_folder(spark: SparkSession, data: "str | DataFolder") -> DataFolder:
    """A folder path, or an already built folder (such as a staged one)."""
    return data if isinstance(data, DataFolder) else DataFolder(spark, data)


class StagedFolder(DataFolder):
    """A data folder whose postings were narrowed and written once elsewhere.

    Lookups still come from ``root``; ``postings()`` reads the staged copy
    with the declared types of its ``columns`` (all posting columns by
    default; the rest read as null), so no file footer is inferred.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        postings_path: str,
        columns: "list[str] | None" = None,
    ):
        super().__init__(spark, root)
        self.postings_path = postings_path
        names = columns or POSTINGS_SCHEMA.fieldNames()
        self.staged_schema = StructType([POSTINGS_SCHEMA[n] for n in names])

    def postings(self) -> DataFrame:
        staged = self.spark.read.schema(self.staged_schema).parquet(self.postings_path)
        return with_columns_if_absent(staged, POSTINGS_SCHEMA).select(*POSTINGS_SCHEMA.fieldNames())


def read_lookup_csv(spark: SparkSession, path: str, renames: dict[str, str]) -> DataFrame:
    """Read a lookup CSV with a header, every column as text.

    Headers are trimmed and then renamed by ``renames`` (for example
    ``{"SOC Code": "soc_code"}``).  A missing file is an error, not an empty
    table.
    """
    frame = spark.read.option("header", True).option("inferSchema", False).csv(path)
    trimmed = [c.strip() for c in frame.columns]
    frame = frame.toDF(*trimmed)
    return frame.withColumnsRenamed({k: v for k, v in renames.items() if k in trimmed})


def empty_postings(spark: SparkSession) -> DataFrame:
    """A posting table with no rows and the declared columns."""
    return spark.createDataFrame([], POSTINGS_SCHEMA)


def with_columns_if_absent(frame: DataFrame, schema: StructType) -> DataFrame:
    """Add any column of ``schema`` the frame lacks, as typed nulls."""
    missing = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema.fields
        if f.name not in frame.columns
    }
    return frame.withColumns(missing) if missing else frame
