"""Take in a folder of monthly posting files, whatever their columns.

Every file's own columns are looked up before anything is stored.  Files that lack
a required column, or cannot be read, are set aside with the reason; the others are
stored together, matched by column name and with the usual types.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.sources.files import entry_name, list_files, union_posting_files
from jobsight.sources.tables import POSTINGS_SCHEMA, REQUIRED_POSTING_COLUMNS

LOOKUPS_AT_ONCE = 16


def file_columns(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str] | None]:
    """The columns of each Parquet file, None for one that is unreadable.

    An executor reads each footer; only column names reach the driver.
    """

    def columns(path: str) -> list[str] | None:
        try:
            return spark.read.option("ignoreCorruptFiles", False).parquet(path).columns
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        except Exception as error:
            if "FAILED_READ_FILE" not in str(error) and "CANNOT_READ_FILE_FOOTER" not in str(error):
                raise
        return None

    with ThreadPoolExecutor(max_workers=LOOKUPS_AT_ONCE) as pool:
        return dict(zip(paths, pool.map(columns, paths)))


def require_columns(spark: SparkSession, paths: Sequence[str], required: Sequence[str] = REQUIRED_POSTING_COLUMNS) -> None:
    """Raise an error that names every file without a required column."""
    faults = []
    for path, columns in file_columns(spark, paths).items():
        missing = [c for c in required if c not in (columns or [])]
        if missing:
            faults.append(f"{path} has no column {', '.join(missing)}" if columns is not None else f"{path} is unreadable")
    if faults:
        raise ValueError("; ".join(faults))


def take_in(spark: SparkSession, folder: str, stored: str, required: Sequence[str] = REQUIRED_POSTING_COLUMNS) -> DataFrame:
    """Store the usable files of ``folder`` as one Parquet table at ``stored``; one row per file.

    A month that Spark wrote as a folder of part files counts as one file of that
    name.  ``missing_columns`` lists the posting columns that a file lacks, null if
    it is unreadable; ``rows_stored`` and ``postings_stored`` (distinct ids) are 0
    for a file set aside.
    """
    expected = [c for c in POSTINGS_SCHEMA.fieldNames() if c != "source_file"]
    paths = list_files(spark, folder)
    parts: dict[str, list[list[str] | None]] = {}
    columns = file_columns(spark, paths)
    for path in paths:
        parts.setdefault(entry_name(path), []).append(columns[path])
    report = {}
    for name, found in parts.items():
        if None in found:
            report[name] = (False, None)
        else:
            missing = sorted(c for c in expected if any(c not in own for own in found))
            report[name] = (not set(required) & set(missing), ",".join(missing))
    usable = [path for path in paths if report[entry_name(path)][0]]
    union_posting_files(spark, usable).write.parquet(stored)
    counts = spark.read.schema(POSTINGS_SCHEMA).parquet(stored).groupBy("source_file")
    counts = counts.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("job_id").alias("postings"))
    rows = [(name, *values) for name, values in report.items()]
    files = spark.createDataFrame(rows, "source_file string, accepted boolean, missing_columns string")
    return files.join(counts, "source_file", "left").select(
        "source_file",
        "accepted",
        "missing_columns",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_stored"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings_stored"),
    )
