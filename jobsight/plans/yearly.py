"""Runnable yearly hard-to-fill jobs over the monthly summary cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.operators import hard_to_fill, panels, yearly
from jobsight.plans import postings
from jobsight.session import new_run_dir
from jobsight.sources.sinks import write_partitioned
from jobsight.sources.tables import DataFolder

DEFAULT_YEAR = 2023


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFolder, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data, panels.stack_families(data.summary_cells())


def yearly_hard_to_fill(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    data, stacked = _inputs(spark, data_dir)
    return yearly.yearly_hard_to_fill(stacked, data.stem_lookup(), year)


def label_top_occupation(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return yearly.label_top_occupation(yearly_hard_to_fill(spark, data_dir, year))


def complete_geographies(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    data, stacked = _inputs(spark, data_dir)
    summary = yearly.yearly_hard_to_fill(stacked, data.stem_lookup(), year)
    return yearly.complete_geographies(summary, stacked, year)


def write_by_stem_group(completed: DataFrame, path: str) -> DataFrame:
    """Write one folder per STEM group and return what reads back, with the ``folder``."""
    rows = yearly.group_folder(completed)
    write_partitioned(rows, path, fmt="parquet", partition_by=("folder",))
    spark = completed.sparkSession
    # Read with the written schema: a year with no rows leaves no part files,
    # and the result is then an empty table rather than a schema error.
    return spark.read.schema(rows.schema).parquet(path).select("folder", *completed.columns)


def split_by_stem_group(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    path = f"{new_run_dir(spark, 'yearly_split')}/by_stem_group"
    return write_by_stem_group(complete_geographies(spark, data_dir, year), path)


def yearly_htf_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-to-fill occupations per year and ZIP code, written as one table per STEM group."""
    summary = yearly.yearly_htf_by_zip(
        postings.hard_to_fill_by_geo(spark, data_dir),
        postings.geo_postings(spark, data_dir),
        DataFolder(spark, data_dir).stem_lookup(),
    )
    return write_by_stem_group(summary, f"{new_run_dir(spark, 'yearly_zip')}/by_stem_group").drop("folder")


def yearly_map_table(labelled: DataFrame, data: DataFolder) -> DataFrame:
    """Each state's top occupation by yearly total, joined to its map area."""
    top = (
        labelled.filter(F.col("onet_norm") == F.col("top_onet_norm"))
        .select(
            F.lit("state").alias("geo_level"),
            F.col("state").alias("geo"),
            "onet_norm",
            F.col("total_htf").alias("hard_to_fill_count"),
        )
        .dropDuplicates(["geo", "onet_norm"])
    )
    return hard_to_fill.htf_map_table(top, data.state_fips(), data.boundary_areas(), by=())


def yearly_htf_report(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The yearly job: summarise, label, complete, split by group, map table.

    Writes the split folders and the map table to a fresh folder and
    returns the map table as read back.
    """
    data, stacked = _inputs(spark, data_dir)
    summary = yearly.yearly_hard_to_fill(stacked, data.stem_lookup(), year)
    labelled = yearly.label_top_occupation(summary)
    completed = yearly.complete_geographies(summary, stacked, year)
    out = new_run_dir(spark, f"yearly_{year}")
    write_by_stem_group(completed, f"{out}/by_stem_group")
    map_table = yearly_map_table(labelled, data)
    map_table.write.mode("overwrite").parquet(f"{out}/map_table")
    return spark.read.parquet(f"{out}/map_table")
