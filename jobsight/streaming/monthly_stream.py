"""Keep the monthly summaries up to date as posting files land in a folder.

A Structured Streaming file source watches the folder; its checkpoint records
which files were processed, so after a stop (or a lost driver) a restart picks up
exactly the files not yet seen.  Each micro-batch is read once, reduced to cells
that can be added up, and kept under its own number.  The months it touches are
then summed over all batches and their tables written anew.  Earlier files are
never read again, and a replayed batch overwrites what it wrote before, so no file
counts twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsight.operators.monthly_cells import CELL_SCHEMA, add_cells
from jobsight.plans.monthly import count_month_cells, month_tables, stage_cells, write_summary_tables
from jobsight.sources.tables import POSTINGS_SCHEMA, as_folder

log = logging.getLogger(__name__)

CELLS_FOLDER = "_cells"

# Long text that no summary reads.
UNREAD = ["title", "description", "jobclass"]


def arrived_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The added-up cells of everything that arrived so far."""
    folder = f"{out_dir}/{CELLS_FOLDER}"
    return add_cells(spark.read.schema(f"{CELL_SCHEMA}, batch bigint").parquet(folder).drop("batch"))


def arrived_tables(spark: SparkSession, lookups_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """The ten monthly tables over everything that arrived so far."""
    return month_tables(stage_cells(spark, arrived_cells(spark, out_dir)), as_folder(spark, lookups_dir))


def start_monthly_stream(
    spark: SparkSession,
    postings_dir: str,
    lookups_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what is there and stops.

    ``postings_dir`` holds the monthly posting files (Parquet, the declared
    posting schema); ``lookups_dir`` is a data folder with the lookups.  The
    checkpoint belongs to ``out_dir``: a new one needs a new output folder.
    """
    source = spark.readStream.schema(POSTINGS_SCHEMA)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = source.parquet(postings_dir).drop(*UNREAD)
    data = as_folder(spark, lookups_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = f"{out_dir}/{CELLS_FOLDER}/batch={batch_id}"
        cells = count_month_cells(batch, data).hint("rebalance", "period")
        cells.write.mode("overwrite").partitionBy("period").parquet(folder)
        touched = session.read.schema(CELL_SCHEMA).parquet(folder).select("period").distinct().collect()
        if not touched:
            return
        periods = [r["period"] for r in touched if r["period"] is not None]
        log.info("batch %d: months %s", batch_id, [str(p) for p in periods])
        again = F.col("period").isin(periods) | F.col("period").isNull()
        merged = stage_cells(session, arrived_cells(session, out_dir).filter(again))
        write_summary_tables(session, merged, data, out_dir, [str(p) for p in periods])

    writer = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir or f"{out_dir}/_stream_checkpoint")
        .queryName("jobsight_monthly_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()
