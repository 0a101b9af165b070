"""The monthly job driven by a file stream: every file processed once, and
the same tables as a batch run over the same files."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from jobsight.plans import monthly
from jobsight.sources.tables import StagedFolder
from jobsight.streaming.monthly_stream import start_monthly_stream


def _monthly_files(sf_small: str, folder: str) -> list[str]:
    """Split the stacked posting table back into one file per month."""
    table = pq.read_table(os.path.join(sf_small, "postings.parquet"))
    names = sorted(set(table.column("source_file").to_pylist()))
    os.makedirs(folder, exist_ok=True)
    for name in names:
        part = table.filter(pc.equal(table.column("source_file"), name))
        pq.write_table(part, os.path.join(folder, "." + name + ".tmp"))
    return names


def _publish(folder: str, names: list[str]) -> None:
    # Files appear whole: written under a hidden name, then renamed.
    for name in names:
        os.rename(os.path.join(folder, "." + name + ".tmp"), os.path.join(folder, name))


def _tables(spark, root: str) -> dict:
    out = {}
    for name in sorted(os.listdir(root)):
        if name.startswith("_") or not os.path.isdir(os.path.join(root, name)):
            continue
        path = os.path.join(root, name)
        has_rows = any(f.endswith(".csv") for _, _, files in os.walk(path) for f in files)
        if not has_rows:
            out[name] = []
            continue
        df = spark.read.option("header", True).csv(path)
        out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
    return out


def test_stream_processes_new_files_once_and_matches_a_batch_run(spark, sf_small, scratch):
    inbox = os.path.join(scratch, "inbox")
    names = _monthly_files(sf_small, inbox)
    first, rest = names[:3], names[3:6]
    out = os.path.join(scratch, "stream_out")

    _publish(inbox, first)
    start_monthly_stream(spark, inbox, sf_small, out).awaitTermination(600)
    _publish(inbox, rest)
    start_monthly_stream(spark, inbox, sf_small, out).awaitTermination(600)

    done = spark.read.parquet(os.path.join(out, monthly.COMPLETION_TABLE))
    per_period = {str(r["period"]): r["count"] for r in done.groupBy("period").count().collect()}
    assert len(per_period) == 6
    assert set(per_period.values()) == {1}

    batch_out = os.path.join(scratch, "batch_out")
    monthly.run_monthly_job(spark, StagedFolder(spark, sf_small, inbox), batch_out)
    assert _tables(spark, out) == _tables(spark, batch_out)


def test_months_in_any_split_with_restarts_equal_the_direct_jobs(spark, sf_small, scratch):
    from jobsight.plans import postings
    from jobsight.streaming.monthly_stream import arrived_tables

    # Every file holds rows of every month; the stream stops after each delivery.
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    rows = spark.read.parquet(f"{sf_small}/postings.parquet").repartition(3, "job_id")
    for part in range(3):
        rows.filter(f"pmod(hash(job_id), 3) = {part}").write.mode("append").parquet(inbox)
        start_monthly_stream(spark, inbox, sf_small, out, max_files_per_trigger=2).awaitTermination(600)
    for name, table in arrived_tables(spark, sf_small, out).items():
        job = postings.hard_to_fill_table if name == "hard_to_fill" else getattr(postings, name)
        want = job(spark, sf_small)
        assert table.columns == want.columns
        assert table.exceptAll(want).isEmpty() and want.exceptAll(table).isEmpty(), name
