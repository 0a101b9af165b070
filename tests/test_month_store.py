"""Months replaced whole: corrections, emptied months, failed deliveries, old versions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from jobsight.sources.month_store import MonthStore

JANUARY, FEBRUARY, MARCH = (date(2024, m, 1) for m in (1, 2, 3))


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "period date, job_id bigint")


def _read(store, version=None):
    return sorted((r.period.month, r.job_id) for r in store.read(version).collect())


def test_corrected_months_replace_the_old_and_versions_stay(spark, scratch):
    first = _rows(spark, (JANUARY, 1), (JANUARY, 1), (FEBRUARY, 2), (MARCH, 3))
    store = MonthStore(spark, f"{scratch}/store", first.schema)
    assert store.latest() == 0 and _read(store) == []
    assert store.deliver(first, [JANUARY, FEBRUARY, MARCH]) == 1
    # February is corrected, March arrives empty.
    assert store.deliver(_rows(spark, (FEBRUARY, 20), (FEBRUARY, 21)), [FEBRUARY, MARCH]) == 2
    assert _read(store) == [(1, 1), (1, 1), (2, 20), (2, 21)]
    assert _read(store, 1) == [(1, 1), (1, 1), (2, 2), (3, 3)]
    # The same files once more change nothing.
    store.deliver(_rows(spark, (FEBRUARY, 20), (FEBRUARY, 21)), [FEBRUARY, MARCH])
    assert _read(store) == _read(store, 2)
    with pytest.raises(ValueError):
        store.read(9)


def test_a_failed_delivery_leaves_readers_the_version_before(spark, scratch):
    rows = _rows(spark, (JANUARY, 1), (FEBRUARY, 2))
    store = MonthStore(spark, f"{scratch}/store", rows.schema)
    store.deliver(rows, [JANUARY, FEBRUARY])
    broken = rows.withColumn("job_id", F.when(F.col("job_id") == 2, F.raise_error(F.lit("unreadable"))).otherwise(9).cast("bigint"))
    with pytest.raises(Exception, match="unreadable"):
        store.deliver(broken, [JANUARY, FEBRUARY])
    with pytest.raises(Exception, match="none of the delivered months"):
        store.deliver(rows, [JANUARY])
    assert store.latest() == 1 and _read(store) == [(1, 1), (2, 2)]


def test_only_the_chosen_months_are_read(spark, scratch):
    store = MonthStore(spark, f"{scratch}/store", _rows(spark).schema)
    store.deliver(_rows(spark, (JANUARY, 1), (FEBRUARY, 2)), [JANUARY, FEBRUARY])
    store.deliver(_rows(spark, (FEBRUARY, 3)), [FEBRUARY])
    assert len(store.read().inputFiles()) >= 2
    plan = store.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "delivery" in plan.split("PartitionFilters: [")[1].split("]")[0]
