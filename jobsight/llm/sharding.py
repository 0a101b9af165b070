"""Deal documents into shards of near-equal bytes, keeping equal texts together.

Equal texts form groups that must not be split, and group sizes differ widely.
Karmarkar-Karp differencing balances such items: every item starts as a partial
partition of its own, and the two partitions with the largest spread are
combined, the heavy parts of one with the light parts of the other, until one
is left.  Tasks combine up to ``FAN_IN`` partitions each; what they leave is
combined in the next level the same way, so no task sees all groups.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobsight.llm.tables import stage, unused_name

FAN_IN = 50_000
"""Most partial partitions that one task combines."""

ROWS_PER_RUN = 20_000
"""Documents numbered by one window group when slots are given out."""


def difference(sums: np.ndarray) -> np.ndarray:
    """Combine partial partitions; ``sums[i, p]`` is the size of part ``p`` of item ``i``.

    Returns for each ``[i, p]`` the part of the combined partition it joins.
    """
    items, parts = sums.shape
    after = np.full(items * parts, -1, np.int64)  # leaves of one part, as linked lists
    heap = []
    for item, row in enumerate(sums.tolist()):
        slots = sorted(((size, leaf, leaf) for leaf, size in enumerate(row, item * parts)), reverse=True)
        heap.append((slots[-1][0] - slots[0][0], item, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, item, heavy = heapq.heappop(heap)
        _, _, light = heapq.heappop(heap)
        slots = []
        for (size, head, tail), (more, next_head, next_tail) in zip(heavy, reversed(light)):
            after[tail] = next_head
            slots.append((size + more, head, next_tail))
        slots.sort(reverse=True)
        heapq.heappush(heap, (slots[-1][0] - slots[0][0], item, slots))
    joined = np.zeros(items * parts, np.int64)
    for part, (_, leaf, _) in enumerate(heap[0][2] if heap else ()):
        while leaf >= 0:
            joined[leaf] = part
            leaf = after[leaf]
    return joined.reshape(items, parts)


def _combine(units: DataFrame, shards: int, teams: int) -> DataFrame:
    """One level: (unit, sizes) to (unit, team, parts, sizes of the team's parts)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit")
        sums = np.array(rows["sizes"].tolist(), np.int64)
        parts = difference(sums)
        total = np.bincount(parts.ravel(), sums.ravel().astype(float), shards).astype(np.int64)
        out = pd.DataFrame({"unit": rows["unit"], "team": rows["team"], "parts": list(parts)})
        return out.assign(sizes=[total] * len(rows))

    return (
        units.withColumn("team", F.pmod(F.xxhash64("unit"), F.lit(teams)))
        .groupBy("team")
        .applyInPandas(run, "unit long, team long, parts array<long>, sizes array<long>")
    )


def _group_shards(groups: DataFrame, shards: int, fan_in: int) -> DataFrame:
    """(unit, shard) for every group of equal texts, given (unit, bytes)."""
    alone = F.array(F.col("bytes"), *[F.lit(0).cast("long")] * (shards - 1))
    units = groups.select("unit", alone.alias("sizes"))
    count = groups.count()
    placed = None
    while placed is None or count > 1:
        count = max(1, -(-count // fan_in))
        level = stage(_combine(units, shards, count), "shard-level")
        if placed is None:
            placed = level.select("unit", "team", F.col("parts")[0].alias("shard"))
        else:
            up = level.select(F.col("unit").alias("team"), F.col("team").alias("above"), "parts")
            placed = placed.join(up, "team").select(
                "unit", F.col("above").alias("team"), F.get("parts", F.col("shard").cast("int")).alias("shard")
            )
        units = level.groupBy(F.col("team").alias("unit")).agg(F.first("sizes").alias("sizes"))
    return placed.select("unit", "shard")


def shard_documents(
    documents: DataFrame, shards: int = 16, fan_in: int = FAN_IN, stored_order: bool = False
) -> DataFrame:
    """``documents`` with ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one, so null and empty texts weigh
    one; null texts count as equal to each other and have no checksum.  ``slot``
    numbers the rows of a shard from 0 without gaps.  ``law`` is ``bytes``: the
    shards' sizes are near equal (as far as the largest group allows), so
    ``grown_shard``, the place under one more shard, is null.  Repeated rows
    stay.  Input columns with these names are replaced.

    With ``stored_order``, slots follow the order of the rows in the files that
    ``documents`` was read from, such as the training order of a mix.
    """
    rows = documents.drop("size", "text_crc32", "law", "shard", "slot", "grown_shard")
    unit, run, before, line = (unused_name(rows, n) for n in ("unit", "run", "before", "line"))
    kept = rows.columns
    if stored_order:
        name = F.col("_metadata.file_name")
        part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
        rows = rows.select("*", F.struct(part, name).alias(run), F.col("_metadata.row_index").alias(line))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = rows.select("*", size.alias("size"), F.crc32("text").alias("text_crc32"))
    # The checksum is part of the key only through the hash of all three.
    rows = rows.withColumn(unit, F.xxhash64(F.xxhash64("text"), "text_crc32", "size"))
    groups = stage(rows.groupBy(F.col(unit).alias("unit")).agg(F.sum("size").alias("bytes")), "shard-groups")
    places = stage(_group_shards(groups, shards, fan_in), "shard-places")
    placed = rows.join(places.withColumnRenamed("unit", unit), unit)

    # Rows are numbered in short runs; a run starts after the rows of earlier runs.
    in_run = [line] if stored_order else ["doc_id", unit]
    if not stored_order:
        total = rows.select(F.count(F.lit(1)).alias("n")).first()["n"]
        runs = max(1, total // (ROWS_PER_RUN * shards))
        placed = placed.withColumn(run, F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    held = placed.groupBy("shard", run).agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("shard", run, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias(before))
    number = F.row_number().over(Window.partitionBy("shard", run).orderBy(*in_run))
    return (
        placed.withColumn("slot", number - 1)
        .join(stage(starts, "shard-starts"), ["shard", run])
        .select(
            *kept,
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            F.col("shard").cast("int").alias("shard"),
            (F.col("slot") + F.col(before)).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
