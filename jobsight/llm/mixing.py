"""Mix sources to target weights that change over the course of training.

Each source has a weight at the start and at the end of training and moves
linearly between them.  The integral of that schedule is the source's demand
for words up to any moment; inverting it tells when each document of the
source's stream is due.  Documents are then sorted by that moment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from jobsight.llm.tables import stage, unused_name
from jobsight.llm.words import SPACE_SEPARATED, count_words, text_slices

ROWS_PER_RUN = 20_000
"""Documents per group when words are summed along a source's stream."""

_ADDED = ("size", "source_size", "target", "taken", "copies", "position", "positions", "place", "run", "before", "start", "end", "stream")


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of runs of non-blank characters; 0 for a null text."""
    counts = [count_words(text.slice(a, b - a), SPACE_SEPARATED) for a, b in text_slices(text)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def water_fill(sources: DataFrame, total: float, repeats: float) -> DataFrame:
    """Add ``target``: ``total`` words shared by ``weight``, at most ``repeats`` times each ``source_size``.

    What a full source cannot take is shared among the others by weight, until
    none is above its limit.  Only two sums per step reach the driver.
    """
    limit = F.col("source_size") * repeats
    level, full = 0.0, None
    while True:
        free = F.col("weight") * level < limit if full is not None else F.lit(True)
        sums = sources.agg(
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
            F.sum(F.when(~free, limit)).alias("held"),
            F.count(F.when(~free, 1)).alias("full"),
        ).first()
        if sums["full"] == full or not sums["weight"]:
            break
        full, level = sums["full"], (total - (sums["held"] or 0)) / sums["weight"]
    target = F.least(F.col("weight") * level, limit) if sums["weight"] else limit
    return sources.withColumn("target", target.cast("double"))


def mix_sources(
    documents: DataFrame, schedules: DataFrame, share: float = 1.5, repeats: float = 2.0
) -> DataFrame:
    """``documents`` with the part each plays in a mix of ``share`` times all words.

    ``schedules`` has one row per ``source`` (null is a source like others) with
    its weight at the ``start`` and ``end`` of training, their mean above 0; a
    source without a schedule is left out of the result.  Added columns:

    - ``size``: words of the text, 0 for null; ``source_size``, ``target``: words
      the source has and words the mix wants of it (0 and 0 if its texts are all empty)
    - ``taken``: words the mix takes of the document, repeats counted.  A
      source's stream of documents, in an order fixed by ``doc_id`` and text, is read
      until the target is met, so only its last document counts in part.
    - ``copies``: how often to write the whole document; the last document of a
      stream is written if its middle lies before the target
    - ``positions``: when each copy is due, 0 (start) to 1 (end): a repeated
      stream is read again from its beginning once all of it was taken
    - ``position``: when the first copy is due, or would be

    Input columns with the names of added ones are replaced, and those named
    ``place``, ``run``, ``before``, ``start``, ``end`` or ``stream`` are left out.
    """
    rows = documents.drop(*_ADDED).withColumn("size", word_count(F.col("text")))
    rows = rows.withColumn("place", F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col("text")))
    count = rows.select(F.count(F.lit(1)).alias("n")).first()["n"]
    bits = max(1, (count // ROWS_PER_RUN).bit_length())
    rows = rows.withColumn("run", F.shiftright("place", 64 - bits))

    held = rows.groupBy("source", "run").agg(F.sum("size").alias("words"))
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    held = stage(
        held.select(
            "source",
            "run",
            F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"),
            F.sum("words").over(by_source).alias("source_size"),
        ),
        "mix-runs",
    )
    sources = held.groupBy("source").agg(F.max("source_size").alias("source_size"))
    weights = schedules.select("source", "start", "end", ((F.col("start") + F.col("end")) / 2).alias("weight"))
    sources = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"))
    sources = stage(sources.select("s.*", "start", "end", "weight"), "mix-sources")
    total = sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0
    targets = water_fill(sources, share * total, repeats)
    held = held.alias("h").join(targets.alias("t"), F.expr("h.source <=> t.source"))
    held = stage(held.select("h.*", "start", "end", "target"), "mix-targets")

    stream = Window.partitionBy("source", "run").orderBy("place", "doc_id", "size")
    stream = stream.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("stream", F.sum("size").over(stream) - F.col("size")).alias("d")
    placed = placed.join(held.alias("h"), F.expr("d.source <=> h.source and d.run = h.run"))
    before = F.col("before") + F.col("stream")
    full = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - full * F.col("source_size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.round(rest).cast("long") - before))

    def due(copy: Column) -> Column:
        words = copy * F.col("source_size") + before + F.col("size") / 2
        return moment(F.try_divide(words, F.col("target")), F.col("start"), F.col("end"))

    copies = (full + F.when(before + F.col("size") / 2 < rest, 1).otherwise(0)).cast("int")
    return placed.select(
        *[f"d.{c}" for c in rows.columns if c not in ("place", "run")],
        "source_size",
        "target",
        (full * F.col("size") + extra).cast("long").alias("taken"),
        copies.alias("copies"),
        due(F.lit(0)).alias("position"),
        F.transform(F.array_repeat(F.lit(0), copies), lambda _, copy: due(copy)).alias("positions"),
    )


def moment(share: Column, start: Column, end: Column) -> Column:
    """When a source has been asked for ``share`` of its words, from 0 to 1.

    Inverts the integral of a weight that moves linearly from start to end.
    """
    asked = F.least(F.coalesce(share, F.lit(0.0)), F.lit(1.0)) * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * asked, F.lit(0.0)))
    return F.when(start + root > 0, F.least(2 * asked / (start + root), F.lit(1.0))).otherwise(0.0)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Rows range-sorted by ``position``: reading the files in order gives the curriculum."""
    return mixed.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def cyclic_schedules(documents: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating over the sources in code-point order, null last.

    Sources of weight 3 fade from one and a half times their mean weight to
    half of it, those of weight 1 grow likewise, those of weight 2 stay even.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    shapes = {1: (4.5, 1.5), 2: (0.5, 1.5), 0: (2.0, 2.0)}
    start, end = (
        F.coalesce(*[F.when(F.col("rank") == k, v[side]) for k, v in shapes.items()]) for side in (0, 1)
    )
    return documents.select("source").distinct().withColumn("rank", rank).select("source", start.alias("start"), end.alias("end"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: whole documents in training order, repeated as often as taken.

    All columns stay as they are, whatever their names.
    """
    row = unused_name(documents, "document")
    packed = documents.select(F.struct(*documents.columns).alias(row), "doc_id", "source", "text")
    mixed = mix_sources(packed, stage(cyclic_schedules(documents), "mix-schedules"))
    copies = mixed.select(row, "doc_id", F.explode("positions").alias("position"))
    return in_training_order(copies).select(f"{row}.*")
