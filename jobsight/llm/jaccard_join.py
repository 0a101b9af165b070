"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Two such sets must share one of their rarest shingles, so only a short prefix of
each set, rarest first, is joined; lengths, match positions and the spread of
the shingles rule out most of those pairs, and the rest are verified once.

Documents with equal sets are one node.  In a group of near copies everything is
first compared with one leader, which usually joins the group; after that only
pairs that could still join two components are looked for, so a group never
yields all its pairs and yet no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from jobsight.llm.components import connected_components
from jobsight.llm.tables import add_text_columns, lists, stage
from jobsight.llm.words import SPACE_SEPARATED, Words, find_words, mix, runs, text_slices

SHINGLE_WORDS = 5
COUNT_BITS = 20
"""Shingles are counted in 2 to the power of this many hash slots."""

_COUNT_ROWS = 256
_ID_SLOTS = 1 << 22


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How often the shingles of each hash slot occur in all documents.

    The result has a fixed size, whatever the number of documents.  A slot that
    holds a very frequent shingle stands out, which is all the order needs.
    """
    schema = "part int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for first, end in text_slices(batch.column(0)):
                words = find_words(batch.column(0).slice(first, end - first), SPACE_SEPARATED)
                slots = runs(words.hashes, SHINGLE_WORDS) >> np.uint64(64 - COUNT_BITS)
                total += np.bincount(slots.astype(np.int64), minlength=1 << COUNT_BITS)
        yield _count_rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, None
        for batch in batches:
            part = batch.column(0)[0].as_py()
            for counts in batch.column(1):
                total = total + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()])], names=["part", "counts"])

    counted = documents.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    found = counted.toArrow().sort_by("part")
    if not found.num_rows:
        return np.zeros(1 << COUNT_BITS, np.int64)
    return np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in found["counts"]])


def _count_rows(total: np.ndarray) -> pa.RecordBatch:
    parts = np.split(total, _COUNT_ROWS)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(_COUNT_ROWS), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["part", "counts"]
    )


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; fewer than five words are one shingle."""
    shingles = runs(words.hashes, SHINGLE_WORDS)
    for first, end in zip(words.bounds[:-1], words.bounds[1:]):
        size = end - first
        if size >= SHINGLE_WORDS:
            yield np.unique(shingles[first : end - SHINGLE_WORDS + 1])
        else:
            yield runs(words.hashes[first:end], size) if size else np.empty(0, np.uint64)


def describe_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, spread, prefix) of every document.

    ``set_a`` and ``set_b`` identify the whole set, ``spread`` packs how many of
    its shingles fall in each of eight classes, and ``prefix`` lists its rarest
    shingles, one of which any similar set must share.
    """
    # Rarer slots get smaller numbers; the number leads the shingle's sort key.
    order = (np.log2(shingle_counts(documents) + 1) * (1 << 14)).astype(np.uint64)
    shared = documents.sparkSession.sparkContext.broadcast(order)
    key_bits = np.uint64(64 - COUNT_BITS)
    low, salt = np.uint64((1 << (64 - COUNT_BITS)) - 1), np.uint64(0x5851F42D4C957F2D)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rank = shared.value
        sizes, ids, spreads, prefixes = [], [], [], []
        for found in shingle_sets(find_words(texts, SPACE_SEPARATED)):
            size = len(found)
            keys = (rank[found >> key_bits] << key_bits) | (found & low)
            keys.sort()
            classes = np.minimum(np.bincount((found & np.uint64(7)).astype(np.int64), minlength=8), 255)
            sizes.append(size)
            ids.append((mix(found).sum(dtype=np.uint64), mix(found ^ salt).sum(dtype=np.uint64)))
            spreads.append(classes.astype(np.uint8).view(np.int64)[0])
            prefixes.append(keys[: size // 5 + 1].view(np.int64))
        ids = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64)
        columns = [np.array(sizes, np.int64), ids[:, 0], ids[:, 1], np.array(spreads, np.int64)]
        return [*[pa.array(c, pa.int64()) for c in columns], lists(prefixes, pa.int64())]

    added = [StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b", "spread")]
    added.append(StructField("prefix", ArrayType(LongType())))
    return add_text_columns(documents.select("doc_id", "text"), "text", added, compute).drop("text")


def may_be_similar() -> Column:
    """Whether the sets of postings x and y can be similar, with this the first shingle they share.

    Needs at least 4/9 of both sizes in common.  What can be in common follows
    from the sizes, from how many shingles come after this one in either set,
    and from how differently the sets spread over the classes.  Every similar
    pair passes at its first common shingle, so later ones need not.
    """
    x, y = F.col("x.n"), F.col("y.n")
    needed = F.ceil(4 * (x + y) / 9)
    after = F.least(x - F.col("x.place"), y - F.col("y.place"))
    byte = [F.shiftright(f"{s}.spread", 8 * i).bitwiseAND(F.lit(255)) for i in range(8) for s in "xy"]
    apart = sum((F.abs(a - b) for a, b in zip(byte[::2], byte[1::2])), F.lit(0))
    return (5 * F.least(x, y) >= 4 * F.greatest(x, y)) & (after >= needed) & (apart <= x + y - 2 * needed)


def _verified(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets have a similarity of 0.8 or more."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_ID_SLOTS)).cast("int")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(slot.alias("slot")).distinct()
    # At most _ID_SLOTS small numbers; a document in a wanted slot by chance only costs time.
    marks = np.zeros(_ID_SLOTS, bool)
    marks[np.asarray(wanted.toArrow()["slot"], np.int64)] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(marks[np.asarray(batch.column(2))]))
            for first, end in text_slices(batch.column(1)):
                part = batch.slice(first, end - first)
                sets = [s.view(np.int64) for s in shingle_sets(find_words(part.column(1), SPACE_SEPARATED))]
                yield pa.RecordBatch.from_arrays([part.column(0), lists(sets, pa.int64())], names=["id", "shingles"])

    key = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.where("doc_id is not null").select("doc_id", "text", slot.alias("slot"))
    sets = stage(rows.mapInArrow(read, f"id {key}, shingles array<bigint>"), "shingle-sets")
    a, b = (sets.select(F.col("id").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * common >= 80 * (F.size("set_a") + F.size("set_b") - common)
    return stage(pairs.join(a, "a").join(b, "b").where(similar).select("a", "b"), "jaccard-links")


def _pairs(x: DataFrame, y: DataFrame, differ: Column) -> DataFrame:
    found = x.alias("x").join(y.alias("y"), (F.col("x.token") == F.col("y.token")) & differ & may_be_similar())
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def jaccard_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per input row.

    Words are runs of non-blank characters, with A-Z as a-z; a set holds the
    distinct runs of five words, or all words as one where there are fewer.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  A null or
    empty text has no shingles and is alone; rows without a ``doc_id`` take no
    part and have no component; repeated rows get the same result.
    """
    sets = stage(describe_sets(documents), "shingle-prefixes")
    same = ["n_shingles", "set_a", "set_b"]
    known = sets.where("doc_id is not null and n_shingles > 0")
    nodes = stage(known.groupBy(*same).agg(F.min("doc_id").alias("id")), "shingle-classes")
    tokens = known.join(nodes.select(F.col("id").alias("doc_id")), "doc_id")
    tokens = tokens.select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "spread", F.posexplode("prefix").alias("place", "token")
    )
    counts = stage(tokens.groupBy("token").count().where("count > 1").select("token"), "shingle-counts")
    tokens = stage(tokens.join(counts, "token"), "shared-shingles")

    lead = F.min(F.struct("place", "id", "n", "spread")).alias("lead")
    leaders = tokens.groupBy("token").agg(lead).select("token", "lead.*")
    pairs = stage(_pairs(tokens, leaders, F.col("x.id") != F.col("y.id")), "jaccard-pairs")
    links = _verified(documents, pairs)
    groups = stage(connected_components(links), "jaccard-components")

    joined = tokens.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The smaller of two similar sets shares a shingle of its first ninth, so text that a
    # template gives to many pages, and that stands later in all of them, pairs none.
    early = 9 * F.col("place") <= F.col("n")
    mixed = joined.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or(early).alias("early")
    )
    open_ = stage(joined.join(mixed.where("early and low < high").select("token"), "token"), "open-shingles")
    smaller = F.struct("x.n", "x.id") < F.struct("y.n", "y.id")
    apart = smaller & (F.col("x.component") != F.col("y.component"))
    more = stage(_pairs(open_.where(early), open_, apart).join(pairs, ["a", "b"], "left_anti"), "jaccard-pairs")
    if not more.isEmpty() and not (found := _verified(documents, more)).isEmpty():
        groups = stage(connected_components(links.unionAll(found)), "jaccard-components")
    nodes = nodes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), alone).alias("component_id")
    return sets.select("doc_id", *same).join(nodes, same, "left").select("doc_id", "n_shingles", component)


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` without those that link, directly or not, to a smaller ``doc_id``.

    Repeated rows of a ``doc_id`` stay or go together, and rows without one stay.
    """
    found = jaccard_components(documents).where("component_id != doc_id").select("doc_id").distinct()
    return documents.join(stage(found, "jaccard-dropped"), "doc_id", "left_anti").select(*documents.columns)
