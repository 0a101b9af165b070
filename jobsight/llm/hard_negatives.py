"""Mine hard negatives: vectors of another label that score nearly as high as a positive.

Scores are integer inner products, so they have no rounding and ties are real ties.
Most pairs are never scored.  Every vector is rotated and reduced to one sign bit
per dimension, and stored with its alignment: the length of its projection on that
code.  Popcounts of the bits against an anchor give the projected part of the
score; what is left is bounded by the lengths of both remainders (Cauchy-Schwarz).
Only pairs whose interval reaches the wanted scores are scored.

Anchors and vectors meet in blocks, so a task never holds more than one block of
each, and only the best few of a block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.llm.tables import stage

BLOCK_VECTORS = 8_000
BLOCK_ANCHORS = 8_000
_ANCHORS_AT_ONCE = 128
_LEVEL_BITS = 6
_EXACT = float(1 << 53)


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    bytes_ = np.packbits(bits, axis=1)
    return np.pad(bytes_, ((0, 0), (0, -bytes_.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign code, alignment with it and remaining length of each vector (a row)."""
    turned = vectors @ _rotation(vectors.shape[1])
    along = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])
    rest = np.sqrt(np.maximum((turned**2).sum(1) - along**2, 0))
    return _packed(turned >= 0), along, rest


def score_intervals(
    anchors: np.ndarray, codes: np.ndarray, along: np.ndarray, rest: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor (row) can have with each coded vector (column).

    The rotated anchor is rounded to a few levels, whose bit planes are counted
    against the codes; the rounding error widens the interval.
    """
    size = anchors.shape[1]
    turned = anchors @ _rotation(size)
    low = turned.min(1, keepdims=True)
    step = np.maximum(turned.max(1, keepdims=True) - low, 1e-300) / ((1 << _LEVEL_BITS) - 1)
    levels = np.rint((turned - low) / step).astype(np.int64)
    rounded = low + levels * step
    error = np.linalg.norm(turned - rounded, axis=1)[:, None]
    counted = np.zeros((len(anchors), len(codes)), np.int64)
    for bit in range(_LEVEL_BITS):
        plane = _packed((levels >> bit & 1).astype(bool))
        for word in range(codes.shape[1]):
            counted += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int64) << bit
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    # Sum of the anchor's values where the code is 1, less those where it is 0.
    signed = 2 * (low * ones + step * counted) - rounded.sum(1, keepdims=True)
    on_code = signed / np.sqrt(size)
    off_code = np.sqrt(np.maximum((rounded**2).sum(1, keepdims=True) - on_code**2, 0))
    length = np.hypot(along, rest)
    slack = off_code * rest + error * length
    slack += 1e-9 * (np.linalg.norm(anchors, axis=1)[:, None] * length + 1)
    return on_code * along - slack, on_code * along + slack


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, size, v) of the rows that take part; ``v`` is scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    rows = rows.where(finite & (F.size("embedding") > 0))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select("vec_id", "label", F.size("embedding").alias("size"), v.alias("v"))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(-1, size)


def _with_codes(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["size"])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes, along, rest = encode(_matrix(part["v"], int(size)))
                added = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(along), pa.array(rest)]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*batch.schema.names, "code", "along", "rest"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, code binary, along double, rest double")


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where every partial sum is a whole number it can hold."""
    if np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(vectors, axis=1).max() < _EXACT:
        return (anchors @ vectors.T).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest wanted scores, ties by smaller id."""
    places = np.flatnonzero(wanted)
    if len(places) > count:
        floor = np.partition(scores[places], len(places) - count)[len(places) - count]
        places = places[scores[places] >= floor]
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _meet(anchors: DataFrame, coded: DataFrame, select, schema: str) -> DataFrame:
    """``select`` applied to every block of anchors with every block of vectors of their size."""
    sizes = coded.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("known"))
    asked = anchors.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).cast("int").alias("asked"))
    grid = F.broadcast(stage(sizes.join(asked, "size"), "negative-blocks"))  # a row for each vector length

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        return side.join(grid, "size").select(*side.columns, block, every)

    keys = ["size", "known_block", "asked_block"]
    left = dealt(anchors, "asked", "known")
    # Names of their own tell the two sides of one table apart.
    left = left.select(*[F.col(c).alias(f"a_{c}") for c in left.columns]).groupBy(*[f"a_{k}" for k in keys])
    return left.cogroup(dealt(coded, "known", "asked").groupBy(*keys)).applyInArrow(select, schema)


def _candidates(anchors: pa.Table, coded: pa.Table, low: np.ndarray, high: np.ndarray, same: bool, count: int | None):
    """Each anchor's place with the vectors that its interval admits, and their exact scores.

    ``low`` and ``high`` are the wanted scores of each anchor.  With a ``count``,
    vectors are left out that cannot be among so many highest.
    """
    size = coded["size"][0].as_py()
    asked, known = _matrix(anchors["a_v"], size), _matrix(coded["v"], size)
    codes = np.frombuffer(b"".join(coded["code"].to_pylist()), np.uint64).reshape(len(known), -1)
    along, rest, labels = (np.asarray(coded[c]) for c in ("along", "rest", "label"))
    ids, asked_ids, asked_labels = np.asarray(coded["vec_id"]), np.asarray(anchors["a_vec_id"]), np.asarray(anchors["a_label"])
    for start in range(0, len(asked), _ANCHORS_AT_ONCE):
        part = slice(start, start + _ANCHORS_AT_ONCE)
        least, most = score_intervals(asked[part], codes, along, rest)
        fits = (asked_labels[part, None] == labels) == same
        fits &= asked_ids[part, None] != ids
        if count is not None and len(known) > count:
            sure = np.where(fits, least, -np.inf)
            floor = np.partition(sure, len(known) - count, axis=1)[:, len(known) - count]
            fits &= most >= floor[:, None]
        fits &= (most >= low[part, None]) & (least <= high[part, None])
        columns = np.flatnonzero(fits.any(0))
        if len(columns):
            scores = _scores(asked[part], known[columns])
            for row in np.flatnonzero(fits.any(1)):
                yield start + row, scores[row], ids[columns], fits[row, columns]


def _first(rows: DataFrame, by: list[str], score: str, item: str, count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), item)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    ``vectors`` has vec_id, label and embedding.  Components are multiplied by
    ``scale`` and rounded down, and the inner product of two rows is their score.
    An anchor's positives are the ``positives`` highest-scoring other rows of its
    label, its negatives the ``negatives`` highest-scoring rows of other labels
    among those with ``least_percent`` to 100 percent of the positive's score.
    Ties go to the smaller ``vec_id``.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.  Rows without id, label or vector, and those with null or
    non-finite components, take no part; vectors of different length never meet.
    Rounded components and scores must fit a 64-bit integer.
    """
    coded = stage(_with_codes(_usable(vectors, scale)), "negative-codes")
    anchors = coded.where(is_anchor).select("vec_id", "label", "size", "v")
    key = coded.schema["vec_id"].dataType.simpleString()

    def table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0)] * len(names)
        return pa.table([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=names)

    def find_positives(asked: pa.Table, known: pa.Table) -> pa.Table:
        id_type, found = known.schema.field("vec_id").type, []
        if asked.num_rows and known.num_rows:
            every = np.full(asked.num_rows, np.inf)
            own = np.asarray(asked["a_vec_id"])
            for row, scores, ids, fits in _candidates(asked, known, -every, every, True, positives):
                best = _best(scores, ids, fits, positives)
                found.append((np.full(len(best), own[row]), ids[best], scores[best]))
        return table(found, ["anchor_id", "positive_id", "positive_score"], [id_type, id_type, pa.int64()])

    top = _meet(anchors, coded, find_positives, f"anchor_id {key}, positive_id {key}, positive_score long")
    top = stage(_first(top, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "negative-positives")

    def find_negatives(asked: pa.Table, known: pa.Table) -> pa.Table:
        id_type, found = known.schema.field("vec_id").type, []
        if asked.num_rows and known.num_rows:
            own, wanted = np.asarray(asked["a_vec_id"]), asked["a_scores"].to_pylist()
            low = np.array([min(w) * least_percent / 100 for w in wanted])
            high = np.array([max(w) for w in wanted], float)
            for row, scores, ids, fits in _candidates(asked, known, low, high, False, None):
                for score in wanted[row]:
                    near = fits & (100 * scores >= least_percent * score) & (scores <= score)
                    best = _best(scores, ids, near, negatives)
                    found.append((np.full(len(best), own[row]), np.full(len(best), score), ids[best], scores[best]))
        names = ["anchor_id", "positive_score", "negative_id", "negative_score"]
        return table(found, names, [id_type, pa.int64(), id_type, pa.int64()])

    # Positives of one score have the same negatives.
    scores = top.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    asked = anchors.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    schema = f"anchor_id {key}, positive_score long, negative_id {key}, negative_score long"
    found = _meet(asked, coded, find_negatives, schema)
    found = _first(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return found.join(top, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
