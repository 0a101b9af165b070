"""Link embeddings of equal label whose cosine similarity is 0.98 or more.

Unit vectors are filed in inverted lists by their nearest coarse centre, with
their residual product-quantised.  A vector looks into every list that can hold
a neighbour, measures distances there by table lookup, and compares what may be
near enough exactly.  Equal vectors are looked up once, and long lists are split
into blocks, so a task never holds more than a block of each side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.components import connected_components
from jobsight.llm.tables import stage

SAMPLE_VECTORS = 20_000
"""About how many vectors the centres and codebooks are fitted on, or 20 for each list."""

SAMPLE_VALUES = 1 << 25
"""Most numbers (256 MB) in that sample."""

LIST_VECTORS = 2_000
"""Vectors per inverted list that the number of lists aims at, as far as the sample allows."""

_CELLS_AT_ONCE = 1 << 23

BLOCK_VECTORS = 2_000
PARTS, CODES = 8, 32


def k_means(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(steps):
        nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        for place in np.flatnonzero(sizes):
            centres[place] = points[nearest == place].mean(0)
    return centres


def coarse_centres(points: np.ndarray, count: int) -> np.ndarray:
    """About ``count`` centres; many are found in two levels, the second within each cluster of the first."""
    if count <= 256:
        return k_means(points, count)
    top = k_means(points, int(np.sqrt(count)))
    nearest = (points @ top.T - (top**2).sum(1) / 2).argmax(1)
    shares = np.bincount(nearest, minlength=len(top)) * count / len(points)
    return np.concatenate([k_means(points[nearest == i], max(1, round(n))) for i, n in enumerate(shares) if n])


@dataclass
class VectorIndex:
    """Coarse centres and one codebook per part of the residual."""

    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        centres = coarse_centres(sample, lists)
        rest = sample - centres[(sample @ centres.T - (centres**2).sum(1) / 2).argmax(1)]
        return cls(centres, [k_means(part, CODES) for part in np.array_split(rest, PARTS, axis=1)])

    def file(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Nearest list, codes and coding error of unit vectors, and the lists each must look into.

        A neighbour in another list lies beyond the plane midway between both
        centres, so lists whose plane is farther than ``reach`` are left out.
        """
        nearest, look = np.zeros(len(points), np.int64), []
        lengths = (self.centres**2).sum(1)
        for start in range(0, len(points), max(1, _CELLS_AT_ONCE // len(self.centres))):
            part = points[start : start + max(1, _CELLS_AT_ONCE // len(self.centres))]
            away = 1 + lengths - 2 * part @ self.centres.T
            own = away.argmin(1)
            between = lengths[own, None] + lengths - 2 * self.centres[own] @ self.centres.T
            planes = (away - away.min(1)[:, None]) / (2 * np.sqrt(np.maximum(between, 1e-24)))
            planes[np.arange(len(part)), own] = 0
            nearest[start : start + len(part)] = own
            look += [np.flatnonzero(p <= reach + 1e-9) for p in planes]
        rest, codes, error = points - self.centres[nearest], [], np.zeros(len(points))
        for part, book in zip(np.array_split(rest, PARTS, axis=1), self.codebooks):
            code = (part @ book.T - (book**2).sum(1) / 2).argmax(1)
            error += ((part - book[code]) ** 2).sum(1)
            codes.append(code)
        return nearest, np.column_stack(codes).astype(np.uint8), np.sqrt(error), look

    def distances(self, points: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each point (rows) to each coded vector of list ``place`` (columns)."""
        total = np.zeros((len(points), len(codes)))
        rest = np.array_split(points - self.centres[place], PARTS, axis=1)
        for part, book, code in zip(rest, self.codebooks, codes.T):
            table = ((part[:, None] - book[None]) ** 2).sum(2)
            total += table[:, code]
        return np.sqrt(total)


def _usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, size, unit, same_a, same_b): vectors that can link.

    ``unit`` is the vector scaled to length 1 in double precision; equal ones
    agree in ``same_a`` and ``same_b``.
    """
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null")
    rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("length", length).where("length > 0 and length < double('infinity')")
    unit = F.transform("v", lambda x: x / F.col("length"))
    rows = rows.select("vec_id", "label", F.size("v").alias("size"), unit.alias("unit")).dropDuplicates(["vec_id"])
    return rows.withColumns({"same_a": F.xxhash64("unit"), "same_b": F.xxhash64(F.lit(1), "unit")})


def link_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per input row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, ``kept`` tells whether that is the vector's
    own.  A vector that is null, zero or has null or non-finite components, or a
    null label, links with nothing, and vectors of different length never link.
    """
    rows = stage(_usable(embeddings), "unit-vectors")
    same = ["label", "size", "same_a", "same_b"]
    classes = stage(rows.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    firsts = stage(rows.join(classes.select(F.col("id").alias("vec_id"), "copies"), "vec_id"), "distinct-vectors")
    key = embeddings.schema["vec_id"].dataType.simpleString()
    links = embeddings.sparkSession.createDataFrame([], f"id {key}, n long, least {key}")
    for (size,) in firsts.select("size").distinct().collect():
        links = links.unionAll(_links_of_size(firsts.where(F.col("size") == size), size, min_cosine))
    links = stage(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = stage(connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b"))), "vector-groups")
    found = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    found = rows.select("vec_id", *same).join(found, same).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return embeddings.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _links_of_size(rows: DataFrame, size: int, min_cosine: float) -> DataFrame:
    count = rows.count()
    wanted = min(max(SAMPLE_VECTORS, 20 * (count // LIST_VECTORS)), max(1, SAMPLE_VALUES // size))
    lists = max(1, min(count // LIST_VECTORS, wanted // 20))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(min(1.0, wanted / count) * (1 << 40))
    sample = rows.where(chosen).select("vec_id", "unit").toArrow().sort_by("vec_id")
    sample = _matrix((sample if sample.num_rows else rows.limit(1).toArrow())["unit"].combine_chunks(), size)
    index = rows.sparkSession.sparkContext.broadcast(VectorIndex.fit(sample, lists))
    near = float(np.sqrt(2 - 2 * min_cosine))
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, codes, error, lists = index.value.file(_matrix(batch["unit"], size), near)
                columns = [nearest.astype(np.int32), [c.tobytes() for c in codes], error, [p.astype(np.int32) for p in lists]]
                columns = [*batch.columns, *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "unit", "copies", "list", "codes", "error", "look"])

    schema = f"vec_id {id_type}, label {label_type}, unit array<double>, copies long, list int, codes binary, error double, look array<int>"
    filed = stage(rows.select("vec_id", "label", "unit", "copies").mapInArrow(file, schema), "vector-index")
    members = filed.select("label", "list", "vec_id", "unit", "copies", "codes", "error")
    seekers = filed.select("label", F.explode("look").alias("list"), "vec_id", "unit")
    blocks = [F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias(n) for n in ("rows", "columns")]
    grid = members.groupBy("label", "list").agg(blocks[0]).join(seekers.groupBy("label", "list").agg(blocks[1]), ["label", "list"])
    grid = stage(grid, "vector-blocks")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        return side.join(grid, ["label", "list"]).select(*side.columns, place, every)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["id", "n", "least"]
        empty = pa.table([left["vec_id"][:0], pa.array([], pa.int64()), left["vec_id"][:0]], names=names)
        if not left.num_rows or not right.num_rows:
            return empty
        known, asked = (_matrix(c.combine_chunks(), size) for c in (left["unit"], right["asked_unit"]))
        known_ids, asked_ids = np.array(left["vec_id"]), np.array(right["asked_vec_id"])
        codes = np.frombuffer(b"".join(left["codes"].to_pylist()), np.uint8).reshape(len(known), -1)
        limit = near + np.asarray(left["error"]) + 1e-9
        linked = np.zeros((len(asked), len(known)), bool)
        for start in range(0, len(asked), 256):
            part = slice(start, start + 256)
            maybe = index.value.distances(asked[part], left["list"][0].as_py(), codes) <= limit
            maybe &= asked_ids[part, None] != known_ids[None]
            columns = np.flatnonzero(maybe.any(0))
            linked[part, columns] = maybe[:, columns] & (asked[part] @ known[columns].T >= min_cosine)
        counts, (seeking, held) = linked @ np.asarray(left["copies"]), np.nonzero(linked)
        least, least_known = asked_ids.copy(), known_ids.copy()
        while True:  # the smallest id reachable within the block pair
            before = least.sum(dtype=np.float64) + least_known.sum(dtype=np.float64)
            np.minimum.at(least_known, held, least[seeking])
            np.minimum.at(least, seeking, least_known[held])
            if least.sum(dtype=np.float64) + least_known.sum(dtype=np.float64) == before:
                break
        some, others = counts > 0, linked.any(0)
        ids = [np.concatenate([asked_ids[some], known_ids[others]]), np.concatenate([least[some], least_known[others]])]
        numbers = np.concatenate([counts[some], np.zeros(others.sum(), int)])
        return pa.table([pa.array(ids[0]), pa.array(numbers, pa.int64()), pa.array(ids[1])], names=names)

    keys = ["label", "list", "rows_block", "columns_block"]
    known = dealt(members, "rows", "columns").groupBy(*keys)
    asked = dealt(seekers, "columns", "rows")
    # Names of their own tell the two sides of one table apart.
    asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in asked.columns]).groupBy(*[f"asked_{k}" for k in keys])
    return known.cogroup(asked).applyInArrow(compare, f"id {id_type}, n long, least {id_type}")
