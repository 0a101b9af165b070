"""Find benchmark passages in training documents, and drop tainted documents.

The benchmark's windows of consecutive words form a hash set that is broadcast;
each task looks up every window of its documents there and compares the words
of each hit, so documents are never shuffled.  A benchmark with more windows
than one broadcast may hold is applied block by block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from jobsight.llm.tables import add_text_columns, unused_name
from jobsight.llm.words import ALPHANUMERIC, Words, find_words, runs, word_counts

WINDOW_WORDS = 13
BLOCK_WINDOWS = 200_000
"""Most benchmark windows in one broadcast (about 40 MB)."""

_SLOTS = 22
_SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("end", IntegerType())]))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (window, item) rows of a benchmark with ``item_id`` and ``text``.

    A shorter item is one window of all its words; one without words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(batch.column(1), ALPHANUMERIC)
            found = []
            for row, item in enumerate(batch.column(0).to_pylist()):
                first, end = words.bounds[row], words.bounds[row + 1]
                size = min(window_words, end - first)
                for start in range(first, end - size + 1) if size else ():
                    found.append((_words_between(words, start, start + size), int(size), item))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string()))],
                names=["window", "size", "item"],
            )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(run, "window string, size int, item string").distinct()


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """``documents`` with ``n_words``, ``spans`` and ``items`` added.

    ``spans`` are the word ranges inside benchmark windows (may overlap),
    ``items`` the distinct ids of the items whose windows occur.  A null or
    empty text has no words and no spans; an item without an id marks words
    but is not listed.  Input columns with these three names are replaced.
    """
    rows = documents.drop("n_words", "spans", "items")
    windows = benchmark_windows(benchmark, window_words)
    blocks = max(1, -(-windows.count() // block_windows))
    # Windows of one block go through the driver: at most about block_windows.
    block_of = F.pmod(F.xxhash64("window"), F.lit(blocks))
    names = [unused_name(rows, f"found_{block}") for block in range(blocks)]
    for block, name in enumerate(names):
        rows = _scan(rows, windows.where(block_of == block), name, with_counts=block == 0)
    return rows.select(
        *[c for c in rows.columns if c not in names and c != "n_words"],
        "n_words",
        F.flatten(F.array(*[F.col(n)["spans"] for n in names])).alias("spans"),
        F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))).alias("items"),
    )


def _scan(rows: DataFrame, windows: DataFrame, name: str, with_counts: bool) -> DataFrame:
    by_size: dict[int, dict[int, dict[str, list[str]]]] = defaultdict(dict)
    collected = windows.toArrow()
    if collected.num_rows:
        words = find_words(collected["window"].combine_chunks(), ALPHANUMERIC)
        texts, items = collected["window"].to_pylist(), collected["item"].to_pylist()
        for row, (first, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            hashed = int(runs(words.hashes[first:end], end - first)[0])
            by_size[int(end - first)].setdefault(hashed, {}).setdefault(texts[row], []).append(items[row])
    shared = rows.sparkSession.sparkContext.broadcast(dict(by_size))
    slots: dict[int, np.ndarray] = {}

    def compute(texts: pa.Array) -> list[pa.Array]:
        for size, table in () if slots else shared.value.items():
            slots[size] = np.zeros(1 << _SLOTS, bool)
            slots[size][np.array(list(table), np.uint64) >> np.uint64(64 - _SLOTS)] = True
        words = find_words(texts, ALPHANUMERIC)
        doc_end = np.repeat(words.bounds[1:], word_counts(words))
        found = [{"spans": [], "items": set()} for _ in range(len(texts))]
        for size, table in shared.value.items():
            hashes = runs(words.hashes, size)
            maybe = slots[size][hashes >> np.uint64(64 - _SLOTS)]
            maybe &= np.arange(size, size + len(hashes)) <= doc_end[: len(hashes)]
            places = np.flatnonzero(maybe)
            for start, doc in zip(places, np.searchsorted(words.bounds, places, side="right") - 1):
                if same := table.get(int(hashes[start])):
                    if (items := same.get(_words_between(words, start, start + size))) is not None:
                        base = int(words.bounds[doc])
                        found[doc]["spans"].append({"first": int(start) - base, "end": int(start) - base + size})
                        found[doc]["items"].update(i for i in items if i is not None)
        for row in found:
            row["items"] = sorted(row["items"])
        spans = pa.struct([("first", pa.int32()), ("end", pa.int32())])
        kind = pa.struct([("spans", pa.list_(spans)), ("items", pa.list_(pa.string()))])
        counts = [pa.array(word_counts(words), pa.int64())] if with_counts else []
        return [*counts, pa.array(found, kind)]

    added = StructType([StructField("spans", _SPANS), StructField("items", ArrayType(StringType()))])
    counts = [StructField("n_words", LongType())] if with_counts else []
    return add_text_columns(rows, "text", [*counts, StructField(name, added)], compute)


def _words_between(words: Words, first: int, end: int) -> str:
    parts = (words.data[a:b].tobytes() for a, b in zip(words.starts[first:end], words.ends[first:end]))
    return b" ".join(parts).lower().decode("utf-8", "replace")


def covered_words(spans: Column) -> Column:
    """Number of distinct words in a list of possibly overlapping word ranges."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["first"]))).alias("words"),
        ),
        lambda done: done["words"],
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up at least a twentieth of the words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that benchmark passages taint, columns unchanged."""
    row = unused_name(documents, "row")
    packed = documents.select(F.struct(*documents.columns).alias(row), "text")
    found = find_passages(packed, benchmark)
    return found.where(~is_contaminated(covered_words(F.col("spans")), F.col("n_words"))).select(f"{row}.*")
