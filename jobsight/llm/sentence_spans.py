"""Remove passages that repeat across documents, by runs of consecutive sentences.

Long sentences, and texts without sentence marks, are cut into pieces at words
chosen by their hash, so that equal passages are cut alike.  From every piece the
shortest run with enough words is hashed, forwards and backwards, so that runs
cover a repeated passage up to its ends.  Runs are counted over all documents; the
first occurrence of a repeated run stays, and the pieces of every other one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from jobsight.llm.tables import add_text_columns, stage, unused_name
from jobsight.llm.words import ALPHANUMERIC, Words, find_words, range_hashes, text_slices

RUN_WORDS = 20
"""A run has at least this many words; a longer sentence is cut into pieces."""

CUT_REACH = 2
"""A long sentence is cut at words whose hash is the least among this many on both sides."""


def sentence_starts(words: Words) -> np.ndarray:
    """First word of each sentence: the one after ``.``, ``!``, ``?`` or a line end, or of a text."""
    ends = np.append(0, np.cumsum(np.isin(words.data, np.frombuffer(b".!?\n", np.uint8)), dtype=np.int32))
    first = np.zeros(len(words.starts) + 1, bool)
    first[1:-1] = ends[words.starts[1:]] > ends[words.ends[:-1]]
    first[words.bounds] = True
    return np.flatnonzero(first[:-1])


def piece_starts(words: Words) -> np.ndarray:
    """First word of each piece: of every sentence, and of the parts of a long one.

    Only words of the same sentence decide on a cut.
    """
    starts = sentence_starts(words)
    lengths = np.diff(np.append(starts, len(words.starts)))
    sentence = np.repeat(np.arange(len(starts)), lengths)
    count = max(0, len(sentence) - 2 * CUT_REACH)
    middle = words.hashes[CUT_REACH : CUT_REACH + count]
    cut = (sentence[:count] == sentence[2 * CUT_REACH :]) & (lengths[sentence[:count]] > RUN_WORDS)
    for step in range(CUT_REACH):
        cut &= middle < words.hashes[step : step + count]
        cut &= middle <= words.hashes[step + CUT_REACH + 1 : step + CUT_REACH + 1 + count]
    return np.union1d(starts, np.flatnonzero(cut) + CUT_REACH)


def passage_runs(words: Words) -> tuple[np.ndarray, ...]:
    """(text, first piece, end piece, hash) of every run, pieces counted per text."""
    starts = piece_starts(words)
    edges = np.append(starts, len(words.starts))
    bounds = np.searchsorted(starts, words.bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    every = np.arange(len(starts))
    forward = np.searchsorted(edges, starts + RUN_WORDS)
    backward = np.searchsorted(edges, edges[1:] - RUN_WORDS, side="right") - 1
    inside = forward <= bounds[text + 1]
    runs = [(text[inside], every[inside], forward[inside])]
    inside = backward >= bounds[text]
    # A backward run that a forward run equals is not needed twice.
    inside[inside] &= forward[backward[inside]] != every[inside] + 1
    runs.append((text[inside], backward[inside], every[inside] + 1))
    hashed = [range_hashes(words, edges[first], edges[end]) for _, first, end in runs]
    text, first, end = (np.concatenate(part) for part in zip(*runs))
    return text, first - bounds[text], end - bounds[text], np.concatenate(hashed)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): ranges of pieces that repeat an earlier passage.

    The first occurrence is the one in the smallest ``doc_id``, and there the
    first.  Rows without a ``doc_id`` are not compared.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                text, first, end, hashed = passage_runs(find_words(part.column(1), ALPHANUMERIC))
                columns = [pa.array(hashed.view(np.int64)), part.column(0).take(pa.array(text))]
                columns += [pa.array(side.astype(np.int32)) for side in (first, end)]
                yield pa.RecordBatch.from_arrays(columns, names=["run", "doc_id", "first", "end"])

    rows = documents.where("doc_id is not null").select("doc_id", "text")
    runs = rows.mapInArrow(run, f"run long, doc_id {key}, first int, end int")
    # Keys read from a table of their own let Spark split a very frequent run.
    often = stage(runs.groupBy("run").count().where("count > 1").select("run"), "run-counts")
    runs = stage(runs.join(often, "run"), "repeated-runs")
    start = runs.groupBy("run").agg(F.min(F.struct("doc_id", "first")).alias("start"))
    later = runs.join(stage(start, "run-starts"), "run").where(F.struct("doc_id", "first") > F.col("start"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``.

    Adds ``n_sentences`` and ``n_removed``, the sentences that lost words; a text without repeats, a null and an
    empty one stay as they are, and so do exact repeats of a row.  Input columns
    with the added names are replaced.
    """
    rows = documents.drop("n_sentences", "n_removed")
    spans = unused_name(rows, "spans")
    found = stage(repeated_passages(rows), "repeated-passages").withColumnRenamed("spans", spans)
    rows = rows.join(found, "doc_id", "left")
    # The spans travel in front of the text, so that one column holds both.
    marks = F.concat_ws(",", F.transform(F.coalesce(spans, F.array()), lambda s: F.concat_ws("-", s["first"], s["end"])))
    both = unused_name(rows, "marked_text")
    cut = unused_name(rows, "cut_text")
    marked = rows.withColumn(both, F.concat(marks, F.lit("\x00"), "text")).drop(spans, "text")
    added = [StructField(cut, StringType()), StructField("n_sentences", LongType()), StructField("n_removed", LongType())]
    done = add_text_columns(marked, both, added, _cut)
    return done.withColumnRenamed(cut, "text").select(*documents.drop("n_sentences", "n_removed").columns, "n_sentences", "n_removed")


def _cut(marked: pa.Array) -> list[pa.Array]:
    pairs = [m.split("\x00", 1) if m is not None else ("", None) for m in marked.to_pylist()]
    texts = [text for _, text in pairs]
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    sentences, starts = sentence_starts(words), piece_starts(words)
    sentence = np.searchsorted(sentences, starts, side="right")
    sizes = np.diff(np.searchsorted(sentences, words.bounds))
    bounds, removed, base = np.searchsorted(starts, words.bounds), np.zeros(len(texts), np.int64), 0
    for row, (marks, text) in enumerate(pairs):
        data = (text or "").encode()
        if marks:
            pieces = slice(bounds[row], bounds[row + 1])
            gone = np.zeros(pieces.stop - pieces.start, bool)
            for span in marks.split(","):
                first, end = map(int, span.split("-"))
                gone[first:end] = True
            edges = np.append(words.starts[starts[pieces]] - base, len(data))
            kept = [data[: edges[0]], *[data[edges[i] : edges[i + 1]] for i in np.flatnonzero(~gone)]]
            texts[row], removed[row] = b"".join(kept).decode(), len(np.unique(sentence[pieces][gone]))
        base += len(data)
    return [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
