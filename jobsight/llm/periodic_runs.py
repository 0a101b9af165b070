"""Find stretches of words that repeat with a short period, and keep one period of each.

Every text gets a dictionary of basic factors: the stretches of 1, 2, 4, ... words
are named so that equal stretches of one text share a name.  Where a stretch of
``size`` words comes again at most ``size`` words later, the distance to that next
occurrence is a period of the words in between, and as long as following words
have the same distance the period goes on.  A period is proposed by one size
only, the smallest that is not below it, so no run is found twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jobsight.llm.tables import add_text_columns
from jobsight.llm.words import SPACE_SEPARATED, Words, find_words

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_ADDED = [
    StructField("n_words", LongType()),
    StructField("runs", ArrayType(RUN)),
    StructField("collapsed", StringType()),
]


def periodic_runs(
    names: np.ndarray, bounds: np.ndarray, min_words: int = 6, min_periods: int = 4
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in consecutive texts, by start and period.

    ``names`` numbers the words, equal words alike; text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``.  A run has the smallest period it can have, is
    as long as possible, and holds at least ``min_words`` words and
    ``min_periods`` periods, at least 3: a shorter run may hold no stretch twice.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][texts] - np.arange(len(names))
    keys = texts * (names.max(initial=0) + 1) + names
    places, size, found = np.arange(len(names)), 1, []
    longest = np.diff(bounds).max(initial=0)
    while len(places) and min_periods * (size // 2 + 1) <= longest:
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        same = keys[1:] == keys[:-1]
        gaps = np.where(same, np.diff(places), 0)
        near = (gaps > size // 2) & (gaps <= size)
        found.append(_stretches(places[:-1][near], gaps[near], size))
        # A longer stretch comes again only where both of its halves do.
        again = np.append(same, False) | np.append(False, same)
        named = np.full(len(names), -1)
        named[places[again]] = np.cumsum(np.append(True, ~same))[again]
        places = np.flatnonzero((named >= 0) & (left >= 2 * size))
        places = places[named[places + size] >= 0]
        keys = named[places] * (len(names) + 1) + named[places + size]
        size *= 2
    starts, lengths, periods = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    kept = lengths >= np.maximum(min_words, min_periods * periods)
    starts, lengths, periods = starts[kept], lengths[kept], periods[kept]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _stretches(places: np.ndarray, gaps: np.ndarray, size: int) -> np.ndarray:
    """Runs of neighbouring places whose next occurrence is equally far away."""
    order = np.argsort(places)
    places, gaps = places[order], gaps[order]
    breaks = (np.diff(places) != 1) | (np.diff(gaps) != 0)
    first = np.flatnonzero(np.append(True, breaks)[: len(places)])
    last = np.flatnonzero(np.append(breaks, True)[: len(places)])
    return np.array([places[first], places[last] - places[first] + size + gaps[first], gaps[first]])


def _word_column(words: Words) -> pa.Array:
    """The words themselves, one value each."""
    lengths = words.ends - words.starts
    offsets = np.append(0, np.cumsum(lengths))
    inside = np.repeat(words.starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[inside])]
    return pa.Array.from_buffers(pa.string(), len(lengths), buffers)


def _columns(texts: pa.Array, min_words: int, min_periods: int) -> list[pa.Array]:
    found = find_words(texts, SPACE_SEPARATED)
    words, bounds = _word_column(found), found.bounds
    names = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    starts, lengths, periods = periodic_runs(names, bounds, min_words, min_periods)
    # Words after a run's first period are covered once or more.
    change = np.zeros(len(names) + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = np.cumsum(change)[:-1] == 0
    kept_bounds = np.append(0, np.cumsum(kept))[bounds]
    left = pa.ListArray.from_arrays(pa.array(kept_bounds.astype(np.int32)), words.filter(pa.array(kept)))
    run_bounds = np.searchsorted(starts, bounds)
    texts_of_runs = np.repeat(np.arange(len(texts)), np.diff(run_bounds))
    runs = pa.StructArray.from_arrays(
        [pa.array(starts - bounds[texts_of_runs]), pa.array(lengths), pa.array(periods)], names=RUN.fieldNames()
    )
    return [
        pa.array(np.diff(bounds).astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(run_bounds.astype(np.int32)), runs),
        pc.binary_join(left, " "),
    ]


def collapse_periodic_runs(documents: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """``documents`` with the periodic runs of each text, and the text without their repetitions.

    Words are runs of non-blank characters, compared exactly.  Added columns:

    - ``n_words``: words of the text, 0 for null
    - ``runs``: (start, length, period) in words from 0, by start, then period.
      Words one period apart are equal, the period is the smallest possible, and
      no neighbouring word continues it; see :func:`periodic_runs` for the minima.
    - ``collapsed``: the words left when only the first period of each run stays,
      joined by single spaces; empty for a null or empty text

    Every row is kept, repeated ones too.  Input columns with the names of added
    ones are replaced.
    """
    rows = documents.drop(*[field.name for field in _ADDED])
    return add_text_columns(rows, "text", _ADDED, lambda texts: _columns(texts, min_words, min_periods))
