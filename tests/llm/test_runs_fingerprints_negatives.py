"""Periodic runs, order-sensitive fingerprints and hard negatives against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsight.llm.hard_negatives import encode, mine_hard_negatives, score_intervals
from jobsight.llm.order_minhash import likeness, order_minhash
from jobsight.llm.periodic_runs import collapse_periodic_runs


def plain_runs(words: list[str], min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words with themselves shifted by each period."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if len(part) >= max(min_words, min_periods * period) and not smaller:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def odd_texts() -> list[str | None]:
    """Invented texts with repeated stretches, among them empty, blank and long ones."""
    draw = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "a", "é " * 40, "a b " * 3, "a b " * 4, "A a " * 5, "x\t\ny " * 9000]
    for _ in range(150):
        words = draw.choices("abcde", k=draw.choice([0, 3, 40]))
        for _ in range(draw.randint(0, 3)):
            unit, at = draw.choices("ab", k=draw.randint(1, 9)), draw.randint(0, len(words))
            words[at:at] = (unit * 7)[: draw.randint(len(unit), 7 * len(unit))]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("min_words, min_periods", [(6, 4), (1, 3)])
def test_periodic_runs_match_shifted_comparison(spark, min_words, min_periods):
    texts = odd_texts()
    # Repeated rows, and extra columns named like the added ones.
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(4, texts[4], "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = collapse_periodic_runs(documents, min_words, min_periods).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [w for w in re.split("[\x20\x09-\x0d]+", texts[row.doc_id] or "") if w]
        want = plain_runs(words, min_words, min_periods) if len(words) < 1000 else [(0, len(words), 2)]
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_periodic_runs(documents.limit(0)).count() == 0


def test_too_few_periods_are_refused(spark):
    from jobsight.llm.periodic_runs import periodic_runs

    with pytest.raises(ValueError):
        periodic_runs(np.zeros(4, np.int64), np.array([0, 4]), 1, 2)


def test_fingerprints_depend_on_order_and_edits(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(400)}" for _ in range(600)]
    versions = {
        "same": words,
        "few edits": [w if i % 100 else "new" for i, w in enumerate(words)],
        "more edits": [w if i % 8 else "new" for i, w in enumerate(words)],
        "blocks moved": [w for start in range(580, -1, -20) for w in words[start : start + 20]],
        "other": [f"v{w}" for w in words],
    }
    rows = spark.createDataFrame([(k, " ".join(words), "\n".join(v)) for k, v in versions.items()], "k string, a string, b string")
    near = {r.k: r.l for r in rows.select("k", likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))).alias("l")).collect()}
    assert near["same"] == 1 and near["other"] == 0
    assert near["same"] > near["few edits"] > near["more edits"] > 0
    # Nearly all word pairs are still there, but half of the chosen ones changed places.
    assert near["blocks moved"] < near["few edits"] - 0.15


def test_fingerprints_of_odd_texts(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "i long, text string")
    got = [r.f for r in rows.select("i", order_minhash(F.col("text")).alias("f")).orderBy("i").collect()]
    assert got[: len(texts)] == got[len(texts) :]
    assert got[0] == got[1] == got[2] == "" and all(got[3:9])
    words = [tuple((t or "").split()) for t in texts]
    assert len({w for w in words}) == len(set(got))
    alike = rows.select(likeness(F.lit(""), order_minhash(F.col("text"))).alias("l"), "text").collect()
    assert all(r.l == (1 if not (r.text or "").split() else 0) for r in alike)
    # Repetitions count: each has a rank of its own.
    longer = spark.range(1).select(order_minhash(F.lit("x " * 30)).alias("a"), order_minhash(F.lit("x " * 60)).alias("b")).first()
    assert longer.a != longer.b


def test_score_intervals_hold_every_score():
    draw = np.random.default_rng(1)
    for size in (1, 3, 64, 100):
        vectors = np.floor(draw.normal(size=(80, size)) * 256)
        vectors[3], vectors[5] = 0, vectors[4]
        low, high = score_intervals(vectors[:20], *encode(vectors))
        scores = vectors[:20] @ vectors.T
        assert (low <= scores).all() and (scores <= high).all()
        if size > 1:
            assert (high - low).mean() < 2 * np.linalg.norm(vectors, axis=1).mean() ** 2


def test_hard_negatives_match_full_search(spark, monkeypatch):
    from jobsight.llm import hard_negatives

    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    # Invented vectors: clusters with labels that mix, many equal vectors, and odd ones.
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 12))
    points = [(centres[i % 6] + draw.normal(size=12) * 0.3).astype(np.float32).tolist() for i in range(240)] + [[0.5] * 12] * 60
    odd = [None, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0], []]
    rows = [(i, v, None if i % 50 == 7 else int(draw.integers(3))) for i, v in enumerate(points + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()

    usable = [r for r in rows[:300] if r[2] is not None]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    whole = np.floor(np.array([r[1] for r in usable]) * 256).astype(np.int64)
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [k for k in order if labels[k] != labels[i] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            want |= {(ids[i], ids[p], n + 1, ids[k], scores[p], scores[k]) for n, k in enumerate(near[:5])}
    assert len(want) > 300 and len(got) == len(want)
    assert {tuple(r) for r in got} == want
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
