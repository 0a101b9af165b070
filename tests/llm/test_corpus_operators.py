"""Sharding, mixing, toxicity and vector links on small rows and data folders."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsight.llm import mixing, near_vectors, sharding, toxicity
from jobsight.llm.components import connected_components


@pytest.fixture(params=["sf_small", "odd_dir"])
def documents(request, spark):
    return spark.read.parquet(f"{request.getfixturevalue(request.param)}/documents.parquet")


@pytest.mark.parametrize("fan_in", [50_000, 20])
def test_shards_are_balanced_and_whole(documents, fan_in):
    got = sharding.shard_documents(documents.withColumn("slot", F.lit("own")), 4, fan_in).collect()
    assert len(got) == documents.count()
    bytes_, slots, shard_of = defaultdict(int), defaultdict(list), {}
    for row in got:
        data = None if row.text is None else row.text.encode()
        assert row["size"] == len(data or b"") + 1
        assert row.text_crc32 == (None if data is None else zlib.crc32(data))
        assert shard_of.setdefault(row.text, row.shard) == row.shard
        bytes_[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(bytes_.values()) - min(bytes_.values()) <= 0.01 * sum(bytes_.values())


def test_sharding_no_rows(spark, sf_small):
    assert sharding.shard_documents(spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)).count() == 0


def test_mix_meets_targets(documents):
    got = mixing.mix_sources(documents, mixing.cyclic_schedules(documents)).collect()
    assert len(got) == documents.count()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for row in got:
        assert row["size"] == len((row.text or "").translate({i: 32 for i in range(9, 14)}).split(" ")) - (row.text or "").translate({i: 32 for i in range(9, 14)}).split(" ").count("")
        assert 0 <= row.taken <= 2 * row["size"] and 0 <= row.position <= 1
        size[row.source] += row["size"]
        taken[row.source] += row.taken
        target[row.source] = row.target
    # The plain rule: share by weight, cap, and share again until none is above.
    order = sorted(size, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        free = [s for s in size if s not in full]
        wanted = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if wanted[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for source in size:
        assert target[source] == pytest.approx(wanted.get(source, 2 * size[source]))
        assert abs(taken[source] - target[source]) <= 1


def test_every_copy_has_its_own_place_in_training(spark):
    texts = [(i, "five words in every text", "abc"[i % 3]) for i in range(600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    order = [r.source for r in mixing.mix_documents(documents).collect()]
    # Sources weigh 3, 1 and 2: the first fades from 4.5 to 1.5, the second grows from 0.5 to 1.5.
    last, all_ = order[-len(order) // 5 :], len(order)
    assert order.count("a") == 400 and abs(order.count("a") / all_ - 4 / 9) < 0.01
    assert 0.2 < last.count("a") / len(last) < 0.45 and last.count("c") / len(last) > 0.3
    for row in mixing.mix_sources(documents, mixing.cyclic_schedules(documents)).collect():
        assert len(row.positions) == row.copies and row.positions == sorted(set(row.positions))
        assert not row.copies or row.positions[0] == row.position


def test_columns_with_any_name_pass_through(spark):
    # Invented rows whose extra columns are named like the operators' working columns.
    names = ["size", "run", "before", "unit", "start", "end", "place", "stream", "copies", "position", "document"]
    columns = ", ".join(f"{n} string" for n in names)
    texts = ["a few words", "a few words", None, "", "x " * 500]
    rows = spark.createDataFrame([(i, t, None if i == 3 else "s", *names) for i, t in enumerate(texts)], f"doc_id long, text string, source string, {columns}")
    mixed = mixing.mix_documents(rows)
    assert mixed.columns == rows.columns and all(list(r)[3:] == names for r in mixed.collect())
    shards = sharding.shard_documents(rows, 2)
    assert shards.count() == len(texts) and all([r[n] for n in names[1:]] == names[1:] for r in shards.collect())
    assert mixing.mix_documents(rows.limit(0)).count() == 0


def test_moments_invert_the_schedule(spark):
    rows = spark.createDataFrame([(s / 10, a, b) for s in range(11) for a, b in ((4.5, 1.5), (0.0, 2.0), (1.0, 1.0))], "share double, a double, b double")
    for row in rows.withColumn("t", mixing.moment(F.col("share"), F.col("a"), F.col("b"))).collect():
        assert row.a * row.t + (row.b - row.a) * row.t**2 / 2 == pytest.approx(row.share * (row.a + row.b) / 2)


def test_toxicity_on_documents_not_seen_in_training(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = toxicity.label_categories(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    held_out = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    scored = toxicity.fit_chain(documents, labels.where(~held_out)).score(documents)
    seen = scored.join(labels.where(held_out), "doc_id").select("toxic", (F.col("p_toxic") > 0.5).alias("rejected")).collect()
    assert sum(r.rejected for r in seen if r.toxic) >= 0.8 * sum(r.toxic for r in seen)
    assert sum(r.rejected for r in seen if not r.toxic) <= 0.01 * len(seen)


def test_toxicity_without_labels_or_texts_rejects_nothing(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "plain words", 3)], "doc_id long, text string, row int")
    kept = toxicity.drop_toxic(rows, labels.limit(0))
    assert kept.columns == rows.columns and kept.count() == 3


def test_vector_links_match_all_pairs(spark):
    # Invented vectors: clusters of near copies, with odd ones added.
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    points = [(centres[i % 12] + draw.normal(size=16) * 0.12).tolist() for i in range(300)]
    points += [points[i % 4] for i in range(100)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], []]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(points + odd)]
    got = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    units = np.array(points, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    label = np.array([-1 - i if r[2] is None else r[2] for i, r in enumerate(rows[:400])])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 100
    found = np.array([got[i].n_links for i in range(400)])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.98 * linked.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (400, 401, 402, 403, 404, 405, 406))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129), (129, 130)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 131)}


def test_no_link_is_lost_between_many_lists():
    # Invented vectors that vary in three of their directions only, so neighbours often lie in other lists.
    draw = np.random.default_rng(8)
    points = draw.normal(size=(30_000, 3)) @ np.linalg.qr(draw.normal(size=(64, 64)))[0][:3] + 0.001 * draw.normal(size=(30_000, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    index = near_vectors.VectorIndex.fit(points[:20_000], 1_000)
    assert 900 <= len(index.centres) <= 1_100
    near = np.sqrt(2 - 2 * 0.98)
    nearest, _, _, look = index.file(points, near)
    for i in range(0, 30_000, 300):
        linked = np.flatnonzero(points @ points[i] >= 0.98)
        assert np.isin(nearest[linked], look[i]).all()
    assert np.mean([len(lists) for lists in look]) < 200


def test_mix_does_not_depend_on_the_order_of_rows(spark):
    # Repeated ids and rows without one, with texts of their own.
    rows = [(i % 7 or None, "word " * (i % 13), "ab"[i % 2]) for i in range(200)]
    taken = []
    for given in (rows, rows[::-1]):
        documents = spark.createDataFrame(given, "doc_id long, text string, source string").repartition(3)
        mixed = mixing.mix_sources(documents, mixing.cyclic_schedules(documents))
        taken.append(sorted((r.doc_id or 0, r["size"], r.source, r.taken, r.position) for r in mixed.collect()))
    assert taken[0] == taken[1]


def test_slots_follow_the_stored_order(spark, scratch):
    rows = spark.range(0, 3000, 1, 7).selectExpr("id * 7919 % 3001 as doc_id", "concat('text ', id % 900) as text", "id as place")
    rows.write.parquet(f"{scratch}/rows")
    got = sharding.shard_documents(spark.read.parquet(f"{scratch}/rows"), 4, stored_order=True).collect()
    for shard in range(4):
        mine = sorted((r.slot, r.place) for r in got if r.shard == shard)
        assert [slot for slot, _ in mine] == list(range(len(mine)))
        assert [place for _, place in mine] == sorted(place for _, place in mine)
