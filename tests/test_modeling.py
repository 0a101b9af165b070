"""Line fit, threshold rule, metrics checked by brute force, and the tagger
checked on held-out texts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsight.operators import modeling
from jobsight.operators.text_classifier import fit_text_classifier, tag_texts
from jobsight.sources.tables import DataFolder

CLASSES = [(0, "data-engineering"), (1, "analytics"), (2, "machine-learning"), (3, "other")]


def test_line_fit_recovers_y_equals_2x(spark):
    points = spark.createDataFrame([(i, float(i), 2.0 * i) for i in range(1, 6)], "point_id bigint, x double, y double")
    model = modeling.fit_line(points)
    assert model.slope == pytest.approx(2.0)
    assert model.intercept == pytest.approx(0.0, abs=1e-9)
    assert model.r2 == pytest.approx(1.0)
    metrics = modeling.regression_metrics(modeling.score_line(points, model)).first()
    assert metrics["mse"] < 1e-6
    assert metrics["mean_pred"] == pytest.approx(6.0)


def test_incomplete_rows_are_dropped(spark):
    points = spark.createDataFrame(
        [(1, 1.0, 2.0), (2, None, 4.0), (3, 3.0, None), (4, 4.0, 8.0)], "point_id bigint, x double, y double"
    )
    assert modeling.count_complete(points) == (4, 2)
    assert sorted(r[0] for r in modeling.drop_incomplete_rows(points).collect()) == [1, 4]


def test_saved_model_round_trips(spark, scratch):
    points = spark.createDataFrame([(i, float(i), 3.0 * i + 1) for i in range(10)], "point_id bigint, x double, y double")
    model = modeling.fit_line(points)
    model.save(spark, f"{scratch}/model")
    back = modeling.LineModel.load(spark, f"{scratch}/model")
    assert (back.slope, back.intercept, back.r2, back.n) == pytest.approx((model.slope, model.intercept, model.r2, model.n))


def test_runs_leave_their_model_and_figures(spark, sf_small, scratch):
    from jobsight.plans import modeling as jobs

    row = jobs.fit_regression(spark, sf_small, f"{scratch}/line").first()
    assert modeling.LineModel.load(spark, f"{scratch}/line").slope == row["slope"]
    kept = jobs.drop_incomplete_rows(spark, sf_small, f"{scratch}/rows").count()
    assert spark.read.json(f"{scratch}/rows").first()["rows_after"] == kept
    result = jobs.regression_train_eval(spark, sf_small, f"{scratch}/run").first()
    report = spark.read.json(f"{scratch}/run_report").first()
    assert (report["rows_after"], report["mse"]) == (kept, pytest.approx(result["mse"]))


def test_threshold_rule(spark):
    rows = [
        (1, [0.1, 0.7, 0.1, 0.1]),   # clear winner
        (2, [0.5, 0.3, 0.1, 0.1]),   # not strictly above 0.5
        (3, [0.45, 0.45, 0.05, 0.05]),  # tie below threshold
        (4, [0.0, 0.6, 0.0, 0.4]),
        (5, [0.3, 0.3, 0.3, 0.1]),
    ]
    df = spark.createDataFrame(rows, "text_id bigint, tag_probs array<double>")
    got = {r["text_id"]: r["predicted_tag"] for r in modeling.threshold_predict(df, CLASSES, 0.5).collect()}
    assert got == {1: "analytics", 2: "other", 3: "other", 4: "analytics", 5: "other"}
    low = {r["text_id"]: r["pred_index"] for r in modeling.threshold_predict(df, CLASSES, 0.2).collect()}
    # Tied maxima go to the first position.
    assert low == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0}


def _brute_force_metrics(pairs, tags):
    support = Counter(t for t, _ in pairs)
    predicted = Counter(p for _, p in pairs)
    hits = Counter(t for t, p in pairs if t == p)
    out = {}
    for tag in tags:
        p = hits[tag] / predicted[tag] if predicted[tag] else 0.0
        r = hits[tag] / support[tag] if support[tag] else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        out[tag] = (p, r, f, float(support[tag]))
    total = sum(support[t] for t in tags)
    out["overall"] = tuple(
        sum(out[t][i] * support[t] for t in tags) / total if total else 0.0 for i in range(3)
    ) + (float(len(pairs)),)
    return out


def test_classification_metrics_match_brute_force(spark):
    # Made-up true and predicted tags, with one tag never predicted and one never true.
    pairs = [
        ("analytics", "analytics"), ("analytics", "other"), ("other", "other"),
        ("machine-learning", "analytics"), ("analytics", "analytics"), ("other", "machine-learning"),
    ]
    tags = [t for _, t in CLASSES]
    df = spark.createDataFrame(pairs, "true_tag string, predicted_tag string")
    got = {r["class"]: (r["precision"], r["recall"], r["f1"], r["num_samples"]) for r in modeling.classification_metrics(df, tags).collect()}
    want = _brute_force_metrics(pairs, tags)
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key])


def test_slice_metrics_skip_empty_slices(spark):
    rows = [("a", "a", True, False), ("a", "b", True, False), ("b", "b", False, False)]
    df = spark.createDataFrame(rows, "true_tag string, predicted_tag string, short_text boolean, mentions_cloud boolean")
    got = {r["slice"]: (r["precision"], r["num_samples"]) for r in modeling.slice_metrics(df, ["short_text", "mentions_cloud"]).collect()}
    assert got == {"short_text": (0.5, 2)}


def _made_up_texts(spark, n=600):
    # Made-up posting snippets: each carries a keyword of its tag among
    # shared filler words; some are empty or filler only and tagged other.
    import random

    rng = random.Random(7)
    keywords = {
        "data-engineering": ["pipeline", "etl", "ingestion"],
        "analytics": ["dashboard", "reporting", "kpi"],
        "machine-learning": ["neural", "training", "inference"],
    }
    filler = ["team", "office", "weekend", "client", "support", "build", "review", "travel"]
    rows = []
    for i in range(n):
        tag = ["data-engineering", "analytics", "machine-learning", "other"][i % 4]
        words = rng.sample(filler, 4)
        if tag != "other":
            words.append(rng.choice(keywords[tag]))
        rng.shuffle(words)
        text = "" if i % 97 == 3 else " ".join(words)
        rows.append((i, text, tag if text else "other"))
    return spark.createDataFrame(rows, "text_id bigint, input_text string, true_tag string")


def test_tagger_is_accurate_on_held_out_texts(spark):
    texts = _made_up_texts(spark)
    train = texts.filter(F.col("text_id") % 5 != 0)
    held_out = texts.filter(F.col("text_id") % 5 == 0)
    model = fit_text_classifier(train, CLASSES, num_features=1 << 10, max_iter=50)
    tagged = tag_texts(model, held_out, CLASSES, threshold=0.0)
    assert tagged.count() == held_out.count()
    accuracy = tagged.select(F.avg((F.col("true_tag") == F.col("predicted_tag")).cast("double"))).first()[0]
    assert accuracy > 0.9
    # A threshold no probability clears sends everything to the fallback tag.
    strict = tag_texts(model, held_out, CLASSES, threshold=1.0)
    assert {r[0] for r in strict.select("predicted_tag").distinct().collect()} == {"other"}


def test_other_texts_are_tagged_with_a_saved_model(spark, scratch):
    from jobsight.plans import modeling as jobs
    from jobsight.sources.tables import SCHEMAS

    words = {"analytics": "report chart", "other": "garden flowers"}
    classes = spark.createDataFrame(list(enumerate(words)), SCHEMAS["tag_classes"])
    classes.write.parquet(f"{scratch}/tag_classes.parquet")
    seen = spark.createDataFrame([(f"{w} number{i}", tag) for tag, w in words.items() for i in range(20)], "input_text string, true_tag string")
    jobs.save_text_classifier(spark, seen, scratch, f"{scratch}/model")
    # Made-up texts whose own tags are wrong: the tags given must come from the model.
    rows = [(1, "a new chart for the report", "other", None, False, False), (2, "flowers", "analytics", None, False, False)]
    spark.createDataFrame(rows, SCHEMAS["tag_scores"]).write.parquet(f"{scratch}/tag_scores.parquet")
    got = jobs.tag_texts(spark, scratch, f"{scratch}/model").orderBy("text_id").collect()
    assert [r.predicted_tag for r in got] == ["analytics", "other"]
