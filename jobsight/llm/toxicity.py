"""Score documents for toxicity categories with a chain of linear models.

The categories are predicted one after the other.  Each logistic model sees
which words and word beginnings a document has, and the probabilities of the
categories before it.  For training, those probabilities come from models that
did not see the document, so that a later model learns how far an earlier one
can be trusted on new text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from jobsight.llm.tables import add_text_columns, lists, stage, unused_name
from jobsight.llm.words import ALPHANUMERIC, find_words, word_beginnings

SAMPLE_DOCUMENTS = 10_000
"""About how many labelled documents the models are fitted on, at most."""

FEATURES = 150
"""Words and beginnings that a category adds to what the models know."""

FOLDS = 3
BEGINNINGS = (4, 5)
"""Bytes of the word beginnings that count as features beside whole words."""

CATEGORIES = ("low_quality", "toxic")
"""Categories of the labels table, in the order of the chain."""


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word and beginning, with repeats."""
    words = find_words(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    parts = [words.hashes, *[word_beginnings(words, size) for size in BEGINNINGS]]
    return np.tile(text, len(parts)), np.concatenate(parts)


def fit_logistic(seen: np.ndarray, truth: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant term last."""
    seen = np.column_stack([seen, np.ones(len(seen))])
    weights, ridge = np.zeros(seen.shape[1]), np.full(seen.shape[1], penalty)
    for _ in range(12):
        likely = sigmoid(seen @ weights)
        slope = seen.T @ (likely - truth) + ridge * weights
        bend = (seen * (likely * (1 - likely))[:, None]).T @ seen + np.diag(ridge)
        weights -= np.linalg.solve(bend, slope)
    return weights


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class ToxicityChain:
    """What the models know, sorted, and one row of weights per category.

    A row has a weight per feature, then one per earlier category, then the
    constant term.
    """

    categories: tuple[str, ...]
    features: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        count, out = len(self.features), np.zeros((len(texts), len(self.weights)))
        text, found = text_features(texts)
        place = np.searchsorted(self.features, found) if count else np.zeros(len(found), int)
        known = self.features[np.minimum(place, count - 1)] == found if count else np.zeros(len(found), bool)
        # A feature counts once per text, however often it occurs.
        pairs = np.unique(text[known] * count + place[known])
        for link, weights in enumerate(self.weights):
            sums = np.bincount(pairs // max(count, 1), weights[pairs % max(count, 1)], len(texts))
            out[:, link] = sigmoid(sums + out[:, :link] @ weights[count:-1] + weights[-1])
        return out

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` with a column ``p_<category>`` per category, from 0 to 1.

        Input columns with these names are replaced.
        """
        names = [f"p_{c}" for c in self.categories]
        shared = documents.sparkSession.sparkContext.broadcast(self)

        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(column) for column in shared.value.probabilities(texts).T]

        return add_text_columns(documents.drop(*names), "text", [StructField(n, DoubleType()) for n in names], compute)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...] = CATEGORIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> ToxicityChain:
    """Fit one model per category on documents with ``labels`` (doc_id and 0/1 columns).

    Labelled rows with a null id or a null in any category are not used.  Of more
    than ``sample_documents`` labelled rows, about that many are used, chosen by
    a hash of their id.  Without labelled documents every probability is 0.5.
    """
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    part = min(1.0, sample_documents / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)
    sample = stage(known.where(chosen), "toxicity-sample")

    def features(texts: pa.Array) -> list[pa.Array]:
        text, found = text_features(texts)
        found = found[np.argsort(text, kind="stable")]
        ends = np.cumsum(np.bincount(text, minlength=len(texts)))
        return [lists([np.unique(part).view(np.int64) for part in np.split(found, ends[:-1])], pa.int64())]

    texts = documents.select("doc_id", "text").join(sample, "doc_id")
    train = add_text_columns(texts, "text", [StructField("features", ArrayType(LongType()))], features)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    train = stage(train.select(F.monotonically_increasing_id().alias("row"), fold, "features", *categories), "toxicity-train")
    chosen = _telling_features(train, categories)
    seen = F.array_intersect("features", F.lit(chosen.view(np.int64).tolist()).cast("array<bigint>"))
    train = stage(train.withColumn("features", seen).withColumn("earlier", F.array().cast("array<double>")), "toxicity-train")

    weights = []
    for category in categories:
        fitted = stage(_fit_folds(train, category, chosen), "toxicity-models")
        whole = fitted.where("weights is not null").select("weights").first()
        weights.append(np.array(whole["weights"]) if whole else np.zeros(len(chosen) + len(weights) + 1))
        unseen = fitted.where("weights is null").select("row", "likely")
        earlier = F.concat("earlier", F.array("likely")).alias("earlier")
        train = train.join(unseen, "row").select(*[c for c in train.columns if c != "earlier"], earlier)
    return ToxicityChain(categories, chosen, weights)


def _telling_features(train: DataFrame, categories: tuple[str, ...]) -> np.ndarray:
    """The features that differ most, by chi-squared, between documents in and out of a category."""
    sums = train.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    found = train.select(F.explode("features").alias("feature"), *categories).groupBy("feature")
    found = found.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 3").cache()
    chosen = set()
    for category in categories:
        part = (sums[category] or 0) / max(1, sums["n"])
        expected = F.col("n") * part
        order = (F.pow(F.col(category) - expected, 2) / (expected * (1 - part) + 1)).desc()
        chosen.update(r["feature"] for r in found.orderBy(order, "feature").limit(FEATURES).collect())
    found.unpersist()
    return np.sort(np.array(list(chosen), np.int64).view(np.uint64))


def _fit_folds(train: DataFrame, category: str, chosen: np.ndarray) -> DataFrame:
    """Models of one category: each fold's probabilities from the others, and weights from all.

    A task holds the sample once, reduced to the chosen features.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        held_out = int(rows["task"].iloc[0])
        rows = rows.sort_values("row")
        seen = np.zeros((len(rows), len(chosen)))
        for line, features in enumerate(rows["features"]):
            seen[line, np.searchsorted(chosen, np.array(features, np.int64).view(np.uint64))] = 1
        seen = np.column_stack([seen, np.array(rows["earlier"].tolist(), float).reshape(len(rows), -1)])
        truth, out = rows[category].to_numpy(float), (rows["fold"] == held_out).to_numpy()
        weights = fit_logistic(seen[~out], truth[~out])
        if held_out == FOLDS:
            return pd.DataFrame({"row": [None], "likely": [None], "weights": [weights]})
        likely = sigmoid(seen[out] @ weights[:-1] + weights[-1])
        return pd.DataFrame({"row": rows["row"][out], "likely": likely, "weights": None})

    tasks = train.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))
    return tasks.groupBy("task").applyInPandas(fit, "row long, likely double, weights array<double>")


def label_categories(labels: DataFrame) -> DataFrame:
    """The 0/1 categories of the chain from labels for quality and toxicity."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``p_low_quality``, ``p_toxic`` and ``rejected``.

    The chain is fitted on the labelled documents.  A document is rejected when
    toxicity is likelier than ``threshold``; null and empty texts are scored
    like texts without known words.
    """
    scored = fit_chain(documents, label_categories(labels)).score(documents.drop("rejected"))
    return scored.withColumn("rejected", F.col("p_toxic") > threshold)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that the chain rejects, columns unchanged."""
    row = unused_name(documents, "row")
    packed = documents.select(F.struct(*documents.columns).alias(row), "doc_id", "text")
    return score_toxicity(packed, labels).where(~F.col("rejected")).select(f"{row}.*")
