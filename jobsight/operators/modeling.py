"""Model fitting, scoring and evaluation as distributed aggregates.

The line fit uses Spark's regression aggregates (``regr_slope`` and
friends): a single pass with partial aggregation, so it scales with the
table.  Classification metrics come from a confusion matrix that is at most
(number of classes)^2 rows, whatever the data size.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _complete(df: DataFrame, columns: Sequence[str] | None) -> Column:
    # No null in any column, and no NaN in floating-point ones.
    cond = F.lit(True)
    for c in list(columns or df.columns):
        col = F.col(c)
        cond = cond & col.isNotNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(col)
    return cond


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in ``columns`` (default: all)."""
    return df.filter(_complete(df, columns))


def count_complete(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, int]:
    """Rows before and after dropping incomplete ones, in one pass; logged."""
    row = df.agg(
        F.count(F.lit(1)).alias("before"), F.count_if(_complete(df, columns)).alias("after")
    ).first()
    log.info("rows before cleaning: %d, after: %d", row["before"], row["after"])
    return int(row["before"]), int(row["after"])


@dataclass(frozen=True)
class LineModel:
    """A fitted line y = intercept + slope * x."""

    slope: float | None
    intercept: float | None
    r2: float | None
    n: int

    def predict(self, x: Column) -> Column:
        return F.lit(self.intercept).cast("double") + F.lit(self.slope).cast("double") * x

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients as a one-row JSON table."""
        spark.createDataFrame([asdict(self)], "slope double, intercept double, r2 double, n bigint") \
            .coalesce(1).write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LineModel":
        row = spark.read.schema("slope double, intercept double, r2 double, n bigint").json(path).first()
        return LineModel(row["slope"], row["intercept"], row["r2"], int(row["n"]))

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def save_report(spark: SparkSession, path: str, **values: float | None) -> None:
    """Write named figures of a run as one JSON row that can be read later."""
    row = spark.range(1).select(*[F.lit(v).cast("double" if isinstance(v, float) else "long").alias(k) for k, v in values.items()])
    row.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def fit_line_table(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: least-squares ``slope``, ``intercept``, training ``r2`` and ``n``."""
    return points.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
        F.regr_count(F.col(y), F.col(x)).alias("n"),
    )


def fit_line(points: DataFrame, x: str = "x", y: str = "y") -> LineModel:
    row = fit_line_table(points, x, y).first()
    return LineModel(row["slope"], row["intercept"], row["r2"], int(row["n"]))


def score_line(points: DataFrame, model: LineModel, x: str = "x") -> DataFrame:
    """Add ``pred``; null where x is null."""
    return points.withColumn("pred", model.predict(F.col(x)))


def regression_metrics(scored: DataFrame, y: str = "y") -> DataFrame:
    """Mean prediction and mean squared error over rows with y and pred."""
    rows = scored.filter(F.col(y).isNotNull() & F.col("pred").isNotNull())
    return rows.agg(
        F.avg("pred").alias("mean_pred"),
        F.avg(F.pow(F.col(y) - F.col("pred"), 2)).alias("mse"),
    )


def tag_list(classes: DataFrame) -> list[tuple[int, str]]:
    """(tag_index, tag) pairs of a class table.

    Every scored row holds one probability per class, so the list is no longer
    than one row's array.
    """
    return sorted((int(r[0]), r[1]) for r in classes.select("tag_index", "tag").collect())


def threshold_predict(
    scores: DataFrame,
    classes: Sequence[tuple[int, str]],
    threshold: float = 0.5,
    fallback: str = "other",
    probs: str = "tag_probs",
) -> DataFrame:
    """``pred_index``: the first largest probability if strictly above
    ``threshold``, else the fallback tag's index; ``predicted_tag`` its name."""
    by_index = dict(classes)
    fallback_index = next(i for i, t in classes if t == fallback)
    top = F.array_max(F.col(probs))
    position = F.array_position(F.col(probs), top) - F.lit(1)
    pred_index = F.when(top > F.lit(threshold), position).otherwise(F.lit(fallback_index))
    names = F.create_map(*[x for i, t in sorted(by_index.items()) for x in (F.lit(i), F.lit(t))])
    return scores.withColumn("pred_index", pred_index.cast("bigint")).withColumn(
        "predicted_tag", names[F.col("pred_index")]
    )


def _ratio(num: Column, den: Column) -> Column:
    # An undefined ratio is 0.
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def classification_metrics(
    predicted: DataFrame, tags: Sequence[str], truth: str = "true_tag", pred: str = "predicted_tag"
) -> DataFrame:
    """Precision, recall, F1 and support per tag, plus a support-weighted
    ``overall`` row whose ``num_samples`` is the row count."""
    spark = predicted.sparkSession
    confusion = predicted.groupBy(F.col(truth).alias("t"), F.col(pred).alias("p")).count()
    per_tag = spark.createDataFrame([(t,) for t in tags], "class string")
    tp = confusion.filter(F.col("t") == F.col("p")).groupBy(F.col("t").alias("class")).agg(F.sum("count").alias("tp"))
    true_n = confusion.groupBy(F.col("t").alias("class")).agg(F.sum("count").alias("true_n"))
    pred_n = confusion.groupBy(F.col("p").alias("class")).agg(F.sum("count").alias("pred_n"))
    stats = (
        per_tag.join(tp, "class", "left")
        .join(true_n, "class", "left")
        .join(pred_n, "class", "left")
        .fillna(0, ["tp", "true_n", "pred_n"])
        .select(
            "class",
            _ratio(F.col("tp").cast("double"), F.col("pred_n").cast("double")).alias("precision"),
            _ratio(F.col("tp").cast("double"), F.col("true_n").cast("double")).alias("recall"),
            F.col("true_n").cast("double").alias("num_samples"),
        )
        .withColumn(
            "f1",
            _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
        .select("class", "precision", "recall", "f1", "num_samples")
    )
    # One aggregate over the per-tag rows and the confusion counts: the
    # support-weighted means and the total row count, without a join.
    weighted = stats.select(
        *[(F.col(m) * F.col("num_samples")).alias(m) for m in ("precision", "recall", "f1")],
        "num_samples",
        F.lit(0.0).alias("rows"),
    ).unionByName(
        confusion.select(
            *[F.lit(0.0).alias(m) for m in ("precision", "recall", "f1", "num_samples")],
            F.col("count").cast("double").alias("rows"),
        )
    )
    overall = weighted.agg(
        *[_ratio(F.sum(m), F.sum("num_samples")).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("rows").alias("num_samples"),
    ).select(F.lit("overall").alias("class"), "precision", "recall", "f1", "num_samples")
    return stats.unionByName(overall)


def slice_metrics(
    predicted: DataFrame,
    slices: Sequence[str],
    truth: str = "true_tag",
    pred: str = "predicted_tag",
) -> DataFrame:
    """Micro precision, recall and F1 (each the accuracy) per non-empty slice."""
    entries = F.array(*[F.when(F.col(s), F.lit(s)) for s in slices])
    correct = (F.col(truth) == F.col(pred)).cast("double")
    return (
        predicted.select(F.explode(entries).alias("slice"), correct.alias("correct"))
        .filter(F.col("slice").isNotNull())
        .groupBy("slice")
        .agg(F.avg("correct").alias("accuracy"), F.count(F.lit(1)).alias("num_samples"))
        .select(
            "slice",
            F.col("accuracy").alias("precision"),
            F.col("accuracy").alias("recall"),
            F.col("accuracy").alias("f1"),
            "num_samples",
        )
    )
