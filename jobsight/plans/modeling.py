"""Runnable modelling jobs: the regression job and the tag classifier's
threshold rule and evaluation."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from jobsight.operators import modeling, text_classifier
from jobsight.session import new_run_dir
from jobsight.sources.tables import DataFolder

log = logging.getLogger(__name__)

SLICES = ["short_text", "mentions_cloud"]


def _clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.drop_incomplete_rows(DataFolder(spark, data_dir).regression_points())


def drop_incomplete_rows(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Points with point_id, x and y all present.

    Row counts before and after are written to ``report_path`` (default: a fresh
    folder below the session's shared checkpoint folder).
    """
    points = DataFolder(spark, data_dir).regression_points()
    before, after = modeling.count_complete(points)
    path = report_path or f"{new_run_dir(spark, 'complete_rows')}/report"
    modeling.save_report(spark, path, rows_before=before, rows_after=after)
    return modeling.drop_incomplete_rows(points)


def fit_regression(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the line, save it to ``model_path`` (default: a fresh folder) and return it as saved."""
    path = model_path or f"{new_run_dir(spark, 'regression')}/model"
    modeling.fit_line(_clean_points(spark, data_dir)).save(spark, path)
    return spark.read.schema("slope double, intercept double, r2 double, n bigint").json(path)


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    model = modeling.fit_line(_clean_points(spark, data_dir))
    points = DataFolder(spark, data_dir).regression_points()
    return modeling.score_line(points, model).select("point_id", "x", "y", "pred")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.regression_metrics(score_regression(spark, data_dir))


def regression_train_eval(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Drop incomplete rows, fit, save the model, score and report metrics.

    The model is saved to ``model_path`` (default: a fresh folder below the
    session's shared checkpoint folder) and read back for scoring.  Row counts
    and metrics are written beside it, to ``<model_path>_report``.
    """
    points = DataFolder(spark, data_dir).regression_points()
    before, after = modeling.count_complete(points)
    model = modeling.fit_line(modeling.drop_incomplete_rows(points))
    path = model_path or f"{new_run_dir(spark, 'regression')}/model"
    model.save(spark, path)
    saved = modeling.LineModel.load(spark, path)
    metrics = modeling.regression_metrics(modeling.score_line(points, saved)).first()
    modeling.save_report(spark, f"{path}_report", rows_before=before, rows_after=after, **metrics.asDict())
    log.info(
        "regression: rows %d -> %d, model %s, mean_pred %s, mse %s",
        before, after, saved.to_json(), metrics["mean_pred"], metrics["mse"],
    )
    return spark.createDataFrame(
        [(saved.slope, saved.intercept, saved.r2, saved.n, metrics["mean_pred"], metrics["mse"])],
        "slope double, intercept double, r2 double, n bigint, mean_pred double, mse double",
    )


def _predicted(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    data = DataFolder(spark, data_dir)
    classes = modeling.tag_list(data.tag_classes())
    return modeling.threshold_predict(data.tag_scores(), classes, threshold)


def threshold_predict(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return _predicted(spark, data_dir, threshold).select(
        "text_id", "true_tag", "pred_index", "predicted_tag"
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    classes = modeling.tag_list(DataFolder(spark, data_dir).tag_classes())
    return modeling.classification_metrics(_predicted(spark, data_dir), [t for _, t in classes])


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.slice_metrics(_predicted(spark, data_dir), SLICES)


def save_text_classifier(spark: SparkSession, texts: DataFrame, data_dir: str, model_path: str) -> None:
    """Train a tagger on ``texts`` (input_text, true_tag) and save it at ``model_path``."""
    classes = modeling.tag_list(DataFolder(spark, data_dir).tag_classes())
    text_classifier.fit_text_classifier(texts, classes).write().overwrite().save(model_path)


def tag_texts(spark: SparkSession, data_dir: str, model_path: str, threshold: float = 0.5) -> DataFrame:
    """Tag every text of the folder with the trained pipeline saved at ``model_path``.

    Any Spark ML pipeline does that turns ``input_text`` into a ``probability``
    with a position for each tag.
    """
    data = DataFolder(spark, data_dir)
    texts = data.tag_scores().select("text_id", "input_text", "true_tag")
    tagged = text_classifier.tag_texts(
        PipelineModel.load(model_path), texts, modeling.tag_list(data.tag_classes()), threshold
    )
    return tagged.select("text_id", "input_text", "predicted_tag", "true_tag")
