"""A text tagger on Spark ML, and the threshold rule applied to its output.

Tokens are hashed into a fixed-width term vector (no vocabulary to collect),
weighted by IDF and fed to multinomial logistic regression; all three are
distributed Spark ML stages.  Labels are the positions of ``tag_classes``,
so probability position k is tag k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.operators.modeling import threshold_predict


def _label_of(classes: Sequence[tuple[int, str]]):
    return F.create_map(*[x for i, t in classes for x in (F.lit(t), F.lit(float(i)))])


def fit_text_classifier(
    texts: DataFrame,
    classes: Sequence[tuple[int, str]],
    text_col: str = "input_text",
    tag_col: str = "true_tag",
    num_features: int = 1 << 18,
    max_iter: int = 50,
) -> PipelineModel:
    """Fit tokenizer, hashed term frequencies, IDF and logistic regression."""
    labelled = texts.withColumn("label", _label_of(classes)[F.col(tag_col)]).filter(
        F.col("label").isNotNull()
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"\W+"),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="features"),
            LogisticRegression(maxIter=max_iter, family="multinomial", regParam=1e-4),
        ]
    )
    return pipeline.fit(labelled)


def tag_texts(
    model: PipelineModel,
    texts: DataFrame,
    classes: Sequence[tuple[int, str]],
    threshold: float = 0.5,
    fallback: str = "other",
) -> DataFrame:
    """Score texts with a trained model and apply the threshold rule."""
    scored = model.transform(texts).withColumn("tag_probs", vector_to_array(F.col("probability")))
    return threshold_predict(
        scored.drop("_tokens", "_tf", "features", "rawPrediction", "probability", "prediction"),
        classes,
        threshold,
        fallback,
    )
