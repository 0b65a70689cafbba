"""Train and save linear models on categorical features, and score with the saved models.

Feature hashing avoids a pass to build a vocabulary, bounds the model size regardless of the number of plans,
and lets null or unseen values contribute nothing to the score.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from claimtrail.session import checkpointed

LABEL = "label"

# Default train/test cutoff: models are trained on milestones before this date and evaluated on the rest.
TRAINING_END = date(2024, 1, 1)

_FEATURE_PREFIX = "feature_"
_HASHED_FEATURES = 2**15


def cross_features(*columns: Column | str) -> Column:
    """Build a feature cross with one category per combination of values, including nulls."""
    return struct(*columns).cast("string")


def feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Prefix `features` and cast them to strings so that `train` detects them and treats them as categorical."""
    return [
        value.cast("string").alias(_FEATURE_PREFIX + name)
        for name, value in features.items()
    ]


def train(
    examples: DataFrame,
    estimator: LogisticRegression | LinearRegression,
    shrinkage: float,
    path: str,
) -> None:
    """Fit `estimator` on the `label` and feature columns of `examples`, and save it to `path`, which must not exist.

    Examples with identical features are first aggregated into weighted rows, which gives the same fit. Each iteration
    then scans only the distinct combinations, regardless of how many patients share them.

    `shrinkage` is an L2 penalty on the total loss, not on the mean, so rare categories stay near the average
    and the penalty has less effect as the data grows. If the labels do not vary, the model predicts a constant.
    """
    features = [
        column for column in examples.columns if column.startswith(_FEATURE_PREFIX)
    ]
    group_keys = (
        [*features, col(LABEL).alias("class")]
        if isinstance(estimator, LogisticRegression)
        else features
    )
    aggregated = examples.groupBy(*group_keys).agg(
        avg(LABEL).alias(LABEL), F.count("*").alias("weight")
    )
    aggregated = checkpointed(aggregated, "training")
    count, min_label, max_label = aggregated.agg(
        F.sum("weight"), F.min(LABEL), F.max(LABEL)
    ).first()
    if min_label == max_label:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({min_label or 0}) AS prediction FROM __THIS__"
            )
        ]
    else:
        hasher = FeatureHasher(
            inputCols=features, outputCol="features", numFeatures=_HASHED_FEATURES
        )
        params = {
            estimator.weightCol: "weight",
            estimator.regParam: shrinkage / count,
            estimator.standardization: False,
        }
        stages = [hasher, estimator.fit(hasher.transform(aggregated), params)]
    PipelineModel(stages).save(path)


def score(examples: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the saved model's prediction as `output_col`. For a classifier, this is the positive-class probability."""
    scored = PipelineModel.load(path).transform(examples)
    prediction = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*examples.columns, prediction.alias(output_col))
