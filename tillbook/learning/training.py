"""Shared helpers for training, saving and evaluating models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from tillbook.operators.joins import union_all
from tillbook.sources.store import Change, Store
from tillbook.workspace import materialize

# Models are trained on data before this date and evaluated on data from this date onwards.
HOLDOUT_START_DATE = date(2025, 7, 1)
# Feature hashing keeps the model size fixed and handles unseen values and nulls.
NUM_HASHED_FEATURES = 2048

_log = logging.getLogger(__name__)


def save_model(change: Change, model: PipelineModel) -> PipelineModel:
    """Save a model as part of ``change`` and return the reloaded copy."""
    model_path = change.reserve("model")
    model.save(model_path)
    return PipelineModel.load(model_path)


def load_model(store: Store) -> PipelineModel:
    """Load the model that a training job saved to ``store``."""
    return PipelineModel.load(*store.paths("model"))


def report_quality(change: Change, metrics: DataFrame) -> None:
    """Write one row of holdout metrics to the ``quality`` table and log it."""
    _log.info(
        "Held-out quality: %s", change.replace("quality", metrics).first().asDict()
    )


def _evaluate_classifier(scores: DataFrame, label_col: str) -> DataFrame:
    predictions = scores.select(col(label_col).cast("double").alias("label"), "score")
    auc = None
    if predictions.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions
        )
    return predictions.agg(
        count("*").alias("scored_rows"),
        avg("label").alias("true_share"),
        avg("score").alias("mean_score"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def train_and_score(
    store: Store, examples: DataFrame, key_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit and save a logistic regression, then score ``held_out`` examples with the saved model.

    All columns except the keys, the boolean label and ``held_out`` are features. Commits ``model``,
    ``scores`` and ``quality`` to the store together and returns the scores.
    """
    feature_cols = [
        name
        for name in examples.columns
        if name not in (*key_cols, label_col, "held_out")
    ]
    examples = materialize(examples)
    training = examples.filter("NOT held_out").select(
        col(label_col).cast("double"), *feature_cols
    )
    # Add one row with null features per class, so the fit is defined even if a class is missing.
    prior = store.spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias(label_col)
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=feature_cols,
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                labelCol=label_col, regParam=0.001, maxIter=50, tol=1e-4
            ),
        ]
    )
    with store.change() as change:
        model = save_model(change, pipeline.fit(union_all([training, prior])))
        score = vector_to_array("probability")[1].alias("score")
        scored = model.transform(examples.filter("held_out")).select(
            *key_cols, label_col, score
        )
        report_quality(
            change, _evaluate_classifier(change.replace("scores", scored), label_col)
        )
    return store.read("scores")
