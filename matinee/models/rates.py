"""Logistic regression for rates over categorical features, plus model evaluation and metric logging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, current_timestamp, lit, when

from matinee.operators.frames import summarize
from matinee.sources.files import generate_unique_name
from matinee.sources.scratch import materialized
from matinee.sources.warehouse import Warehouse

MODEL_QUALITY = "model_quality"

# Feature hashing needs no vocabulary, so invalid and unseen values cannot increase the model size.
_NUM_HASH_FEATURES = 2**14
_REG_PARAM = 1e-3
_MAX_ITERATIONS = 50


def new_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return a unique path for a new model. Earlier versions are retained, and ``model_quality`` records their paths."""
    return f"{warehouse.folder('_models')}/{model_name}/{generate_unique_name()}"


def train_rate_model(
    train_df: DataFrame,
    features: Sequence[str],
    positives: str,
    negatives: str,
    path: str,
) -> float | None:
    """Train a model that predicts the positive rate from the features, and save it to ``path``.

    Rows are pre-aggregated by combination of feature values, so the input is scanned once and the optimizer
    iterates over the aggregated rows only.

    Args:
        train_df: The training data.
        features: Columns to treat as categorical features.
        positives: SQL expression for the number of positive cases that a row represents.
        negatives: SQL expression for the number of negative cases.
        path: Where to save the model.

    Returns:
        None if a model was saved. If either class is absent, no model is trained and the constant positive
        rate is returned instead, which is 0 for empty input.
    """
    class_aggs = {"hits": f"sum({positives})", "misses": f"sum({negatives})"}
    class_counts = summarize(
        _with_category_columns(train_df, features),
        _category_column_names(features),
        **class_aggs,
    )
    samples = class_counts.selectExpr(
        "*", "stack(2, 1D, double(hits), 0D, double(misses)) AS (label, weight)"
    )
    with materialized(
        train_df.sparkSession, samples.filter("weight > 0"), "cases"
    ) as samples:
        min_label, max_label = samples.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return min_label or 0.0
        hasher = FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=_category_column_names(features),
            outputCol="features",
        )
        regression = LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=1e-5
        )
        Pipeline(stages=[hasher, regression]).fit(samples).save(path)
    return None


def predict_rate(
    df: DataFrame, features: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Add the rate predicted by the model saved at ``path`` as ``output_col``."""
    scored = PipelineModel.load(path).transform(_with_category_columns(df, features))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def train_and_predict(
    df: DataFrame,
    is_training: Column,
    features: Sequence[str],
    positives: str,
    negatives: str,
    path: str,
    output_col: str,
) -> DataFrame:
    """Train on the rows matching ``is_training``, save the model, and score all rows with the saved model."""
    constant_rate = train_rate_model(
        df.filter(is_training), features, positives, negatives, path
    )
    return (
        predict_rate(df, features, path, output_col)
        if constant_rate is None
        else df.withColumn(output_col, lit(constant_rate))
    )


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the row count, positive rate, mean probability and, if both classes occur, ROC AUC."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    ).evaluate(scored)
    return summarize(
        scored,
        [],
        scored_rows="count(1)",
        actual_share=avg(label_col),
        mean_probability=avg(probability_col),
        area_under_roc=when(F.min(label_col) < F.max(label_col), auc),
    )


def log_model_metrics(
    warehouse: Warehouse, model_name: str, path: str, metrics: DataFrame
) -> None:
    """Unpivot a single row of metrics and append it to ``model_quality``, one row per metric."""
    numeric_metrics = metrics.selectExpr(
        *(f"double({name}) AS {name}" for name in metrics.columns)
    )
    metadata = {
        "model": lit(model_name),
        "model_path": lit(path),
        "recorded_at": current_timestamp(),
    }
    warehouse.append(
        MODEL_QUALITY,
        numeric_metrics.unpivot([], None, "measure", "value").withColumns(metadata),
    )


def _category_column_names(features: Sequence[str]) -> list[str]:
    return [f"{name}_category" for name in features]


def _with_category_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"ifnull(string({name}), 'null') AS {name}_category" for name in features),
    )
