"""Customer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log1p, struct

from matinee.models.rates import new_model_path
from matinee.operators.frames import summarize
from matinee.reports.audience import customer_value_summary
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize, materialized
from matinee.sources.warehouse import Warehouse

SEGMENT_COUNT = 5
RFM_FEATURES = ("recency_days", "paid_bookings", "realized_revenue")

_LOG_FEATURES = [f"log_{feature}" for feature in RFM_FEATURES]
# K-means can converge to a poor local optimum, so train with several seeds and keep the lowest-cost model.
_SEEDS = range(4)
# Grid cells per standard deviation, used to bin customers for training.
_GRID_RESOLUTION = 8


def customer_behavior_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a segment from 0 to 4 for every customer with a dated purchase."""
    warehouse = Warehouse.for_output(spark, output_dir)
    buyers = (
        customer_value_summary(spark, data_dir)
        .filter("recency_days IS NOT NULL")
        .select("customer_id", *RFM_FEATURES)
    )
    buyers = materialize(buyers, "buyers")
    min_rfm, max_rfm = buyers.agg(
        F.min(struct(*RFM_FEATURES)), F.max(struct(*RFM_FEATURES))
    ).first()
    if min_rfm == max_rfm:
        return warehouse.replace(
            "customer_segments", buyers.withColumn("segment", lit(0))
        )
    path = new_model_path(warehouse, "customer_segments")
    train_segments(buyers).save(path)
    return warehouse.replace(
        "customer_segments", assign_segments(buyers, path), model_path=path
    )


def train_segments(customers: DataFrame) -> PipelineModel:
    """Fit a pipeline that standardizes the log-transformed RFM features and clusters them with k-means.

    Customers are first binned on a fine grid, and k-means iterates over the cell means weighted by customer count,
    so its cost does not grow with the number of customers. Requires at least two distinct feature vectors.
    """
    spark = customers.sparkSession
    log_features = _with_log_features(customers)
    assembler = VectorAssembler(inputCols=_LOG_FEATURES, outputCol="logarithms")
    scaler = Pipeline(
        stages=[
            assembler,
            StandardScaler(withMean=True, inputCol="logarithms", outputCol="features"),
        ]
    )
    scaler = scaler.fit(log_features)

    points = scaler.transform(log_features).select(
        vector_to_array(col("features")).alias("point")
    )
    grid_cells = summarize(
        points.withColumn(
            "cell", expr(f"transform(point, x -> floor(x * {_GRID_RESOLUTION}))")
        ),
        ["cell"],
        weight="double(count(1))",
        **{feature: f"avg(point[{axis}])" for axis, feature in enumerate(RFM_FEATURES)},
    )
    with materialized(spark, grid_cells.orderBy("cell"), "cells") as grid_cells:
        train_df = VectorAssembler(
            inputCols=list(RFM_FEATURES), outputCol="features"
        ).transform(grid_cells)

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=SEGMENT_COUNT, weightCol="weight", seed=seed, maxIter=50, tol=1e-2
            ).fit(train_df)

        best_model = min(
            run_concurrently(spark, fit_kmeans, _SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
    return PipelineModel([*scaler.stages, best_model])


def assign_segments(customers: DataFrame, path: str) -> DataFrame:
    """Assign each customer to the segment with the nearest centroid, using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(_with_log_features(customers))
    return scored.select(*customers.columns, col("prediction").alias("segment"))


def _with_log_features(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {
            name: log1p(feature)
            for name, feature in zip(_LOG_FEATURES, RFM_FEATURES, strict=True)
        }
    )
