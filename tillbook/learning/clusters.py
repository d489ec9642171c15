"""Behavioural customer clustering that complements the manually assigned segments."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, greatest, lit, log1p

from tillbook.analytics import facts
from tillbook.functions.dates import YEAR_END
from tillbook.learning.training import save_model
from tillbook.session import run_concurrently
from tillbook.sources.store import Store
from tillbook.sources.tables import Source, Tables
from tillbook.workspace import materialize

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def _fit_best_kmeans(buyers: DataFrame, num_clusters: int) -> PipelineModel:
    feature_cols = [name for name in buyers.columns if name != "customer_id"]
    scaler = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        ]
    ).fit(buyers)
    scaled = scaler.transform(buyers)

    def fit_with_seed(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct buyers than clusters.
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01, solver="row")
        return kmeans.setPredictionCol("cluster_id").fit(scaled)

    models = run_concurrently(buyers.sparkSession, fit_with_seed, SEEDS).values()
    return PipelineModel(
        [*scaler.stages, min(models, key=lambda model: model.summary.trainingCost)]
    )


def customer_clusters(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    clusters: int = 5,
    today: date = YEAR_END,
) -> DataFrame:
    """Cluster buyers with k-means on standardised recency, frequency and spend (RFM) features.

    The saved ``model`` includes the scaler and centroids, so it can assign new customers.
    """
    buyers = materialize(
        facts.buyer_totals(Tables.of(spark, source)).select(
            "customer_id",
            datediff(lit(today), "last_order").alias("recency_days"),
            log1p("order_count").alias("log_orders"),
            log1p(greatest("net", lit(0))).alias("log_spend"),
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("cluster_id", lit(0))
    store = Store.at(spark, target)
    with store.change() as change:
        assignments = save_model(change, _fit_best_kmeans(buyers, clusters)).transform(
            buyers
        )
        change.replace(
            "customer_clusters", assignments.select(*buyers.columns, "cluster_id")
        )
    return store.read("customer_clusters")
