"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from tablekeep.functions.values import money_total
from tablekeep.sources.scratch import snapshot
from tablekeep.sources.tables import Tables

FEATURE_COLUMNS = ("payments", "spent", "idle_days")
# Accept a fit if it has no empty clusters and leaves at most this fraction of the variance unexplained.
MAX_UNEXPLAINED_VARIANCE = 0.5
MAX_FIT_ATTEMPTS = 5


def _standardize_features(customers: DataFrame) -> tuple[Column, int]:
    """Return an array of z-scores of the log-transformed features, and the number of non-constant features."""
    logs = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURE_COLUMNS
    ]
    stats = customers.agg(
        *(struct(avg(log), stddev_pop(log), F.min(log) < F.max(log)) for log in logs)
    ).first()
    z_scores = [
        (log - mean) / stddev if has_variance else lit(0.0)
        for log, (mean, stddev, has_variance) in zip(logs, stats, strict=True)
    ]
    return array(*z_scores), sum(has_variance for _, _, has_variance in stats)


def _fit_kmeans(points: DataFrame, num_clusters: int, variance: float) -> KMeansModel:
    """Fit k-means on distinct points weighted by customer count, retrying poor fits with a new seed."""
    point_counts = snapshot(points.groupBy("point").count())
    train_df = point_counts.rows.withColumn("features", array_to_vector("point"))
    candidates = []
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="segment",
            initSteps=num_clusters,
            maxIter=100,
            tol=0.01,
            seed=seed,
            # The block solver fails when there are fewer distinct points than clusters.
            solver="row",
        ).fit(train_df)
        empty_clusters = min(num_clusters, point_counts.count) - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        candidates.append((empty_clusters, model.summary.trainingCost, seed, model))
        if (
            not empty_clusters
            and model.summary.trainingCost <= MAX_UNEXPLAINED_VARIANCE * variance
        ):
            break
    return min(candidates)[-1]


def segment_customers(
    spark: SparkSession, input_dir: str, segments: int = 5
) -> DataFrame:
    """Return each paying customer's payment count, total spend, days since last payment and assigned segment."""
    payments = Tables(spark, input_dir)["payment"]
    totals = snapshot(
        payments.groupBy("customer_id").agg(
            count("*").alias("payments"),
            money_total("amount").alias("spent"),
            unix_date(F.max("payment_date").cast("date")).alias("last_day"),
        ),
        today=F.max("last_day"),
    )
    idle_days = lit(totals.figures["today"]).cast("int") - col("last_day")
    customers = totals.rows.withColumn("idle_days", idle_days).drop("last_day")
    if not totals.count:
        return customers.withColumn("segment", lit(0))
    features, num_varying = _standardize_features(customers)
    model = _fit_kmeans(
        customers.select(features.alias("point")),
        segments,
        variance=num_varying * totals.count,
    )
    return model.transform(
        customers.withColumn("features", array_to_vector(features))
    ).drop("features")
