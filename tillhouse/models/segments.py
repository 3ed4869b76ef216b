"""Customer segmentation by shopping behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, safe_divide, total
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import CUSTOMERS
from tillhouse.sources.scratch import materialize


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, starts: int = 3
) -> DataFrame:
    """Cluster customers with purchases by order frequency, spend, discount usage and online share.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    customers = materialize(_build_behaviour_features(open_retail(spark, data_dir)))
    features = [
        F.log("order_count"),
        F.log1p("gross_amount"),
        F.col("discount_share"),
        F.col("online_share"),
    ]
    feature_stats = customers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    estimators = [
        KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segment")
        for seed in range(starts)
    ]
    models = run_concurrently(
        spark, (partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _build_behaviour_features(retail: RetailModel) -> DataFrame:
    """Compute order count, gross spend and the shares of discounted and online lines for each known customer."""
    lines = F.col("lines")
    orders = (
        retail.lines()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("gross_amount").alias("gross"),
            F.count_if(F.col("discount") > 0).alias("discounted"),
        )
    )
    return (
        orders.join(retail.orders("customer_id", "order_channel"), "order_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            total("gross", MONEY_TYPE).alias("gross_amount"),
            safe_divide(total("discounted"), total(lines)).alias("discount_share"),
            safe_divide(
                total(F.when(F.col("order_channel") == "online", lines)), total(lines)
            ).alias("online_share"),
        )
        .join(retail.keys(CUSTOMERS), "customer_id", "left_semi")
    )
