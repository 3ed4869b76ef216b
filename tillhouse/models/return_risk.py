"""Order return risk prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.models.probability import fit_logistic_regression
from tillhouse.operators.lookup import repartition_for_aggregation, lookup
from tillhouse.plans.retail import open_retail
from tillhouse.sources.schemas import CHANNELS, ORDER_ITEMS, ORDER_STATUSES
from tillhouse.sources.scratch import materialize, materialize_all

_FOLDS = 5
# Number of orders beyond which a customer's or product's own return rate outweighs the base rate.
_SMOOTHING_WEIGHT = 25


def return_risk_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2026, 5, 1)
) -> DataFrame:
    """Train on orders before ``score_from`` and predict the return probability of orders on or after it.

    Features are the order's status, channel and size, plus the return rates of its customer, products
    and product categories in the training set.
    """
    retail = open_retail(spark, data_dir)
    is_training = truncate_to_day("order_date") < score_from
    # ``label`` is null for the orders to be scored, which prevents target leakage.
    orders = materialize(
        retail.orders(
            "customer_id", "order_date", "status", "order_channel", "return_count"
        )
        .dropna(subset="order_date")
        .withColumn(
            "fold",
            F.when(is_training, F.pmod(F.xxhash64("order_id"), _FOLDS)).otherwise(
                _FOLDS
            ),
        )
        .withColumn("was_returned", F.col("return_count") > 0)
        .withColumn("label", F.when(is_training, F.col("was_returned")))
        .drop("order_date", "return_count")
    )
    lines = retail.lines("category").select(
        "order_id", "product_id", "category", "gross_amount"
    )
    labels = orders.select("order_id", "fold", "label")
    lines = materialize(
        lookup(lines, labels, "order_id", "inner", keys_from=retail.bronze(ORDER_ITEMS))
    )

    base_rate = orders.agg((F.count_if("label") + 1) / (F.count("label") + 2)).first()[
        0
    ]
    customer_risk, product_risk, category_risk = materialize_all(
        _target_encode_out_of_fold(orders, "customer_id", base_rate).withColumnRenamed(
            "risk", "customer_risk"
        ),
        _target_encode_out_of_fold(lines, "product_id", base_rate).withColumnRenamed(
            "risk", "product_risk"
        ),
        _target_encode_out_of_fold(lines, "category", base_rate).withColumnRenamed(
            "risk", "category_risk"
        ),
    )
    encoded_lines = lookup(lines, category_risk, ["category", "fold"])
    encoded_lines = lookup(
        encoded_lines, product_risk, ["product_id", "fold"], keys_from=lines
    )
    line_features = _aggregate_line_features(
        repartition_for_aggregation(encoded_lines, "order_id", keys_from=lines)
    )
    examples = materialize(
        lookup(orders, customer_risk, ["customer_id", "fold"]).join(
            line_features, "order_id", "left"
        )
    )

    features = {
        **{
            name: F.col(name)
            for name in (*line_features.drop("order_id").columns, "customer_risk")
        },
        **{status: F.col("status") == status for status in ORDER_STATUSES},
        **{channel: F.col("order_channel") == channel for channel in CHANNELS},
        "has_no_lines": F.isnull("size"),
    }
    probability = fit_logistic_regression(
        examples.filter(F.isnotnull("label")), features, "label"
    )
    return examples.filter(F.isnull("label")).select(
        "order_id", "was_returned", probability.alias("return_probability")
    )


def _target_encode_out_of_fold(
    rows: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Compute the log ratio of the smoothed out-of-fold return rate to ``base_rate`` for each key and fold.

    Excluding an order's own fold prevents its label from leaking into its features. Orders to be scored
    form a separate unlabelled fold, so their encoding uses all training orders and they affect no other fold.
    """
    folds = rows.groupBy(key, "fold").agg(
        F.count("label").alias("seen"), F.count_if("label").alias("returned")
    )
    count, positives = (
        F.sum(name).over(Window.partitionBy(key)) - F.col(name)
        for name in ("seen", "returned")
    )
    smoothed_rate = (positives + _SMOOTHING_WEIGHT * base_rate) / (
        count + _SMOOTHING_WEIGHT
    )
    return folds.select(key, "fold", F.log(smoothed_rate / base_rate).alias("risk"))


def _aggregate_line_features(encoded_lines: DataFrame) -> DataFrame:
    """Aggregate order lines into order-level features."""
    return encoded_lines.groupBy("order_id").agg(
        F.log(F.count("*")).alias("size"),
        F.log1p(F.sum("gross_amount")).alias("value"),
        F.avg("category_risk").alias("mean_category_risk"),
        F.max("category_risk").alias("top_category_risk"),
        F.avg("product_risk").alias("mean_product_risk"),
        F.max("product_risk").alias("top_product_risk"),
    )
