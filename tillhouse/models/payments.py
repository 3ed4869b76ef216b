"""Payment anomaly detection using the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import safe_divide
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import add_running_totals
from tillhouse.plans.retail import open_retail
from tillhouse.sources.schemas import PAYMENT_METHODS, PAYMENTS
from tillhouse.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "payment_id",
    "order_id",
    "payment_method",
    "amount",
    "settlement_lag_days",
)


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every payment and rank those not flagged for an invalid settlement sequence.

    The binned features are payment method, amount, ratio of amount to order value, days since the
    order and settlement lag. Bin frequencies per method are estimated from unflagged payments.
    ``anomaly_score`` sums the surprisal (negative log frequency) of each bin, and ``main_reason``
    names the feature that contributes most. ``anomaly_rank`` is 1 for the most anomalous unflagged
    payments, is shared by tied scores, and is null for flagged payments.
    """
    retail = open_retail(spark, data_dir)
    is_flagged = F.col("is_valid_settlement_sequence").eqNullSafe(False)
    deduplicated = (
        retail.validated_payments()
        .select(*_OUTPUT_COLUMNS, "payment_date", is_flagged.alias("is_flagged"))
        .distinct()
    )
    orders = retail.orders("order_date", "order_net_amount")
    payments = materialize(
        lookup(deduplicated, orders, "order_id", keys_from=retail.bronze(PAYMENTS))
        .withColumn(
            "days_after_order",
            F.datediff(truncate_to_day("payment_date"), truncate_to_day("order_date")),
        )
        .select(*_OUTPUT_COLUMNS, "order_net_amount", "days_after_order", "is_flagged")
        .withColumn("profile", F.struct(*alias_columns(_bin_features())))
    )
    profiles = materialize(_score_bin_combinations(payments))
    score_counts = profiles.groupBy("anomaly_score").agg(
        F.sum("normal").alias("normal")
    )
    ranks = add_running_totals(
        score_counts, [], [F.desc("anomaly_score")], {"so_far": F.col("normal")}
    ).select(
        "anomaly_score", (F.col("so_far") - F.col("normal") + 1).alias("anomaly_rank")
    )
    scored = lookup(
        payments, profiles.drop("normal").join(ranks, "anomaly_score"), "profile"
    ).drop("profile")
    return scored.withColumn(
        "anomaly_rank", F.when(~F.col("is_flagged"), F.col("anomaly_rank"))
    )


def _bin_features() -> dict[str, Column]:
    """Return an integer bin expression per feature. Numeric features use a log scale to limit the bin count."""

    def to_log_bin(value: Column, bins_per_doubling: int) -> Column:
        return (
            F.signum(value) * F.rint(F.log2(1 + F.abs(value)) * bins_per_doubling)
        ).cast("int")

    return {
        "method": F.array_position(
            F.lit(list(PAYMENT_METHODS)), F.col("payment_method")
        ).cast("int"),
        "amount": to_log_bin(F.col("amount").cast("double"), 1),
        "amount_to_order_value": to_log_bin(
            safe_divide("amount", "order_net_amount"), 2
        ),
        "days_after_order": to_log_bin(F.col("days_after_order"), 2),
        "settlement_lag": to_log_bin(F.col("settlement_lag_days"), 2),
    }


def _score_bin_combinations(payments: DataFrame) -> DataFrame:
    """Score each observed bin combination and count its unflagged payments as ``normal``."""
    profiles = payments.groupBy("profile").agg(
        F.count_if(~F.col("is_flagged")).alias("normal")
    )
    features = profiles.select("*", "profile.*").unpivot(
        ["profile", "normal"], list(_bin_features()), "trait", "bin"
    )
    # Method frequencies are computed over all payments; every other feature is conditioned on the method.
    keys = ["trait", F.when(F.col("trait") != "method", F.col("profile.method"))]
    bin_count, group_count = (
        F.sum("normal").over(Window.partitionBy(*keys, *extra)) + 1
        for extra in (["bin"], [])
    )
    feature_scores = features.withColumn(
        "surprise", F.log(group_count / bin_count).cast("decimal(8,6)")
    )
    return feature_scores.groupBy("profile", "normal").agg(
        F.sum("surprise").cast("double").alias("anomaly_score"),
        F.max(F.struct("surprise", "trait"))["trait"].alias("main_reason"),
    )
