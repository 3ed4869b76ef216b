"""Finance reports: revenue bridge, payment reconciliation, settlement lag and unsettled balances."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import (
    MONEY_TYPE,
    NET_AMOUNT_TYPE,
    coalesce_zero,
    safe_divide,
    total,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.spans import daily_balances
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.plans.silver import line_amounts
from tillhouse.reports.periods import FIRST_DAY, LAST_DAY
from tillhouse.sources.schemas import ORDER_ITEMS, PAYMENTS


def aggregate_payments_by_order(retail: RetailModel) -> DataFrame:
    """Aggregate deduplicated payments per order id: count, signed total and a flag for null or negative amounts."""
    payments = (
        retail.raw(PAYMENTS)
        .select("order_id", "payment_id", "amount")
        .dropna(subset="order_id")
        .distinct()
    )
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        total("amount", MONEY_TYPE).alias("paid_amount"),
        F.bool_or(F.isnull("amount") | (F.col("amount") < 0)).alias("has_bad_amount"),
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and face value excluded from the order totals, by month and reason.

    Every source line is assigned to exactly one bucket: the first reason that excludes it from an order's
    net amount, or ``counted`` if none applies. Face value is the absolute value of quantity times price.
    """
    retail = open_retail(spark, data_dir)
    orders = retail.orders("order_date").select(
        "order_id",
        truncate_to_month("order_date").alias("order_month"),
        F.lit(True).alias("has_order"),
    )
    bucket = (
        F.when(F.col("is_orphaned_product"), "orphaned_product")
        .when(F.col("is_negative_quantity"), "bad_quantity")
        .when(F.col("is_negative_price"), "bad_price")
        .when(F.isnull("is_valid"), "unknown_validity")
        .when(F.isnull("has_order"), "unknown_order")
        .when(F.isnull("discount"), "null_discount")
        .otherwise("counted")
    )
    lines = lookup(
        retail.validated_lines(),
        orders,
        "order_id",
        keys_from=retail.bronze(ORDER_ITEMS),
    )
    return (
        lines.withColumns({"bucket": bucket, **line_amounts()})
        .groupBy("order_month", "bucket")
        .agg(
            F.count("*").alias("line_count"),
            total(F.abs("gross_amount"), MONEY_TYPE).alias("face_amount"),
            total(
                F.when(F.col("bucket") == "counted", F.col("net_amount")),
                NET_AMOUNT_TYPE,
            ).alias("net_amount"),
        )
    )


def payment_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile orders with payments, flagging unpaid orders, invalid or mismatched amounts and orphaned payments.

    Returns one row per order id found in orders or payments. Unlike the order fact, this sums all of an
    order's payments, after removing duplicate rows.
    """
    retail = open_retail(spark, data_dir)
    paid_amount = coalesce_zero("paid_amount", MONEY_TYPE)
    difference = (paid_amount - F.col("order_net_amount")).cast(NET_AMOUNT_TYPE)
    outcome = (
        F.when(F.isnull("order_net_amount"), "unknown_order")
        .when(F.isnull("payment_count"), "unpaid")
        .when(F.col("has_bad_amount"), "bad_amount")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
        .otherwise("matched")
    )
    order_payments = retail.orders("order_net_amount").join(
        aggregate_payments_by_order(retail), "order_id", "full"
    )
    return order_payments.select(
        "order_id",
        "order_net_amount",
        coalesce_zero("payment_count").alias("payment_count"),
        paid_amount.alias("paid_amount"),
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def report_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of settlement lag and out-of-order settlements for each payment method.

    Returns one row per method and lag. ``cumulative_share`` is the fraction of the method's payments settled
    within that lag, excluding payments whose lag is unknown.
    """
    lag_histogram = (
        open_retail(spark, data_dir)
        .validated_payments()
        .groupBy("payment_method", "settlement_lag_days")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(~F.col("is_valid_settlement_sequence")).alias(
                "bad_sequence_count"
            ),
            F.count_if(F.col("amount") < 0).alias("negative_amount_count"),
            total("amount", MONEY_TYPE).alias("total_amount"),
        )
    )
    method_window = Window.partitionBy("payment_method")
    known_lag_count = F.sum(
        F.when(F.isnotnull("settlement_lag_days"), F.col("payment_count"))
    )
    cumulative_count = known_lag_count.over(
        method_window.orderBy(F.asc_nulls_first("settlement_lag_days"))
    )
    return lag_histogram.withColumn(
        "cumulative_share",
        safe_divide(cumulative_count, known_lag_count.over(method_window)),
    )


def report_unsettled_balance(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    overdue_after: int = 5,
) -> DataFrame:
    """Report the end-of-day balances of unsettled and overdue payments.

    Returns one row per day and method with open payments. A payment is open from its payment date until the
    day it settles, and overdue once it is ``overdue_after`` days old. Duplicate rows are counted once.
    """
    payments = open_retail(spark, data_dir).bronze(PAYMENTS)
    deduplicated_payments = payments.select(
        "payment_id",
        "payment_method",
        "amount",
        truncate_to_day("payment_date").alias("paid_on"),
        truncate_to_day("settle_date").alias("end_day"),
    ).distinct()
    payment_totals = deduplicated_payments.groupBy(
        "payment_method", "paid_on", "end_day"
    ).agg(F.count("*").alias("count"), total("amount", MONEY_TYPE).alias("amount"))
    start_day_by_state = {
        "open": F.col("paid_on"),
        "overdue": F.date_add("paid_on", overdue_after),
    }
    state_metrics = [
        (state, metric)
        for state in start_day_by_state
        for metric in ("count", "amount")
    ]

    def build_span(span_state: str) -> Column:
        metric_cols = (
            (F.col(metric) * int(state == span_state)).alias(f"{state}_{metric}")
            for state, metric in state_metrics
        )
        return F.struct(start_day_by_state[span_state].alias("start_day"), *metric_cols)

    spans = payment_totals.select(
        "payment_method",
        "end_day",
        F.inline(F.array(*map(build_span, start_day_by_state))),
    )
    balances = daily_balances(
        spans,
        ["payment_method"],
        ["_".join(name_parts) for name_parts in state_metrics],
        first_day,
        last_day,
    )
    return balances.filter(F.col("open_count") > 0).withColumnRenamed(
        "day", "balance_day"
    )
