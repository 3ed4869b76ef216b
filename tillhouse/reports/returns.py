"""Return and refund reports: return rates, return reasons, over-refunded orders and refund allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import (
    MONEY_TYPE,
    NET_AMOUNT_TYPE,
    coalesce_zero,
    safe_divide,
    total,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import add_running_totals
from tillhouse.plans.retail import open_retail
from tillhouse.reports.finance import aggregate_payments_by_order
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS, RETURN_REASONS, RETURNS


def report_return_rate_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return and refund rates by current loyalty tier and order channel.

    The return rate is the share of orders with at least one return. The refund rate is the share of net
    sales refunded. Orders from unknown customers are grouped under a null tier.
    """
    group_cols = ("current_loyalty_tier", "order_channel")
    orders = open_retail(spark, data_dir).orders(
        *group_cols, "order_net_amount", "return_count", "total_refund_amount"
    )
    metrics = orders.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("return_count") > 0).alias("returned_orders"),
        total("return_count").alias("return_count"),
        total("order_net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
        total("total_refund_amount", MONEY_TYPE).alias("refund_amount"),
    )
    return metrics.withColumns(
        {
            "return_rate": safe_divide("returned_orders", "order_count"),
            "refund_rate": safe_divide("refund_amount", "net_amount"),
        }
    )


def report_return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return counts, refunds and median days from order to return by region, channel and reason.

    Reasons not in ``RETURN_REASONS``, including free text, are grouped as ``other``. Orphaned returns have
    no region or channel and are excluded.
    """
    retail = open_retail(spark, data_dir)
    orders = retail.orders("region", "order_channel", "order_date")
    reason = F.col("reason")
    reason_group = (
        F.when(reason.isNull(), "unknown")
        .when(reason.isin(*RETURN_REASONS), reason)
        .otherwise("other")
    )
    return (
        lookup(
            retail.bronze(RETURNS).withColumn("reason_group", reason_group),
            orders,
            "order_id",
            "inner",
        )
        .groupBy("region", "order_channel", "reason_group")
        .agg(
            F.count("*").alias("return_count"),
            total("refund_amount", MONEY_TYPE).alias("refund_amount"),
            # An exact median is cheap here: Spark keeps a count per distinct value, and whole days have low cardinality.
            F.median(
                F.datediff(
                    truncate_to_day("return_date"), truncate_to_day("order_date")
                )
            ).alias("median_days"),
        )
    )


def refund_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns where the order's cumulative refunds exceed the amount paid.

    Returns are deduplicated, then accumulated per order by return date, nulls last. Any refund on
    an unpaid order is an overrun.
    """
    retail = open_retail(spark, data_dir)
    returns = retail.bronze(RETURNS).select(
        "return_id", "order_id", "return_date", "refund_amount"
    )
    # The sum of positive refunds bounds the running total, so only sort orders where it exceeds the amount paid.
    refund_upper_bounds = returns.groupBy("order_id").agg(
        F.sum(F.greatest("refund_amount", F.lit(0))).alias("at_most")
    )
    candidate_orders = (
        refund_upper_bounds.join(retail.keys(ORDERS), "order_id", "left_semi")
        .join(aggregate_payments_by_order(retail), "order_id", "left")
        .withColumn("paid_amount", coalesce_zero("paid_amount", MONEY_TYPE))
        .filter(F.col("at_most") > F.col("paid_amount"))
        .select("order_id", "paid_amount")
    )
    returns_with_totals = add_running_totals(
        lookup(returns, candidate_orders, "order_id", "inner").distinct(),
        group=["order_id"],
        order=[F.asc_nulls_last("return_date"), "return_id"],
        totals={"return_number": F.lit(1), "refunded_so_far": F.col("refund_amount")},
    )
    cumulative_refund = coalesce_zero("refunded_so_far", MONEY_TYPE)
    return returns_with_totals.filter(cumulative_refund > F.col("paid_amount")).select(
        "return_id",
        "order_id",
        F.col("return_number").cast("int"),
        cumulative_refund.alias("refunded_so_far"),
        "paid_amount",
        (cumulative_refund - F.col("paid_amount"))
        .cast(MONEY_TYPE)
        .alias("excess_amount"),
    )


def product_refund_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate refunds per product by allocating each order's refunds to its lines pro rata by net amount.

    This is an estimate because returns reference only the order. Refunds are allocated only to lines with
    a positive net amount.
    """
    retail = open_retail(spark, data_dir)
    eligible_lines = retail.lines().filter(F.col("net_amount") > 0)
    order_product_sales = eligible_lines.groupBy("order_id", "product_id").agg(
        F.sum("net_amount").alias("net_amount")
    )
    orders = (
        order_product_sales.groupBy("order_id")
        .agg(F.sum("net_amount").alias("eligible_amount"))
        .join(retail.orders("return_count", "total_refund_amount"), "order_id")
        .select(
            "order_id",
            "return_count",
            safe_divide("total_refund_amount", "eligible_amount").alias(
                "refunded_part"
            ),
        )
    )
    products = (
        lookup(
            order_product_sales,
            orders,
            "order_id",
            "inner",
            keys_from=retail.bronze(ORDER_ITEMS),
        )
        .groupBy("product_id")
        .agg(
            total("net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
            F.count("*").alias("order_count"),
            F.count_if(F.col("return_count") > 0).alias("returned_orders"),
            total(F.col("net_amount") * F.col("refunded_part"), "double").alias(
                "allocated_refund"
            ),
        )
    )
    return products.withColumn(
        "refund_rate", safe_divide("allocated_refund", "net_amount")
    )
