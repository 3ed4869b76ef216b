"""Reports on loyalty tiers over time, based on the customer SCD2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, ceil_to_day, truncate_to_month
from tillhouse.functions.money import MONEY_TYPE, NET_AMOUNT_TYPE, total
from tillhouse.operators.frames import share_of_group_total
from tillhouse.operators.scd2 import with_previous_version
from tillhouse.operators.spans import daily_balances
from tillhouse.plans.point_in_time import orders_with_tier_at_purchase
from tillhouse.plans.retail import open_retail
from tillhouse.reports.periods import FIRST_DAY, LAST_DAY
from tillhouse.sources.schemas import CUSTOMERS


def report_tier_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales attribution by loyalty tier at purchase with attribution by current tier.

    The order fact attributes all sales to the current tier, which overstates the tiers that customers have
    upgraded to. ``is_misattributed`` flags the groups of orders for which the two tiers differ.
    """
    orders = orders_with_tier_at_purchase(
        open_retail(spark, data_dir), "order_net_amount", "total_refund_amount"
    )
    metrics = orders.groupBy(
        "match_status", "loyalty_tier_at_purchase", "current_loyalty_tier"
    ).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("order_net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
        total("total_refund_amount", MONEY_TYPE).alias("refund_amount"),
    )
    tier_changed = ~F.col("loyalty_tier_at_purchase").eqNullSafe(
        F.col("current_loyalty_tier")
    )
    return metrics.withColumn(
        "is_misattributed", (F.col("match_status") == "matched") & tier_changed
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions per month, with the average number of days spent in the previous tier.

    Versions that change only the name or email do not reset the time in a tier. Null is treated as its own tier.
    """
    versions = with_previous_version(
        open_retail(spark, data_dir).history(CUSTOMERS), "customer_id", "loyalty_tier"
    )
    tier_starts = versions.filter(
        ~F.struct("loyalty_tier").eqNullSafe(F.col("previous"))
    )
    transitions = with_previous_version(
        tier_starts, "customer_id", "loyalty_tier", "valid_from"
    ).filter(F.isnotnull("previous"))
    return transitions.groupBy(
        truncate_to_month("valid_from").alias("change_month"),
        F.col("previous.loyalty_tier").alias("from_tier"),
        F.col("loyalty_tier").alias("to_tier"),
    ).agg(
        F.count("*").alias("move_count"),
        F.avg(
            F.datediff(
                truncate_to_day("valid_from"), truncate_to_day("previous.valid_from")
            )
        ).alias("avg_days_in_tier"),
    )


def tier_members_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the customers in each tier at the start of every day of the period.

    The counts are derived from the SCD2 history, so they also cover days on which no snapshot was taken.
    """
    versions = open_retail(spark, data_dir).history(CUSTOMERS)
    memberships = versions.select(
        "loyalty_tier",
        ceil_to_day("valid_from").alias("start_day"),
        ceil_to_day("valid_to").alias("end_day"),
        F.lit(1).alias("member_count"),
    )
    daily_counts = daily_balances(
        memberships, ["loyalty_tier"], ["member_count"], first_day, last_day
    )
    nonempty_tiers = daily_counts.filter(F.col("member_count") > 0).withColumnRenamed(
        "day", "as_of_day"
    )
    return nonempty_tiers.withColumn(
        "member_share", share_of_group_total("member_count", "as_of_day")
    )
