"""Customer reports: lifetime value, RFM scores, cohort retention and identity resolution.

Orders are pre-aggregated by customer and day or month to avoid shuffle skew from hot keys,
such as a walk-in account with a third of all orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, month_number, truncate_to_month
from tillhouse.functions.money import (
    MONEY_TYPE,
    NET_AMOUNT_TYPE,
    coalesce_zero,
    safe_divide,
    total,
)
from tillhouse.functions.text import normalize_ascii
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import add_running_totals
from tillhouse.plans.retail import open_retail
from tillhouse.reports.periods import LAST_DAY
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import CUSTOMERS
from tillhouse.sources.scratch import materialize

_NUM_QUINTILES = 5


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per current customer with their order history, value after refunds and favourite store.

    Customers without orders are included, with totals of 0. The favourite store is the one where they placed
    the most orders, with ties broken by the lowest store id.
    """
    retail = open_retail(spark, data_dir)
    daily_orders = (
        retail.orders(
            "customer_id", "order_date", "order_net_amount", "total_refund_amount"
        )
        .groupBy("customer_id", truncate_to_day("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("order_net_amount").alias("net"),
            F.sum("total_refund_amount").alias("refunds"),
        )
        .withColumn(
            "gap",
            F.datediff(
                "day",
                F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")),
            ),
        )
    )
    order_stats = daily_orders.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in ("orders", "net", "refunds")),
        F.min("day").alias("first_order_day"),
        F.max("day").alias("last_order_day"),
        F.max("gap").alias("longest_gap_days"),
    )
    store_order_counts = (
        retail.orders("customer_id", "store_id")
        .dropna()
        .groupBy("customer_id", "store_id")
        .count()
    )
    favourite_stores = store_order_counts.groupBy("customer_id").agg(
        F.min_by("store_id", F.struct(-F.col("count"), "store_id")).alias(
            "favourite_store_id"
        )
    )
    net = coalesce_zero("net", NET_AMOUNT_TYPE)
    refunds = coalesce_zero("refunds", MONEY_TYPE)
    customers = (
        retail.current(CUSTOMERS, "loyalty_tier")
        .join(order_stats, "customer_id", "left")
        .join(favourite_stores, "customer_id", "left")
        .select(
            "customer_id",
            "loyalty_tier",
            coalesce_zero("orders").alias("order_count"),
            net.alias("net_amount"),
            refunds.alias("refund_amount"),
            (net - refunds).cast(NET_AMOUNT_TYPE).alias("lifetime_value"),
            "first_order_day",
            "last_order_day",
            "longest_gap_days",
            "favourite_store_id",
        )
    )
    return (
        Lake(spark, output)
        .table("gold", "customer_lifetime_value")
        .overwrite(customers)
        .read()
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, scoring_day: date = LAST_DAY + timedelta(1)
) -> DataFrame:
    """Score every customer with orders from 1 to 5 on recency, frequency and monetary value, using exact quintiles.

    Only completed orders of known customers before the scoring day count. 5 is best, and tied values get
    the same score, so the quintiles may differ in size.
    """
    retail = open_retail(spark, data_dir)
    customers = materialize(
        retail.orders("customer_id", "order_date", "status", "order_net_amount")
        .filter(
            (F.col("status") == "completed")
            & (truncate_to_day("order_date") < scoring_day)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(scoring_day), F.max(truncate_to_day("order_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            total("order_net_amount", NET_AMOUNT_TYPE).alias("monetary"),
        )
        .join(retail.keys(CUSTOMERS), "customer_id", "left_semi")
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return customers.withColumns(_quintile_scores(customers, metrics))


def _quintile_scores(rows: DataFrame, metrics: dict[str, Column]) -> dict[str, Column]:
    """Return a score expression per metric: 1 plus the number of quintile cutoffs strictly below the row's value.

    Only the four cutoffs are needed, so individual rows are not ranked.
    """
    wide = rows.select(
        *(metric.cast(NET_AMOUNT_TYPE).alias(name) for name, metric in metrics.items())
    )
    value_counts = materialize(
        wide.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    running_counts = add_running_totals(
        value_counts, ["merit"], ["value"], {"rows_so_far": F.col("count")}
    )
    row_count = rows.count()

    def get_cutoff(quintile: int) -> Column:
        return F.min(
            F.when(
                F.col("rows_so_far") * _NUM_QUINTILES >= quintile * row_count,
                F.col("value"),
            )
        )

    cutoffs = dict(
        running_counts.groupBy("merit")
        .agg(F.array(*map(get_cutoff, range(1, _NUM_QUINTILES))))
        .collect()
    )
    return {
        name: sum(
            ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
            F.lit(1),
        )
        for name, metric in metrics.items()
    }


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for each monthly signup cohort, by months since signup.

    Cohort size includes customers who never ordered. Orders that are undated, or dated before the
    signup month, are excluded.
    """
    retail = open_retail(spark, data_dir)
    cohorts = retail.current(CUSTOMERS, "signup_date").withColumn(
        "cohort_month", truncate_to_month("signup_date")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        retail.orders("customer_id", "order_date", "order_net_amount")
        .groupBy("customer_id", truncate_to_month("order_date").alias("order_month"))
        .agg(F.sum("order_net_amount").alias("net_amount"))
        .join(cohorts, "customer_id")
        .withColumn(
            "months_since_signup",
            month_number("order_month") - month_number("cohort_month"),
        )
        .groupBy("cohort_month", "months_since_signup")
        .agg(
            F.count("*").alias("active_customers"),
            total("net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
        )
        .filter(F.col("months_since_signup") >= 0)
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy(
        "months_since_signup"
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention_rate"),
        "net_amount",
        F.sum("net_amount").over(cumulative_window).alias("cumulative_net_amount"),
    )


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Cluster accounts that are transitively linked by shared e-mail addresses, current or historical.

    An address shared by more than ``max_holders`` accounts is treated as a placeholder and ignored.
    """
    accounts = (
        open_retail(spark, data_dir).raw(CUSTOMERS).filter(F.isnotnull("customer_id"))
    )
    normalized_emails = accounts.select(
        "customer_id", normalize_ascii(F.col("email")).alias("address")
    )
    account_emails = normalized_emails.filter(F.col("address") != "").distinct()
    shared_emails = (
        account_emails.groupBy("address")
        .agg(F.count("*").alias("holders"), F.min("customer_id").alias("first_holder"))
        .filter(F.col("holders").between(2, max_holders))
    )
    # Linking each account to the lowest id sharing its address connects them all without generating every pair.
    edges = lookup(
        account_emails, shared_emails, "address", "inner", keys_from=normalized_emails
    )
    roots = find_connected_components(edges, "customer_id", "first_holder").toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = (
        accounts.select("customer_id").distinct().join(roots, "customer_id", "left")
    )
    clustered = clustered.withColumn(
        "cluster_id", F.coalesce("cluster_id", "customer_id")
    )
    return lookup(clustered, cluster_sizes, "cluster_id", keys_from=roots).fillna(
        {"cluster_size": 1}
    )
