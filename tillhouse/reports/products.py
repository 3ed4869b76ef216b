"""Product reports: top sellers, ABC classification and price change impact.

Order lines are aggregated by product before joining the product dimension, so best sellers do not skew the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import NET_AMOUNT_TYPE, coalesce_zero, safe_divide, total
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.running import add_running_totals
from tillhouse.operators.scd2 import with_previous_version
from tillhouse.plans.retail import open_retail
from tillhouse.sources.schemas import PRODUCTS
from tillhouse.sources.scratch import materialize

# A product gets the first class whose limit exceeds the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def report_top_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top-selling products per category and month, with their share of category sales.

    Products are ranked by net sales within their current category, with ties broken by the lower product ID.
    Lines of unknown or undated orders have no month and are excluded.
    """
    retail = open_retail(spark, data_dir)
    group_cols = ["order_month", "category"]
    monthly_sales = materialize(
        retail.with_order(retail.lines_of_any_product(), "order_date")
        .groupBy("product_id", truncate_to_month("order_date").alias("order_month"))
        .agg(
            total("quantity").alias("units"),
            total("net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
        )
        .join(retail.current(PRODUCTS, "product_name", "category"), "product_id")
    ).filter(F.isnotnull("order_month"))
    # Spark also applies the rank limit before the shuffle, so no task receives an entire category.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("net_amount"), "product_id")
    )
    top_products = monthly_sales.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= top
    )
    category_totals = monthly_sales.groupBy(*group_cols).agg(
        F.sum("net_amount").alias("category_amount")
    )
    return null_safe_join(top_products, category_totals, group_cols).select(
        *group_cols,
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "net_amount",
        safe_divide("net_amount", "category_amount").alias("category_share"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net sales and assign ABC classes by cumulative revenue share.

    ``ABC_LIMITS`` defines the upper bounds of classes A, B and C. A product that crosses a limit stays in
    the higher class. Products without positive net sales are class D.
    """
    retail = open_retail(spark, data_dir)
    product_sales = (
        retail.lines_of_any_product()
        .groupBy("product_id")
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    products = materialize(
        retail.current(PRODUCTS, "category")
        .join(product_sales, "product_id", "left")
        .withColumn("net_amount", coalesce_zero("net_amount", NET_AMOUNT_TYPE))
    )
    net = F.col("net_amount")
    total_revenue = F.lit(
        products.filter(net > 0).agg(total(net, NET_AMOUNT_TYPE)).first()[0]
    )
    ranked = add_running_totals(
        products,
        [],
        [net.desc(), "product_id"],
        {"sales_rank": F.lit(1), "so_far": net},
    )
    preceding_revenue = F.col("so_far") - net
    class_cases = (
        F.when((net > 0) & (preceding_revenue * 100 < total_revenue * limit), name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        *products.columns,
        "sales_rank",
        F.when(net > 0, safe_divide("so_far", total_revenue)).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("D")).alias("abc_class"),
    )


def price_change_impact(
    spark: SparkSession, data_dir: str, span_days: int = 28
) -> DataFrame:
    """Compare each product's sales in the ``span_days`` days before and after every list price change.

    The change date is part of the "after" period. When the periods of several changes overlap, a sale in
    the overlap counts toward each of them.
    """
    retail = open_retail(spark, data_dir)
    price_changes = (
        with_previous_version(retail.history(PRODUCTS), "product_id", "unit_price")
        .select(
            "product_id",
            "snapshot_date",
            truncate_to_day("valid_from").alias("change_day"),
            F.col("previous.unit_price").alias("old_price"),
            F.col("unit_price").alias("new_price"),
        )
        .filter(F.col("old_price") != F.col("new_price"))
    )
    # Pre-aggregate to one row per product and day so best sellers do not skew the range join.
    daily_sales = (
        retail.with_order(retail.lines_of_any_product(), "order_date")
        .groupBy(
            F.col("product_id").alias("sold_id"),
            truncate_to_day("order_date").alias("sold_on"),
        )
        .agg(F.sum("quantity").alias("units"), F.sum("net_amount").alias("net"))
    )
    day_offset = F.datediff("sold_on", "change_day")
    join_condition = (F.col("product_id") == F.col("sold_id")) & day_offset.between(
        -span_days, span_days - 1
    )

    def sum_before_and_after(name: str, data_type: str) -> list[Column]:
        periods = {"before": day_offset < 0, "after": day_offset >= 0}
        return [
            total(F.when(in_period, F.col(name)), data_type).alias(f"{name}_{period}")
            for period, in_period in periods.items()
        ]

    sales_by_change = price_changes.join(daily_sales, join_condition, "left").groupBy(
        *price_changes.columns
    )
    return sales_by_change.agg(
        *sum_before_and_after("units", "bigint"),
        *sum_before_and_after("net", NET_AMOUNT_TYPE),
    )
