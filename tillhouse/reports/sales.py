"""Sales reports by region, store, month and category.

Window functions in this module run on pre-aggregated data, never directly on orders or order lines.
"""

from datetime import date, timedelta
from decimal import Decimal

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
from tillhouse.operators.frames import share_of_group_total
from tillhouse.operators.lookup import repartition_for_aggregation
from tillhouse.plans.retail import open_retail
from tillhouse.reports.periods import FIRST_DAY, LAST_DAY
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import ORDER_ITEMS, PRODUCTS, STORES

# Inclusive upper bound of each discount band.
DISCOUNT_BANDS = {"none": "0.00", "low": "0.10", "medium": "0.20", "high": "0.30"}

# 52 weeks, so year-over-year comparisons use the same weekday.
_YOY_OFFSET_DAYS = 364


def report_sales_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales and refunds by store region and month, with month-over-month growth.

    All order statuses are included, and refunds are attributed to the order month. Orders with a null region
    or date form their own groups, so the report reconciles with the fact table.
    """
    orders = open_retail(spark, data_dir).orders(
        "region",
        "order_date",
        "status",
        "order_gross_amount",
        "order_net_amount",
        "total_refund_amount",
    )
    monthly_sales = orders.groupBy(
        "region", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("order_count"),
        total("order_gross_amount", MONEY_TYPE).alias("gross_amount"),
        total("order_net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
        total(
            F.when(F.col("status") == "completed", F.col("order_net_amount")),
            NET_AMOUNT_TYPE,
        ).alias("completed_net_amount"),
        total("total_refund_amount", MONEY_TYPE).alias("refund_amount"),
    )
    previous_month_window = (
        Window.partitionBy("region")
        .orderBy(month_number("order_month"))
        .rangeBetween(-1, -1)
    )
    growth = F.when(
        F.isnotnull("order_month"),
        safe_divide("net_amount", F.max("net_amount").over(previous_month_window)),
    )
    return monthly_sales.withColumns(
        {
            "avg_order_value": safe_divide("net_amount", "order_count"),
            "growth_factor": growth,
        }
    )


def report_sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a sales cube over month, region, channel and product category.

    An order has one month, region and channel, so distinct order counts are additive across those dimensions.
    When categories are rolled up, an order is counted only in its first category. All 16 grouping sets can
    therefore be computed from a small base aggregate, without a distinct count over the order lines.
    """
    retail = open_retail(spark, data_dir)
    measures = {
        "line_count": "bigint",
        "units": "bigint",
        "gross_amount": MONEY_TYPE,
        "net_amount": NET_AMOUNT_TYPE,
    }
    sum_exprs = [
        total(name, data_type).alias(name) for name, data_type in measures.items()
    ]
    lines = repartition_for_aggregation(
        retail.lines("category"), "order_id", keys_from=retail.bronze(ORDER_ITEMS)
    )
    lines = lines.withColumns({"line_count": F.lit(1), "units": F.col("quantity")})
    order_category_sales = lines.groupBy("order_id", "category").agg(*sum_exprs)
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    orders = retail.orders("order_date", "region", "order_channel").withColumn(
        "order_month", truncate_to_month("order_date")
    )

    dimensions = ("order_month", "region", "order_channel", "category")
    base_aggregate = (
        order_category_sales.withColumn("is_first", is_first_category)
        .join(orders, "order_id")
        .groupBy(*dimensions)
        .agg(
            *sum_exprs,
            F.count("*").alias("orders"),
            F.count_if("is_first").alias("first_orders"),
        )
    )
    order_count = F.when(F.grouping("category") == 1, F.sum("first_orders")).otherwise(
        F.sum("orders")
    )
    cube = base_aggregate.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        order_count.alias("order_count"),
        *sum_exprs,
    )
    summary = cube.select(
        "rolled_up",
        *dimensions,
        "line_count",
        "order_count",
        "units",
        "gross_amount",
        "net_amount",
    )
    return Lake(spark, output).table("gold", "sales_cube").overwrite(summary).read()


def report_store_daily_trend(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return daily sales per store for the period, with rolling totals and prior-year sales.

    Days without orders are zero-filled, and rolling totals include days before the period. The prior-year
    value is from 52 weeks earlier, so weekdays align.
    """
    retail = open_retail(spark, data_dir)
    daily_sales = (
        retail.orders("store_id", "order_date", "order_net_amount")
        .groupBy("store_id", truncate_to_day("order_date").alias("sales_day"))
        .agg(F.count("*").alias("orders"), F.sum("order_net_amount").alias("net"))
    )
    date_range = F.sequence(
        F.lit(first_day - timedelta(_YOY_OFFSET_DAYS)), F.lit(last_day)
    )
    date_spine = retail.keys(STORES).withColumn("sales_day", F.explode(date_range))
    store_window = Window.partitionBy("store_id").orderBy("sales_day")
    month_to_date_window = Window.partitionBy(
        "store_id", truncate_to_month("sales_day")
    ).orderBy("sales_day")

    def sum_rolling_net(num_days: int) -> Column:
        return coalesce_zero(
            F.sum("net").over(store_window.rowsBetween(1 - num_days, 0)),
            NET_AMOUNT_TYPE,
        ).alias(f"net_{num_days}d")

    trend = date_spine.join(daily_sales, ["store_id", "sales_day"], "left").select(
        "store_id",
        "sales_day",
        coalesce_zero("orders").alias("order_count"),
        coalesce_zero("net", NET_AMOUNT_TYPE).alias("net_amount"),
        sum_rolling_net(7),
        sum_rolling_net(28),
        coalesce_zero(F.sum("net").over(month_to_date_window), NET_AMOUNT_TYPE).alias(
            "net_month_to_date"
        ),
        coalesce_zero(
            F.lag("net", _YOY_OFFSET_DAYS).over(store_window), NET_AMOUNT_TYPE
        ).alias("net_last_year"),
    )
    return trend.filter(F.col("sales_day") >= first_day)


def report_discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales volume and discount amount by product category and discount band.

    The upper bounds in ``DISCOUNT_BANDS`` are inclusive. Discounts that are negative or above the highest
    bound are ``out_of_range``, and null discounts are ``unknown``.
    """
    discount = F.col("discount")
    band = F.coalesce(
        F.when(discount.isNull(), "unknown"),
        *(
            F.when(discount.between(0, Decimal(upper_bound)), name)
            for name, upper_bound in DISCOUNT_BANDS.items()
        ),
        F.lit("out_of_range"),
    )
    retail = open_retail(spark, data_dir)
    product_totals = (
        retail.lines_of_any_product()
        .groupBy("product_id", band.alias("discount_band"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("gross_amount").alias("gross_amount"),
            F.sum(F.col("gross_amount") - F.col("net_amount")).alias("discount_amount"),
        )
    )
    measures = {
        "line_count": "bigint",
        "units": "bigint",
        "gross_amount": MONEY_TYPE,
        "discount_amount": NET_AMOUNT_TYPE,
    }
    band_totals = (
        product_totals.join(retail.current(PRODUCTS, "category"), "product_id")
        .groupBy("category", "discount_band")
        .agg(
            *(
                total(name, data_type).alias(name)
                for name, data_type in measures.items()
            )
        )
    )
    return band_totals.withColumn(
        "gross_share", share_of_group_total("gross_amount", "category")
    )
