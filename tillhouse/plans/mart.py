"""A star schema for BI tools, which need single-column join keys and cannot do point-in-time joins."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.lookup import lookup
from tillhouse.operators.scd2 import Dimension
from tillhouse.plans.history import CUSTOMER_HISTORY, PRODUCT_HISTORY
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import line_amounts
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, PRODUCTS, STORES


def build_versioned_dimension(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a surrogate ``version_key`` to an SCD2 history: business key plus snapshot date, stable across rebuilds."""
    version_key = _version_key(dimension.key, "snapshot_date").alias("version_key")
    return history.select(
        version_key,
        dimension.key,
        "snapshot_date",
        *dimension.tracked,
        "valid_from",
        "valid_to",
        "is_current",
    )


def sales_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish three dimensions and a sales fact referencing customer and product versions as of the order date.

    The fact contains the valid lines of known orders, partitioned by order month. A sale that predates
    the first version references that version, and an undated sale references the current one, so only
    an unknown customer leaves a line without a dimension row.
    """
    lake = Lake(spark, output)
    retail = open_retail(spark, data_dir)
    dimensions = {
        "dim_customer": build_versioned_dimension(
            retail.history(CUSTOMERS), CUSTOMER_HISTORY
        ),
        "dim_product": build_versioned_dimension(
            retail.history(PRODUCTS), PRODUCT_HISTORY
        ),
        "dim_store": retail.raw(STORES),
    }
    writes = (
        partial(lake.table("gold", name).overwrite, df)
        for name, df in dimensions.items()
    )
    customers, products, _ = (table.read() for table in run_concurrently(spark, writes))

    orders = retail.orders(
        "customer_id", "store_id", "order_date", "status", "order_channel"
    )
    orders = asof_join(
        orders, customers, "customer_id", "order_date", ["snapshot_date"]
    ).select(*orders.columns, _nearest_snapshot().alias("customer_snapshot"))
    raw_lines = retail.bronze(ORDER_ITEMS)
    lines = lookup(
        retail.lines_of_any_product(), orders, "order_id", "inner", keys_from=raw_lines
    )
    joined = asof_join(
        lines,
        products,
        "product_id",
        "order_date",
        ["snapshot_date"],
        keys_from=raw_lines,
    )
    month = F.coalesce(truncate_to_month("order_day").cast("string"), F.lit("undated"))
    by_month = (
        joined.filter(F.col("match_status") != "unknown_key")
        .withColumns(
            {
                "product_snapshot": _nearest_snapshot(),
                "order_day": truncate_to_day("order_date"),
            }
        )
        .withColumn("month", truncate_to_month("order_day"))
        .hint("rebalance", "month")
    )
    # Version keys and amounts are wider than their source columns, so derive them after the last shuffle.
    sales = by_month.select(
        "order_item_id",
        "order_id",
        "order_day",
        "store_id",
        _version_key("customer_id", "customer_snapshot").alias("customer_version_key"),
        _version_key("product_id", "product_snapshot").alias("product_version_key"),
        "status",
        "order_channel",
        "quantity",
        *alias_columns(line_amounts()),
    )
    fact = lake.table("gold", "fct_sales")
    return fact.publish(fact.stage(sales, partition=month)).read()


def _version_key(key: str, snapshot_column: str) -> Column:
    return F.when(F.isnotnull(snapshot_column), F.concat_ws("@", key, snapshot_column))


def _nearest_snapshot() -> Column:
    fallback = F.when(F.col("match_status") == "no_date", F.col("current")).otherwise(
        F.col("earliest")
    )
    return F.coalesce("in_force", fallback)["snapshot_date"]
