"""Point-in-time joins of facts to the dimension versions in effect at the time of sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.asof import asof_join
from tillhouse.operators.lookup import lookup
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def orders_with_tier_at_purchase(retail: RetailModel, *columns: str) -> DataFrame:
    """Return each order with its customer's tier at purchase, current tier and the requested order fact columns."""
    orders = retail.orders("customer_id", "order_date", *columns)
    history = retail.history(CUSTOMERS)
    joined = asof_join(
        orders,
        history,
        "customer_id",
        "order_date",
        ["loyalty_tier"],
        keys_from=retail.bronze(ORDERS),
    )
    status = F.col("match_status")
    asof_or_earliest = F.when(
        status == "before_first_version", F.col("earliest")
    ).otherwise(F.col("in_force"))
    return joined.select(
        *orders.columns,
        F.when(status == "unknown_key", "unknown_customer")
        .otherwise(status)
        .alias("match_status"),
        F.col("in_force.loyalty_tier").alias("loyalty_tier_at_purchase"),
        F.col("in_force.valid_from").alias("version_valid_from"),
        asof_or_earliest["loyalty_tier"].alias("tier_or_earliest"),
        F.col("current.loyalty_tier").alias("current_loyalty_tier"),
    )


def orders_asof_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's loyalty tier as of the order date, alongside the current tier.

    ``match_status`` explains a missing as-of tier: an unknown customer, a null date, or a date before the
    first version. In the last case, ``tier_or_earliest`` falls back to the earliest known tier.
    """
    return orders_with_tier_at_purchase(open_retail(spark, data_dir))


def items_asof_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line with its category and list price as of the order date, and its price variance.

    ``price_variance`` is computed before discount, so it reflects point-of-sale mispricing rather than promotions.
    Lines that are undated or predate the product's first version are kept, with nulls in these columns.
    """
    retail = open_retail(spark, data_dir)
    raw_lines = retail.bronze(ORDER_ITEMS)
    lines = lookup(
        retail.lines_of_any_product(),
        retail.orders("order_date"),
        "order_id",
        keys_from=raw_lines,
    )
    history = retail.history(PRODUCTS)
    joined = asof_join(
        lines,
        history,
        "product_id",
        "order_date",
        ["category", "unit_price"],
        keys_from=raw_lines,
    )
    list_price = F.col("in_force.unit_price")
    return joined.filter(F.col("match_status") != "unknown_key").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "order_date",
        F.col("in_force.valid_from").alias("version_valid_from"),
        F.col("in_force.category").alias("category_at_purchase"),
        list_price.alias("list_price_at_purchase"),
        (F.col("quantity") * (F.col("unit_price") - list_price))
        .cast(MONEY_TYPE)
        .alias("price_variance"),
    )
