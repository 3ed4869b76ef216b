"""Silver layer: validate, price and enrich bronze data. Invalid rows are flagged rather than dropped."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import MONEY_TYPE, NET_AMOUNT_TYPE
from tillhouse.operators.codes import apply_with_dictionary_encoding
from tillhouse.operators.flags import flag_orphans, no_flags_set
from tillhouse.operators.lookup import lookup
from tillhouse.plans.run import PipelineRun
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Table

ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_name",
    "current_loyalty_tier",
    "store_id",
    "store_name",
    "region",
    "order_date",
    "status",
    "order_channel",
    "store_channel",
)

# Maps a silver table to its data quality flag column, if any, and the value that indicates a defect.
_DEFECT_FLAGS = {
    "order_items_validated": ("is_valid", False),
    "payments_validated": ("is_valid_settlement_sequence", False),
    "returns_matched": ("is_orphaned", True),
}


def validate_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Flag lines with a non-positive quantity or price, or with a product not in ``products``.

    A null quantity or price yields a null flag, and a null ``is_valid`` unless another check fails.
    ``products`` must have one row per product; its non-key columns are added to the lines.
    """
    flagged = flag_orphans(
        items.withColumns(_value_flags()), products, "product_id", "is_orphaned_product"
    )
    return flagged.withColumn(
        "is_valid", no_flags_set(*_value_flags(), "is_orphaned_product")
    )


def price_order_items(validated: DataFrame) -> DataFrame:
    """Filter to valid lines and add their exact gross and net amounts."""
    return validated.filter("is_valid").withColumns(line_amounts())


def price_items_without_product_check(items: DataFrame) -> DataFrame:
    """Price the lines that pass the quantity and price checks, for callers that join products later."""
    flags = _value_flags()
    return (
        items.withColumns(flags)
        .filter(no_flags_set(*flags))
        .withColumns(line_amounts())
    )


def line_amounts() -> dict[str, Column]:
    """Return expressions for a line's amount before and after discount. A null discount yields a null net amount."""
    gross = F.col("quantity") * F.col("unit_price")
    return {
        "gross_amount": gross.cast(MONEY_TYPE),
        "net_amount": (gross * (1 - F.col("discount"))).cast(NET_AMOUNT_TYPE),
    }


def add_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the name and loyalty tier from the customer's current version, regardless of order date."""
    details = customers.select(
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        F.col("loyalty_tier").alias("current_loyalty_tier"),
    )
    return lookup(orders, details, "customer_id")


def add_store(
    orders: DataFrame, stores: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the store's name, region and channel. ``keys_from`` is passed through to ``lookup``."""
    details = stores.select(
        "store_id", "store_name", "region", F.col("channel").alias("store_channel")
    )
    return lookup(orders, details, "store_id", keys_from=keys_from)


def enrich_orders(
    orders: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return one row per order with its customer and store attributes, or nulls where there is no match."""
    renamed = orders.withColumnRenamed("channel", "order_channel")
    with_customer = apply_with_dictionary_encoding(
        renamed,
        ("store_id", "status", "order_channel"),
        lambda df: add_customer(df, customers),
    )
    # Join the small stores table last to avoid shuffling its string columns.
    return add_store(with_customer, stores, keys_from=orders).select(*ENRICHED_COLUMNS)


def validate_payments(payments: DataFrame) -> DataFrame:
    """Flag settlements that precede their payment, comparing full timestamps, and add the lag in calendar days."""
    return payments.withColumns(
        {
            "is_valid_settlement_sequence": F.col("settle_date")
            >= F.col("payment_date"),
            "settlement_lag_days": F.datediff(
                truncate_to_day("settle_date"), truncate_to_day("payment_date")
            ),
        }
    )


def match_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag returns that have no matching order."""
    return flag_orphans(returns, orders.select("order_id"), "order_id", "is_orphaned")


def publish_table(run: PipelineRun, name: str, df: DataFrame) -> Table:
    """Overwrite one silver table, counting the rows whose data quality flag indicates a defect or is null."""
    return run.overwrite("silver", name, df, _defect_counts(name))


def publish_lines(run: PipelineRun, lines: DataFrame) -> list[Table]:
    """Overwrite the validated and priced order item tables from the validated ``lines``.

    A priced line is a valid line with two extra columns. Published files are immutable, so both tables share
    the data files for valid lines, and each reads only its own columns.
    """
    priced = publish_table(run, "order_items_priced", price_order_items(lines))
    validated = run.lake.table("silver", "order_items_validated")
    # Pricing overwrites any amount columns in the source export, whereas the validated table preserves them.
    has_source_amounts = (
        not line_amounts().keys().isdisjoint(map(str.lower, lines.columns))
    )
    if has_source_amounts or run.has_published(validated):
        return [publish_table(run, validated.name, lines), priced]
    unpriced = validated.stage(
        lines.filter("is_valid IS NOT TRUE"), counts=_defect_counts(validated.name)
    )
    partitions = {
        label: [*priced.contents.partitions[label], *folders]
        for label, folders in unpriced.partitions.items()
    }
    counts = {
        **unpriced.counts,
        "row_count": priced.contents.counts["row_count"] + unpriced.counts["row_count"],
    }
    return [
        validated.publish(
            replace(unpriced, partitions=partitions, counts=counts), notes=run.notes
        ),
        priced,
    ]


def publish_silver(
    run: PipelineRun,
    bronze: Mapping[str, DataFrame],
    customers: DataFrame,
    products: DataFrame,
) -> list[Table]:
    """Overwrite the five silver tables from bronze and the current customer and product versions."""

    def publish(name: str, df: DataFrame) -> list[Table]:
        return [publish_table(run, name, df)]

    table_groups = run_concurrently(
        run.lake.spark,
        [
            lambda: publish_lines(
                run,
                validate_order_items(
                    bronze["order_items"], products.select("product_id")
                ),
            ),
            lambda: publish(
                "orders_enriched",
                enrich_orders(bronze["orders"], customers, bronze["stores"]),
            ),
            lambda: publish(
                "payments_validated", validate_payments(bronze["payments"])
            ),
            lambda: publish(
                "returns_matched", match_returns(bronze["returns"], bronze["orders"])
            ),
        ],
    )
    return [table for group in table_groups for table in group]


def _defect_counts(table_name: str) -> dict[str, Column]:
    flag, defect_value = _DEFECT_FLAGS.get(table_name, (None, None))
    is_defect = F.col(flag) == defect_value if flag else F.lit(False)
    return {
        "flagged_rows": F.count_if(is_defect),
        "unknown_rows": F.count_if(is_defect.isNull()),
    }


def _value_flags() -> dict[str, Column]:
    return {
        "is_negative_quantity": F.col("quantity") <= 0,
        "is_negative_price": F.col("unit_price") <= 0,
    }
