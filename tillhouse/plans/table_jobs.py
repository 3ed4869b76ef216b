"""Jobs that rebuild a single bronze, silver or gold table directly from a directory of raw exports.

Jobs that publish a table write it under ``output``, which defaults to a new directory in
``spark.checkpoint.dir``, and return the published rows without their metadata columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.plans.run import PipelineRun
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS


def bronze_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish orders with parsed dates, retaining the raw date strings for auditing.

    Orders whose date matches no accepted format are kept with a null ``order_date``.
    """
    table = bronze.publish_table(
        PipelineRun(Lake(spark, output)),
        ORDERS,
        RetailModel(spark, data_dir).raw(ORDERS),
    )
    return table.read().drop("load_date", bronze.INGESTED_AT)


def bronze_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all customer snapshots with parsed dates and flags for a missing email or tier.

    Rows with null or duplicate keys are kept and handled later by the SCD2 merge.
    """
    table = bronze.publish_table(
        PipelineRun(Lake(spark, output)),
        CUSTOMERS,
        RetailModel(spark, data_dir).raw(CUSTOMERS),
    )
    df = table.read()
    return df.select(
        *CUSTOMERS.stamps, *df.drop(*CUSTOMERS.stamps, bronze.INGESTED_AT).columns
    )


def peek_payments(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a deterministic preview of the payments with the lowest IDs, with both raw and parsed dates."""
    preview = (
        open_retail(spark, data_dir)
        .raw(PAYMENTS)
        .select(*PAYMENTS.columns)
        .orderBy("payment_id")
        .limit(rows)
    )
    return bronze.to_bronze(preview, PAYMENTS)


def order_items_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every order line with flags for an invalid quantity, an invalid price and an unknown product.

    Zero is invalid. ``is_valid`` is null when the quantity or price is null and no other check fails.
    """
    return _publish_silver(
        "order_items_validated", RetailModel(spark, data_dir).validated_lines(), output
    )


def order_items_priced(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid order lines with their validation flags and exact amounts before and after discount."""
    priced_lines = silver.price_order_items(
        RetailModel(spark, data_dir).validated_lines()
    )
    return _publish_silver("order_items_priced", priced_lines, output)


def orders_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every order enriched with the customer's current name and tier and the store's attributes.

    These columns are null for an unmatched customer or store. For the tier at the time of the order, see
    ``orders_asof_customer``.
    """
    return _publish_silver(
        "orders_enriched",
        RetailModel(spark, data_dir).orders(*silver.ENRICHED_COLUMNS[1:]),
        output,
    )


def payments_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every payment with its settlement lag, flagging settlements that precede the payment.

    The flag compares timestamps while the lag counts calendar days, so a settlement earlier on the same day
    as its payment is out of sequence with a lag of 0.
    """
    return _publish_silver(
        "payments_validated", RetailModel(spark, data_dir).validated_payments(), output
    )


def returns_matched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every return, flagging those with no matching order as orphaned.

    Only the order's existence is checked, not its status or date.
    """
    return _publish_silver(
        "returns_matched", RetailModel(spark, data_dir).matched_returns(), output
    )


def fct_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Price the valid order lines, publish them to silver and promote them to the line-grain fact table.

    Discounts are applied as is, with no range check. Lines with no matching order are kept.
    """
    run = PipelineRun(Lake(spark, output))
    priced_lines = silver.price_order_items(
        RetailModel(spark, data_dir).validated_lines()
    )
    fact = gold.promote_lines(
        run, silver.publish_table(run, "order_items_priced", priced_lines)
    )
    return fact.read().select(*ORDER_ITEMS.columns, "gross_amount", "net_amount")


def fct_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the order-grain fact table: each order with its line totals, payment and returns.

    Totals cover valid lines only. If an order has multiple payments, the one with the lowest ID is used.
    Invariants are then checked on the published table; with ``strict``, a violation fails the job.
    """
    retail = RetailModel(spark, data_dir)
    fact = (
        Lake(spark, output)
        .table("gold", "fct_orders")
        .overwrite(retail.orders(*gold.ORDER_FACT_COLUMNS[1:]))
        .read()
    )
    gold.report_invariants(
        gold.check_order_invariants(fact, retail.raw(ORDERS), retail.raw(PAYMENTS)),
        strict,
    )
    return fact


def items_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and amounts of valid lines by order ID, including IDs with no matching order."""
    return gold.roll_up_lines(open_retail(spark, data_dir).lines())


def returns_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return counts and refunds by order, excluding orphaned returns."""
    return gold.roll_up_returns(
        open_retail(spark, data_dir).matched_returns().filter(~F.col("is_orphaned"))
    )


def _publish_silver(name: str, rows: DataFrame, output: str | None) -> DataFrame:
    return (
        silver.publish_table(PipelineRun(Lake(rows.sparkSession, output)), name, rows)
        .read()
        .drop("load_date")
    )
