"""Data quality checks on pipeline outputs: SCD2 history integrity and source-to-fact reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, coalesce_zero, total
from tillhouse.operators.frames import literal_columns, alias_columns, union_by_name
from tillhouse.operators.scd2 import Dimension, with_previous_version
from tillhouse.plans.history import HISTORIES
from tillhouse.plans.retail import open_retail
from tillhouse.plans.silver import line_amounts
from tillhouse.sources.schemas import ORDER_ITEMS, PAYMENTS, RETURNS


def audit_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return a one-row summary of whether an SCD2 history is valid for point-in-time joins.

    Zero-length versions and changes with an unchanged ``scd_hash`` do not fail the audit. They are
    counted because consumers that join by time or compare hashes will miss them.
    """
    versions = history.withColumn("state", F.struct(*dimension.tracked))
    with_previous = with_previous_version(
        versions, dimension.key, "state", "scd_hash", "valid_to"
    )
    previous = F.col("previous")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    conditions = {
        "total_versions": F.lit(True),
        "current_rows": F.col("is_current"),
        "reversed_versions": valid_to < valid_from,
        "overlapping_versions": previous.isNotNull()
        & F.coalesce(valid_from < previous["valid_to"], F.lit(True)),
        "zero_length_versions": valid_to == valid_from,
        "changes_with_same_hash": (previous["scd_hash"] == F.col("scd_hash"))
        & (previous["state"] != F.col("state")),
    }
    counts_by_key = with_previous.groupBy(dimension.key).agg(
        *alias_columns(
            {name: F.count_if(condition) for name, condition in conditions.items()}
        )
    )
    metrics = counts_by_key.agg(
        *literal_columns(dimension=dimension.name),
        F.count("*").alias("key_count"),
        coalesce_zero(F.max("total_versions")).alias("max_versions_per_key"),
        F.count_if(F.col("current_rows") > 1).alias("duplicate_current_keys"),
        *(total(name).alias(name) for name in conditions),
    )
    violation_count = (
        F.col("duplicate_current_keys")
        + F.col("reversed_versions")
        + F.col("overlapping_versions")
    )
    return metrics.withColumn("passed", violation_count == 0)


def dq_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both SCD2 histories for duplicate current versions and overlapping or reversed validity intervals."""
    retail = open_retail(spark, data_dir)
    return union_by_name(
        audit_history(retail.history(table), dimension)
        for table, dimension in HISTORIES.items()
    )


def dq_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts of the source order lines, payments and returns with the order fact.

    The fact intentionally excludes invalid lines, additional payments and all rows of unknown orders.
    These control totals quantify the resulting difference between the fact and the source systems.
    """
    retail = open_retail(spark, data_dir)
    source_totals = union_by_name(
        retail.raw(table).agg(
            *literal_columns(table_name=table.name),
            F.count("*").alias("source_rows"),
            total(amount, MONEY_TYPE).alias("source_amount"),
        )
        for table, amount in (
            (ORDER_ITEMS, line_amounts()["gross_amount"]),
            (PAYMENTS, F.col("amount")),
            (RETURNS, F.col("refund_amount")),
        )
    )
    # In the fact, a payment with a null amount is indistinguishable from no payment, so it counts as excluded.
    fact_measures = {
        ORDER_ITEMS.name: (total("valid_item_count"), "order_gross_amount"),
        PAYMENTS.name: (F.count("payment_amount"), "payment_amount"),
        RETURNS.name: (total("return_count"), "total_refund_amount"),
    }
    total_structs = (
        F.struct(
            *literal_columns(table_name=name),
            row_count.alias("fact_rows"),
            total(amount, MONEY_TYPE).alias("fact_amount"),
        )
        for name, (row_count, amount) in fact_measures.items()
    )
    fact = retail.orders(
        "valid_item_count",
        "return_count",
        *(amount for _, amount in fact_measures.values()),
    )
    fact_totals = fact.agg(F.array(*total_structs).alias("totals")).select(
        F.inline("totals")
    )
    return source_totals.join(fact_totals, "table_name").withColumns(
        {
            "left_out_rows": F.col("source_rows") - F.col("fact_rows"),
            "left_out_amount": (F.col("source_amount") - F.col("fact_amount")).cast(
                MONEY_TYPE
            ),
        }
    )
