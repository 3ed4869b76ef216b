"""Gold layer: the line-grain and order-grain fact tables and their invariant checks.

Order totals include valid lines only, so an order with an invalid line is intentionally understated.
"""

import logging
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TYPE, NET_AMOUNT_TYPE, coalesce_zero, total
from tillhouse.operators.codes import apply_with_dictionary_encoding
from tillhouse.operators.frames import alias_columns, cross_join_summaries
from tillhouse.operators.lookup import repartition_for_join
from tillhouse.plans.run import PipelineRun
from tillhouse.plans.silver import ENRICHED_COLUMNS
from tillhouse.sources.lake import Lake, Table

log = logging.getLogger(__name__)

LINE_TOTALS = ("valid_item_count", "order_gross_amount", "order_net_amount")
PAYMENT_DETAILS = (
    "payment_amount",
    "is_valid_settlement_sequence",
    "settlement_lag_days",
)
RETURN_TOTALS = ("return_count", "total_refund_amount")
ORDER_FACT_COLUMNS = (*ENRICHED_COLUMNS, *LINE_TOTALS, *PAYMENT_DETAILS, *RETURN_TOTALS)

# These columns have low combined cardinality regardless of the number of orders.
_DESCRIPTIVE_COLUMNS = (
    "current_loyalty_tier",
    "store_id",
    "store_name",
    "region",
    "status",
    "order_channel",
    "store_channel",
)
# Totals that default to 0 when an order has no rows to aggregate. The gross amount and payment stay null.
_ZERO_FILL_TYPES = {
    "valid_item_count": "bigint",
    "order_net_amount": NET_AMOUNT_TYPE,
    "return_count": "bigint",
    "total_refund_amount": MONEY_TYPE,
}


class InvariantViolationError(RuntimeError):
    """Raised in strict mode when the published order fact violates an invariant."""


def line_totals() -> dict[str, Column]:
    """Return aggregate expressions for an order's priced lines. Rows with a null gross amount do not contribute."""
    return dict(
        zip(
            LINE_TOTALS,
            (F.count("gross_amount"), F.sum("gross_amount"), F.sum("net_amount")),
        )
    )


def payment_details() -> dict[str, Column]:
    """Return aggregates that select an order's lowest-ID payment, so multiple payments cannot fan out the join."""
    source_columns = ("amount", *PAYMENT_DETAILS[1:])
    return {
        name: F.min_by(source, "payment_id")
        for name, source in zip(PAYMENT_DETAILS, source_columns)
    }


def return_totals(counting: str = "*") -> dict[str, Column]:
    """Build aggregates for an order's returns. For mixed rows, set ``counting`` to a column only returns populate."""
    return dict(
        zip(RETURN_TOTALS, (F.count(counting), F.sum("refund_amount").cast(MONEY_TYPE)))
    )


def roll_up_lines(priced_lines: DataFrame) -> DataFrame:
    """Aggregate ``LINE_TOTALS`` by order ID."""
    return priced_lines.groupBy("order_id").agg(*alias_columns(line_totals()))


def get_first_payments(payments: DataFrame) -> DataFrame:
    """Return the ``PAYMENT_DETAILS`` of each order's lowest-ID payment."""
    return payments.groupBy("order_id").agg(*alias_columns(payment_details()))


def roll_up_returns(returns: DataFrame) -> DataFrame:
    """Aggregate ``RETURN_TOTALS`` by order ID."""
    return returns.groupBy("order_id").agg(*alias_columns(return_totals()))


def fill_missing_totals(orders: DataFrame) -> DataFrame:
    """Fill null totals with 0 for orders that had no match in a left join."""
    columns = set(orders.columns)
    return orders.withColumns(
        {
            n: coalesce_zero(n, data_type)
            for n, data_type in _ZERO_FILL_TYPES.items()
            if n in columns
        }
    )


def add_rollups(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left join per-order rollups to the orders.

    Every input has one row per order at this point, so the join key is not skewed, and each join reuses the
    partitioning of the preceding aggregation.
    """
    for rollup in rollups:
        orders = orders.join(rollup, "order_id", "left")
    return fill_missing_totals(orders)


def build_order_fact(
    enriched_orders: DataFrame,
    priced_lines: DataFrame,
    payments: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Join each enriched order to its line totals, payment details and matched return totals."""
    matched_returns = returns.filter(~F.col("is_orphaned"))
    rollups = (
        roll_up_lines(priced_lines),
        get_first_payments(repartition_for_join(payments, "order_id")),
        roll_up_returns(matched_returns),
    )
    # Force sort-merge joins: based on compressed file sizes, Spark would broadcast rollups of millions of orders.
    return add_rollups(enriched_orders, *(rollup.hint("merge") for rollup in rollups))


def check_order_invariants(
    fact: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return a one-row check that row counts match and no order has a negative total or multiple payments."""
    multi_payment_orders = (
        payments.groupBy("order_id").count().filter(F.col("count") > 1)
    )
    metrics = cross_join_summaries(
        fact.agg(
            F.count("*").alias("order_rows"),
            F.count_if(F.col("order_net_amount") < 0).alias("negative_net_orders"),
            total("order_net_amount", NET_AMOUNT_TYPE).alias("order_net_amount"),
        ),
        fact.join(multi_payment_orders, "order_id", "left_semi").agg(
            F.count("*").alias("multi_payment_orders")
        ),
        orders.agg(F.count("*").alias("source_order_rows")),
    ).select(
        "order_rows",
        "negative_net_orders",
        "multi_payment_orders",
        "order_net_amount",
        "source_order_rows",
    )
    counts_match = F.col("order_rows") == F.col("source_order_rows")
    no_violations = (F.col("negative_net_orders") == 0) & (
        F.col("multi_payment_orders") == 0
    )
    return metrics.withColumns(
        {"row_counts_match": counts_match, "passed": counts_match & no_violations}
    )


def reconcile_line_amounts(line_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Return one row with the total net amount of the line fact and the portion that has no matching order."""
    per_order = roll_up_lines(line_fact).join(
        order_fact.select("order_id", F.lit(True).alias("attached")), "order_id", "left"
    )
    return per_order.agg(
        total("valid_item_count").alias("line_rows"),
        total("order_net_amount", NET_AMOUNT_TYPE).alias("line_net_amount"),
        total(
            F.when(F.isnull("attached"), F.col("order_net_amount")), NET_AMOUNT_TYPE
        ).alias("unattached_net_amount"),
    )


def report_invariants(invariants: DataFrame, strict: bool = False) -> dict[str, Any]:
    """Log and return the invariant results. With ``strict``, a violation raises ``InvariantViolationError``."""
    metrics = invariants.first().asDict()
    if strict and not metrics["passed"]:
        raise InvariantViolationError(f"gold.fct_orders: {metrics}")
    log.log(
        logging.INFO if metrics["passed"] else logging.WARNING,
        "invariants of gold.fct_orders: %s",
        metrics,
    )
    return metrics


def check_published_invariants(lake: Lake) -> DataFrame:
    """Run ``check_order_invariants`` on the published tables."""
    return check_order_invariants(
        lake.table("gold", "fct_orders").read(),
        lake.table("silver", "orders_enriched").read(),
        lake.table("silver", "payments_validated").read(),
    )


def promote_lines(run: PipelineRun, priced_lines: Table) -> Table:
    """Publish the priced lines as the line fact. Published files are immutable, so both tables share them."""
    fact = run.lake.table("gold", "fct_order_items")
    return (
        fact
        if run.has_published(fact)
        else fact.publish(priced_lines.contents, notes=run.notes)
    )


def publish_gold(run: PipelineRun, *per_order: DataFrame) -> list[Table]:
    """Overwrite both fact tables from the published silver tables. ``per_order`` adds columns to the order fact."""
    line_fact = promote_lines(run, run.lake.table("silver", "order_items_priced"))
    enriched_orders, payments, returns = (
        run.lake.table("silver", name).read()
        for name in ("orders_enriched", "payments_validated", "returns_matched")
    )

    def add_measures(orders: DataFrame) -> DataFrame:
        return add_rollups(
            build_order_fact(orders, line_fact.read(), payments, returns), *per_order
        )

    return [
        line_fact,
        run.overwrite(
            "gold",
            "fct_orders",
            apply_with_dictionary_encoding(
                enriched_orders, _DESCRIPTIVE_COLUMNS, add_measures
            ),
        ),
    ]
