"""Row-level validation rules that report issues for the source teams to fix, including those silver does not flag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.flags import explode_true_flags, flag_orphans
from tillhouse.operators.frames import literal_columns, union_by_name
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.sources.schemas import (
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SourceTable,
)

# For each bronze table, maps rule names to SQL conditions that are true when a row violates the rule.
RULES = {
    ORDERS: {
        "undated": "order_date IS NULL",
        "dated_after_load": "date(order_date) > load_date",
    },
    ORDER_ITEMS: {
        "bad_quantity": "(quantity > 0) IS NOT TRUE",
        "bad_price": "(unit_price > 0) IS NOT TRUE",
        "bad_discount": "(discount BETWEEN 0 AND 1) IS NOT TRUE",
    },
    PAYMENTS: {
        "undated": "payment_date IS NULL",
        "bad_amount": "(amount >= 0) IS NOT TRUE",
        "unreadable_settlement": "settle_date IS NULL AND settle_date_raw IS NOT NULL",
        "settled_before_payment": "settle_date < payment_date",
    },
    RETURNS: {
        "undated": "return_date IS NULL",
        "bad_amount": "(refund_amount >= 0) IS NOT TRUE",
    },
}


def find_rule_violations(
    retail: RetailModel, table: SourceTable, rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per bronze row and violated rule. Each foreign key adds an ``unknown_<column>`` rule."""
    bronze_df = retail.bronze(table)
    rule_exprs = {name: F.expr(condition) for name, condition in rules.items()}
    # Evaluate the rules first so that the joins carry boolean flags instead of the underlying columns.
    flagged_df = bronze_df.withColumns(rule_exprs)
    flag_cols = list(rules)
    for parent in (parent for child, parent in FOREIGN_KEYS if child is table):
        flag_cols.append(f"unknown_{parent.key}")
        flagged_df = flag_orphans(
            flagged_df,
            retail.keys(parent),
            parent.key,
            flag_cols[-1],
            keys_from=bronze_df,
        )
    record_id = F.col(table.key).alias("record_id")
    return flagged_df.select(
        *literal_columns(table_name=table.name),
        record_id,
        "load_date",
        explode_true_flags(*flag_cols).alias("rule"),
    )


def dq_record_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order, line, payment and return that violates a rule, so that it can be fixed at the source.

    Returns one row per record and rule, with duplicates removed. In addition to silver's flags, this covers
    issues that reach the facts unflagged: negative payments, out-of-range discounts and unknown customers.
    """
    retail = open_retail(spark, data_dir)
    return union_by_name(
        find_rule_violations(retail, table, rules) for table, rules in RULES.items()
    ).distinct()
