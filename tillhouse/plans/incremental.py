"""Incremental table updates for late-arriving data, without a full rebuild.

The jobs at the end of this module replay a folder of raw exports in load order. They write their tables
under ``output``, which defaults to a new folder in ``spark.checkpoint.dir``.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    truncate_to_day,
    is_in_dates,
    month_label,
    truncate_to_month,
)
from tillhouse.functions.money import NET_AMOUNT_TYPE, total
from tillhouse.operators.frames import (
    add_pushdown_barrier,
    collect_distinct_periods,
    null_safe_join,
    alias_columns,
    union_by_name,
)
from tillhouse.operators.lookup import is_broadcastable, lookup
from tillhouse.operators.upsert import KeyedTable, sum_merge_rules, replace_merge_rules
from tillhouse.plans import gold, silver
from tillhouse.plans.retail import RetailModel, open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import TableManifest, Lake
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
)
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Increment:
    """A batch of newly loaded bronze rows. ``name`` is its idempotency key."""

    name: str
    orders: DataFrame
    lines: DataFrame
    payments: DataFrame
    returns: DataFrame


class IncrementalOrderFact:
    """An order fact table that is updated incrementally, without rereading earlier loads.

    All aggregates are mergeable: totals are summed, and the payment with the lowest id is kept.
    Child rows that arrive before their order are aggregated by order id and hidden until the order arrives.
    Fact rows, pending rows and the list of applied increments are committed atomically.

    Args:
        customers, products: The current dimension versions.
    """

    _MERGE_RULES = {
        **replace_merge_rules(
            "new.order_load_date IS NOT NULL",
            *silver.ENRICHED_COLUMNS[1:],
            "order_load_date",
        ),
        **replace_merge_rules(
            "old.payment_id IS NULL OR new.payment_id < old.payment_id",
            *gold.PAYMENT_DETAILS,
            "payment_id",
        ),
        **sum_merge_rules(*gold.LINE_TOTALS, *gold.RETURN_TOTALS),
        "last_load_date": "greatest(old.last_load_date, new.last_load_date)",
    }

    def __init__(
        self, lake: Lake, customers: DataFrame, products: DataFrame, stores: DataFrame
    ):
        self.table = lake.table("gold", "fct_orders_incremental")
        self._customers = customers
        self._products = products.select("product_id")
        self._stores = stores

    def read(self) -> DataFrame:
        """Return the fact rows of loaded orders, each with the date of the last load that affected it."""
        loaded_orders = self.table.read().filter(F.isnotnull("order_load_date"))
        return loaded_orders.select(*gold.ORDER_FACT_COLUMNS, "last_load_date")

    def apply(self, increment: Increment) -> None:
        """Upsert the increment's orders and those its child rows reference. Skip an already applied increment."""
        applied = self.table.notes.get("increments", [])
        if increment.name in applied:
            log.info("%s already holds increment %s", self.table, increment.name)
            return
        target = KeyedTable(self.table, ["order_id"], self._MERGE_RULES)
        target.upsert(
            self._roll_up(increment), notes={"increments": [*applied, increment.name]}
        )

    def _roll_up(self, increment: Increment) -> DataFrame:
        """Aggregate the increment to one row per referenced order."""
        orders = increment.orders.withColumnsRenamed(
            {"channel": "order_channel", "load_date": "order_load_date"}
        )
        # Invalid lines are excluded from the totals but still count toward the last load date.
        amounts = {
            name: F.when(F.col("is_valid"), amount)
            for name, amount in silver.line_amounts().items()
        }
        lines = silver.validate_order_items(
            increment.lines, self._products
        ).withColumns(amounts)
        # Union the three child tables and aggregate once: chained full outer joins would shuffle at each join.
        child_rows = union_by_name(
            [lines, silver.validate_payments(increment.payments), increment.returns]
        )
        aggregates = (
            child_rows.filter(F.isnotnull("order_id"))
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    gold.line_totals()
                    | gold.payment_details()
                    | gold.return_totals(counting="return_id")
                ),
                F.min("payment_id").alias("payment_id"),
                F.max("load_date").alias("last_load_date"),
            )
        )
        joined = silver.add_customer(orders, self._customers).join(
            aggregates, "order_id", "full"
        )
        # Join the small stores table last to keep its string columns out of the two earlier joins.
        enriched = silver.add_store(joined, self._stores)
        updates = enriched.select(
            *silver.ENRICHED_COLUMNS,
            "order_load_date",
            *aggregates.drop("order_id").columns,
        )
        last_load_date = F.greatest("order_load_date", "last_load_date")
        return gold.fill_missing_totals(updates).withColumn(
            "last_load_date", last_load_date
        )


class CorrectedOrders:
    """An orders table with a change feed of corrections merged in.

    Each row stores its source ``change_id`` and is replaced only by a higher one. This makes the
    merge safe against duplicate or out-of-order corrections and replayed batches.
    """

    _VALUES = (*list(ORDERS.columns)[1:], "change_id")
    _MERGE_RULES = {
        **replace_merge_rules(
            "old.order_id IS NULL OR NOT greatest(old.change_id, new.change_id) <=> old.change_id",
            *_VALUES,
        ),
        "was_exported": "greatest(old.was_exported, new.was_exported)",
    }

    def __init__(self, lake: Lake):
        self.table = lake.table("silver", "orders_corrected")
        self.rejects = lake.table("quarantine", "order_changes")
        self._target = KeyedTable(self.table, ["order_id"], self._MERGE_RULES)

    def read(self) -> DataFrame:
        """Return the current orders; ``action`` shows whether corrections inserted, updated or kept each one."""
        action = (
            F.when(~F.col("was_exported"), "inserted")
            .when(F.isnull("change_id"), "kept")
            .otherwise("updated")
        )
        return self.table.read().select(
            "order_id", *self._VALUES, action.alias("action")
        )

    def load(self, orders: DataFrame) -> None:
        """Upsert bronze orders as originally exported, without overwriting existing corrections."""
        self._upsert(
            orders.withColumn("change_id", F.lit(None).cast("bigint")),
            was_exported=True,
        )

    def correct(self, changes: DataFrame) -> None:
        """Merge a batch of bronze corrections and quarantine those with a null ``order_id``."""
        latest_values = F.max_by(F.struct(*self._VALUES), "change_id").alias("newest")
        latest_changes = (
            changes.filter(F.isnotnull("order_id"))
            .groupBy("order_id")
            .agg(latest_values)
        )
        quarantine = KeyedTable(self.rejects, ["change_id"])
        run_concurrently(
            self.table.lake.spark,
            [
                partial(
                    self._upsert,
                    latest_changes.select("order_id", "newest.*"),
                    was_exported=False,
                ),
                partial(
                    quarantine.upsert, changes.filter(F.isnull("order_id")).distinct()
                ),
            ],
        )

    def _upsert(self, rows: DataFrame, was_exported: bool) -> None:
        self._target.upsert(
            rows.select(
                "order_id", *self._VALUES, F.lit(was_exported).alias("was_exported")
            )
        )


class DailySales:
    """Order count and net sales per day and store. A refresh recomputes only the days affected by late data.

    The table is partitioned by month to avoid small files, as a day has only one row per store.
    """

    def __init__(self, lake: Lake, products: DataFrame):
        self.table = lake.table("gold", "daily_sales")
        self._products = products.select("product_id")

    def build(self, orders: DataFrame, lines: DataFrame) -> None:
        """Overwrite the table with sales aggregated from the given bronze orders and lines."""
        self.table.publish(self._stage(self._sales(orders, lines)))

    def refresh(
        self, orders: DataFrame, lines: DataFrame, loaded_from: date
    ) -> list[date]:
        """Recompute the days affected by rows loaded on or after ``loaded_from``, and return those days."""
        is_late = F.col("load_date") >= loaded_from
        late_line_orders = orders.join(
            lines.filter(is_late).select("order_id").distinct(), "order_id", "left_semi"
        )
        days = collect_distinct_periods(
            union_by_name([orders.filter(is_late), late_line_orders]),
            truncate_to_day("order_date"),
        )
        months = {month_label(day) for day in days}

        is_affected = is_in_dates(truncate_to_day("order_date"), days)
        affected_orders = materialize(
            orders.filter(is_affected).select("order_id", "order_date", "store_id")
        )
        # Pre-filter the lines only if the ids can be broadcast; otherwise it is cheaper to shuffle their rollup.
        affected_ids = affected_orders.select("order_id")
        affected_lines = (
            lookup(lines, affected_ids, "order_id", "left_semi")
            if is_broadcastable(affected_ids)
            else lines
        )
        unchanged = self.table.read(months).filter(
            ~is_in_dates(F.col("order_day"), days)
        )
        self.table.publish(
            self._stage(
                unchanged.unionByName(self._sales(affected_orders, affected_lines))
            ),
            replacing=months,
        )
        return days

    def _stage(self, sales: DataFrame) -> TableManifest:
        return self.table.stage(
            sales, partition=truncate_to_month("order_day"), rebalance=True
        )

    def _sales(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        priced = silver.price_order_items(
            silver.validate_order_items(lines, self._products)
        )
        order_days = orders.select(
            "order_id", truncate_to_day("order_date").alias("order_day"), "store_id"
        )
        dated_orders = add_pushdown_barrier(order_days, "order_day").filter(
            F.isnotnull("order_day")
        )
        return (
            gold.add_rollups(dated_orders, gold.roll_up_lines(priced))
            .groupBy("order_day", "store_id")
            .agg(
                F.count("*").alias("order_count"),
                total("order_net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
            )
        )


def fct_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    monthly_from: date = date(2026, 7, 1),
) -> DataFrame:
    """Build the order fact from loads before ``monthly_from``, then upsert later loads one month at a time.

    The result matches a full rebuild of ``fct_orders``, plus each order's last load date. The
    dimensions are assumed to be complete from the start.
    """
    retail = open_retail(spark, data_dir)
    transactions = [retail.bronze(table) for table in TRANSACTIONS]
    is_incremental = F.col("load_date") >= monthly_from
    incremental_loads = union_by_name(
        df.filter(is_incremental).select("load_date") for df in transactions
    )
    customers, products, months = run_concurrently(
        spark,
        [
            lambda: materialize(
                retail.current(CUSTOMERS, "first_name", "last_name", "loyalty_tier")
            ),
            lambda: materialize(retail.keys(PRODUCTS)),
            lambda: collect_distinct_periods(
                incremental_loads, truncate_to_month("load_date")
            ),
        ],
    )
    fact = IncrementalOrderFact(
        Lake(spark, output), customers, products, retail.bronze(STORES)
    )
    fact.apply(
        Increment(
            f"before {monthly_from}",
            *(df.filter(~is_incremental) for df in transactions),
        )
    )
    for month in months:
        in_month = is_incremental & F.col("load_date").between(
            month, F.last_day(F.lit(month))
        )
        fact.apply(
            Increment(f"{month:%Y-%m}", *(df.filter(in_month) for df in transactions))
        )
    return fact.read()


def orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch_from: date = date(2026, 6, 1),
) -> DataFrame:
    """Load the orders, then merge late, duplicate and out-of-order corrections in two batches.

    Each order ends up with the values of its highest ``change_id``, regardless of load order. A correction
    for an order that was never exported inserts that order.
    """
    retail = RetailModel(spark, data_dir)
    orders = CorrectedOrders(Lake(spark, output))
    orders.load(retail.bronze(ORDERS))
    is_first_batch = F.col("load_date") < second_batch_from
    for batch_filter in (is_first_batch, ~is_first_batch):
        orders.correct(retail.bronze(ORDER_CHANGES).filter(batch_filter))
    return orders.read()


def daily_sales_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_from: date = date(2026, 8, 1),
) -> DataFrame:
    """Build daily sales from earlier loads, refresh with late loads, and return net sales before and after.

    Returns one row per day and store, excluding undated orders. A day is refreshed if any of its orders
    or their lines were loaded on or after ``late_from``.
    """
    retail = open_retail(spark, data_dir)
    orders = retail.bronze(ORDERS)
    lines = retail.bronze(ORDER_ITEMS)
    is_early = F.col("load_date") < late_from
    sales = DailySales(Lake(spark, output), retail.keys(PRODUCTS))
    sales.build(orders.filter(is_early), lines.filter(is_early))
    previous_sales = sales.table.read().select(
        "order_day", "store_id", F.col("net_amount").alias("previous_net_amount")
    )
    refreshed_days = sales.refresh(orders, lines, late_from)
    comparison = null_safe_join(
        sales.table.read(), previous_sales, ["order_day", "store_id"], "left"
    )
    return comparison.withColumn(
        "day_refreshed", is_in_dates(F.col("order_day"), refreshed_days)
    )
