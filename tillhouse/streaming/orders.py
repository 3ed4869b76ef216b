"""Streaming jobs that maintain order aggregates: daily counts, per-order totals and order status."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.operators.frames import (
    add_pushdown_barrier,
    alias_columns,
    union_by_name,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.upsert import KeyedTable, sum_merge_rules
from tillhouse.plans import gold, silver
from tillhouse.plans.bronze import to_bronze
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import ORDER_CHANGES, ORDER_ITEMS, ORDERS, RETURNS
from tillhouse.streaming.job import MicroBatchWriter, CatalogueJob, StreamJob

_CHANGE_BLOCK_BITS = 16


class DailyStoreOrders(StreamJob):
    """Counts orders per store and day. Orders loaded more than ``OPEN_DAYS`` after their order date are quarantined.

    Acceptance depends only on an order's own order and load dates, and each batch's counts are added to the stored
    counts. A placeholder date therefore cannot close a daily window, and a late load is counted whenever it arrives.
    """

    name = "daily_store_orders"
    feeds = {ORDERS.name: ORDERS.schema}
    OPEN_DAYS = 7

    def rows(self) -> DataFrame:
        orders_df = to_bronze(self.feed(ORDERS.name), ORDERS).withColumn(
            "order_day", truncate_to_day("order_date")
        )
        delay = F.datediff("load_date", "order_day")
        quarantine_reason = (
            F.when(delay.isNull(), "undated")
            .when(delay < 0, "future_dated")
            .when(delay > self.OPEN_DAYS, "too_late")
        )
        return add_pushdown_barrier(orders_df, "order_day").withColumn(
            "reason", quarantine_reason
        )

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        metrics = {
            "order_count": F.count("*"),
            "cancelled_orders": F.count_if(F.col("status") == "cancelled"),
            "online_orders": F.count_if(F.col("channel") == "online"),
        }
        keys = ["order_day", "store_id"]
        counts_df = (
            batch_df.filter(F.isnull("reason"))
            .groupBy(*keys)
            .agg(*alias_columns(metrics))
        )
        target = KeyedTable(
            self.lake.table("gold", self.name),
            keys,
            sum_merge_rules(*metrics),
            nullable_keys=True,
        )
        quarantine = self.lake.table("quarantine", "diverted_orders")
        run_concurrently(
            self.spark,
            [
                partial(writer.upsert, target, counts_df),
                partial(
                    writer.append, quarantine, batch_df.filter(F.isnotnull("reason"))
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.lake.table("gold", self.name).read()


class OrderTotals(CatalogueJob):
    """Adds incoming order lines and returns to per-order totals, regardless of how late they arrive.

    An order is never final, so the totals are stored in the table rather than in streaming state.
    """

    name = "order_totals"
    feeds = {ORDER_ITEMS.name: ORDER_ITEMS.schema, RETURNS.name: RETURNS.schema}

    def rows(self) -> DataFrame:
        returns_df = self.feed(RETURNS.name).select(
            "return_id", "order_id", "refund_amount"
        )
        return union_by_name(
            [self.feed(ORDER_ITEMS.name).drop("order_item_id"), returns_df]
        ).filter(F.isnotnull("order_id"))

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        # Returns have no quantity or price, so their line amounts are null and do not affect the sums.
        validated_df = silver.validate_order_items(batch_df, self.catalogue())
        amounts_df = validated_df.filter(
            F.col("is_valid") | F.isnotnull("return_id")
        ).withColumns(silver.line_amounts())
        metrics = gold.line_totals() | gold.return_totals(counting="return_id")
        target = KeyedTable(
            self.lake.table("gold", self.name), ["order_id"], sum_merge_rules(*metrics)
        )
        writer.upsert(
            target,
            gold.fill_missing_totals(
                amounts_df.groupBy("order_id").agg(*alias_columns(metrics))
            ),
        )

    def result(self) -> DataFrame:
        return self.lake.table("gold", self.name).read()


class OrderStatus(StreamJob):
    """Tracks each order's status from a CDC feed with duplicate and out-of-order changes.

    A late change may fall between two existing ones, so statuses are stored in a narrow change
    log, and the summary of each order in a batch is recomputed from that log.
    """

    name = "order_status"
    feeds = {ORDER_CHANGES.name: ORDER_CHANGES.schema}

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        status_log = KeyedTable(
            self.lake.table("silver", "order_status_log"), ["order_id", "change_id"]
        )
        changes_df = batch_df.filter(F.isnotnull("order_id")).select(
            "order_id", "change_id", "status"
        )
        quarantine = self.lake.table("quarantine", "streamed_order_changes")
        run_concurrently(
            self.spark,
            [
                partial(writer.upsert, status_log, changes_df.distinct()),
                partial(
                    writer.append, quarantine, batch_df.filter(F.isnull("order_id"))
                ),
            ],
        )
        log_df = lookup(
            status_log.stored_near(changes_df),
            changes_df.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
        writer.upsert(
            KeyedTable(self.lake.table("gold", self.name), ["order_id"]),
            summarise_statuses(log_df),
        )

    def result(self) -> DataFrame:
        return self.lake.table("gold", self.name).read()


def summarise_statuses(changes_df: DataFrame) -> DataFrame:
    """Summarise each order's status history in one row, using its distinct changes in ``change_id`` order.

    Aggregation has two stages: changes are merged into runs within blocks of adjacent ids, then the runs
    are merged per order. This spreads the sort for a heavily skewed order across many tasks.
    """
    initial_runs_df = changes_df.distinct().select(
        "order_id",
        F.shiftright("change_id", _CHANGE_BLOCK_BITS).alias("block"),
        F.lit(1).alias("change_count"),
        F.col("change_id").alias("latest_change_id"),
        F.col("status").alias("first_status"),
        F.col("status").alias("latest_status"),
        F.lit(0).alias("status_switches"),
        F.lit(False).alias("was_reopened"),
    )
    return _merge_status_runs(
        _merge_status_runs(initial_runs_df, "order_id", "block"), "order_id"
    )


def _merge_status_runs(runs_df: DataFrame, *group_cols: str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("latest_change_id")
    prev_status = F.lag("latest_status").over(window)
    is_switch = (F.row_number().over(window) > 1) & ~prev_status.eqNullSafe(
        F.col("first_status")
    )
    flagged_df = runs_df.withColumns(
        {
            "switches": is_switch,
            "reopens": is_switch & prev_status.eqNullSafe("cancelled"),
        }
    )
    return flagged_df.groupBy(*group_cols).agg(
        F.sum("change_count").alias("change_count"),
        F.max("latest_change_id").alias("latest_change_id"),
        F.min_by("first_status", "latest_change_id").alias("first_status"),
        F.max_by("latest_status", "latest_change_id").alias("latest_status"),
        (F.sum("status_switches") + F.count_if("switches")).alias("status_switches"),
        F.bool_or(F.col("was_reopened") | F.col("reopens")).alias("was_reopened"),
    )
