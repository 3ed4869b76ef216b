"""Streaming job that matches payments to orders."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    day_literal,
    month_label,
    truncate_to_month,
    parse_datetime,
)
from tillhouse.operators.frames import collect_distinct_periods, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.sources.lake import Table
from tillhouse.sources.schemas import ORDERS, PAYMENTS, SourceTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.job import (
    MicroBatchWriter,
    StreamJob,
    deduplicate_against_table,
)


class OrderPaymentMatch(StreamJob):
    """Joins orders to payments made within the payment window, and appends both matches and unpaid orders.

    A match is written as soon as both sides have arrived. An order is written as unpaid once the
    payment feed has advanced past the last load that could contain its payment, or on ``finish``.
    If the payment then arrives in a late load, the match atomically replaces the unpaid row.

    Both feeds are stored in an events table, from which each batch reads only nearby load dates. Spark's
    stream-stream join would skew all payments with a placeholder order id into one state partition,
    and could not be flushed when the feeds end.
    """

    name = "order_payment_match"
    feeds = {ORDERS.name: ORDERS.schema, PAYMENTS.name: PAYMENTS.schema}
    DAYS_TO_PAY = 3
    MAX_LOAD_GAP = timedelta(days=14)

    def rows(self) -> DataFrame:
        def read_events(
            table: SourceTable, date_col: str, *extra_cols: str
        ) -> DataFrame:
            key_cols = (
                F.lit(table is PAYMENTS).alias("is_payment"),
                F.col(table.key).alias("record_id"),
            )
            feed_df = self.feed(table.name).withColumnRenamed(date_col, "date_text")
            return feed_df.select(
                *key_cols, "order_id", "date_text", "load_date", *extra_cols
            )

        events_df = union_by_name(
            [
                read_events(ORDERS, "order_date"),
                read_events(PAYMENTS, "payment_date", "amount"),
            ]
        )
        return events_df.filter(F.isnotnull("order_id"))

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        events_table = self._events()
        target = self._matches()
        if writer.is_in(target):
            return
        new_df = deduplicate_against_table(
            batch_df, events_table, ["is_payment", "record_id"]
        ).withColumn("batch", F.lit(writer.number))
        parsed_df = new_df.withColumn(
            "day", parse_datetime("date_text").cast("date")
        ).drop("date_text")
        writer.append(events_table, parsed_df, partition=truncate_to_month("load_date"))

        min_load_date, max_payment_load_date = batch_df.agg(
            F.min("load_date"), F.max(F.when(F.col("is_payment"), F.col("load_date")))
        ).first()
        watermark = self._open_from(target)
        new_watermark = max(
            watermark,
            _subtract_days_clamped(
                max_payment_load_date or date.min, self.MAX_LOAD_GAP
            ),
        )
        recent_df = self._events_near(
            min(min_load_date or date.max, watermark),
            is_new=F.col("batch") == writer.number,
        )
        is_closed = F.col("load_date") < day_literal(new_watermark)
        self._settle(
            target,
            recent_df,
            is_closed,
            {**writer.notes, "open_from": new_watermark.isoformat()},
        )

    def finish(self) -> None:
        """Mark both feeds as ended and write all remaining unmatched orders as unpaid."""
        target = self._matches()
        pending_df = self._events_near(self._open_from(target), is_new=F.lit(False))
        self._settle(
            target,
            pending_df,
            is_closed=F.lit(True),
            notes={"open_from": date.max.isoformat()},
        )

    def result(self) -> DataFrame:
        return self._matches().read().drop("order_loaded")

    def _events_near(self, min_load_date: date, is_new: Column) -> DataFrame:
        """Read the orders and payments that could match an event loaded on or after ``min_load_date``."""
        events_table = self._events()
        lookback_start = _subtract_days_clamped(min_load_date, self.MAX_LOAD_GAP)
        events_df = events_table.read(
            month
            for month in events_table.partitions
            if month >= month_label(lookback_start)
        )
        return events_df.filter(
            F.col("load_date") >= day_literal(lookback_start)
        ).withColumn("is_new", is_new)

    def _settle(
        self,
        target: Table,
        events_df: DataFrame,
        is_closed: Column,
        notes: Mapping[str, Any],
    ) -> None:
        """Write new matches and newly closed unpaid orders, and retract unpaid rows that now have a match."""
        was_open = F.col("is_new") | (
            F.col("load_date") >= day_literal(self._open_from(target))
        )
        orders_df = events_df.filter(~F.col("is_payment")).select(
            "order_id",
            F.col("day").alias("order_day"),
            F.col("load_date").alias("order_loaded"),
            F.col("is_new").alias("order_is_new"),
            (was_open & is_closed).alias("closes_now"),
        )
        days_to_pay = F.datediff("day", "order_day")
        is_within_load_gap = (
            F.abs(F.datediff("load_date", "order_loaded")) <= self.MAX_LOAD_GAP.days
        )
        join_condition = days_to_pay.between(0, self.DAYS_TO_PAY) & is_within_load_gap
        matched_df = lookup(
            events_df.filter("is_payment"),
            orders_df,
            "order_id",
            "inner",
            condition=join_condition,
        )

        output_cols = (
            F.col("record_id").alias("payment_id"),
            "order_day",
            "amount",
            days_to_pay.alias("days_to_pay"),
        )
        new_matches_df = matched_df.filter(
            F.col("is_new") | F.col("order_is_new")
        ).select("order_id", *output_cols, "order_loaded")
        new_matches_df = materialize(new_matches_df)
        unpaid_df = orders_df.filter("closes_now").join(
            matched_df.select("order_id").distinct(), "order_id", "left_anti"
        )
        output_dfs = [
            new_matches_df,
            unpaid_df.select("order_id", "order_day", "order_loaded"),
        ]

        # Unpaid orders are partitioned separately, by load month, so that a retraction rewrites few rows.
        late_matches_df = new_matches_df.filter(
            F.col("order_loaded") < day_literal(self._open_from(target))
        )
        months = [
            month_label(month)
            for month in collect_distinct_periods(
                late_matches_df, truncate_to_month("order_loaded")
            )
        ]
        if months:
            output_dfs.append(
                target.read(months).join(
                    late_matches_df.select("order_id").distinct(),
                    "order_id",
                    "left_anti",
                )
            )
        partition_col = F.when(
            F.isnull("payment_id"), truncate_to_month("order_loaded").cast("string")
        ).otherwise("paid")
        target.publish(
            target.stage(union_by_name(output_dfs), partition=partition_col),
            replacing=months,
            notes=notes,
        )

    def _events(self) -> Table:
        return self.lake.table("silver", "order_payment_events")

    def _matches(self) -> Table:
        return self.lake.table("gold", "order_payment_matches")

    @staticmethod
    def _open_from(matches_table: Table) -> date:
        """Return the watermark: the earliest load date whose orders are still open for payment."""
        return date.fromisoformat(
            matches_table.notes.get("open_from", date.min.isoformat())
        )


def _subtract_days_clamped(day: date, delta: timedelta) -> date:
    return day - min(delta, day - date.min)
