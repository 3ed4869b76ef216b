"""Streaming ingestion into bronze and silver: uploaded orders, customer snapshots, order lines and payments."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import MONEY_TYPE, NET_AMOUNT_TYPE, total
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.scd2 import list_snapshot_dates
from tillhouse.operators.upsert import KeyedTable, sum_merge_rules
from tillhouse.plans import silver
from tillhouse.plans.bronze import to_bronze
from tillhouse.plans.history import CUSTOMER_HISTORY, StoredHistory
from tillhouse.plans.run import now
from tillhouse.plans.uploads import load_uploads
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Table
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    UPLOADS_SCHEMA,
)
from tillhouse.streaming.job import (
    MicroBatchWriter,
    CatalogueJob,
    StreamJob,
    deduplicate_against_table,
)


class UploadedOrders(StreamJob):
    """Loads each uploaded order file into bronze exactly once, recording rejected files and bad records separately."""

    name = "uploaded_orders"
    feeds = {"uploads": UPLOADS_SCHEMA}

    def rows(self) -> DataFrame:
        return self.feed("uploads").filter(F.col("file_name") == ORDERS.file_name)

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        outputs = load_uploads(batch_df, ORDERS, now())
        append_tasks = (
            partial(writer.append, self.lake.table(*table_id), df)
            for table_id, df in outputs.items()
        )
        run_concurrently(self.spark, append_tasks)

    def result(self) -> DataFrame:
        return self.lake.table("bronze", "uploaded_orders").read()


class CustomerSnapshots(StreamJob):
    """Merges customer snapshots into the SCD2 history, regardless of how their files are split across batches.

    Incoming rows are stored in bronze, partitioned by snapshot date. If a batch contains more rows for an already
    applied snapshot, or a late-arriving snapshot, the history is rolled back to that date and replayed from there.
    """

    name = "customer_snapshots"
    feeds = {CUSTOMERS.name: CUSTOMERS.schema}

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        history = StoredHistory(self.lake, CUSTOMER_HISTORY)
        bronze = self.lake.table("bronze", "streamed_customers")
        if writer.is_in(history.table):
            return
        incoming_df = writer.append(
            bronze,
            to_bronze(batch_df, CUSTOMERS, now()),
            partition=F.col("snapshot_date"),
        )
        replay_from = min(list_snapshot_dates(incoming_df), default=date.max)
        replay_df = bronze.read(
            day for day in bronze.partitions if day >= str(replay_from)
        )
        history.merge(replay_df, resent=replay_from, notes=writer.notes)

    def result(self) -> DataFrame:
        return StoredHistory(self.lake, CUSTOMER_HISTORY).versions()


class ValidatedLines(CatalogueJob):
    """Validates and prices incoming order lines, and maintains running totals per load date."""

    name = "validated_lines"
    feeds = {ORDER_ITEMS.name: ORDER_ITEMS.schema}

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        lines_table = self.lake.table("silver", "streamed_order_items")
        validated_df = writer.append(
            lines_table, silver.validate_order_items(batch_df, self.catalogue())
        )

        metrics = self._figures()
        load_totals_df = validated_df.groupBy("load_date").agg(*alias_columns(metrics))
        totals_table = KeyedTable(
            self._totals(), ["load_date"], sum_merge_rules(*metrics)
        )
        fact_table = self.lake.table("gold", "streamed_fct_order_items")
        run_concurrently(
            self.spark,
            [
                partial(
                    writer.append, fact_table, silver.price_order_items(validated_df)
                ),
                partial(writer.upsert, totals_table, load_totals_df),
            ],
        )

    def result(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> Table:
        return self.lake.table("gold", "line_totals_by_load")

    @staticmethod
    def _figures() -> dict[str, Column]:
        is_valid = F.col("is_valid")
        amounts = silver.line_amounts()
        return {
            "line_count": F.count("*"),
            "valid_lines": F.count_if(is_valid),
            "invalid_lines": F.count_if(~is_valid),
            "unknown_lines": F.count_if(is_valid.isNull()),
            "orphaned_lines": F.count_if("is_orphaned_product"),
            "gross_amount": total(
                F.when(is_valid, amounts["gross_amount"]), MONEY_TYPE
            ),
            "net_amount": total(
                F.when(is_valid, amounts["net_amount"]), NET_AMOUNT_TYPE
            ),
        }


class UniquePayments(StreamJob):
    """Deduplicates and validates incoming payments, storing each once even if the source resends it."""

    name = "unique_payments"
    feeds = {PAYMENTS.name: PAYMENTS.schema}

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        table = self.lake.table("silver", "unique_payments")
        payments_df = to_bronze(
            deduplicate_against_table(batch_df, table, ["payment_id"]), PAYMENTS
        )
        writer.append(
            table,
            silver.validate_payments(payments_df),
            partition=truncate_to_month("load_date"),
        )

    def result(self) -> DataFrame:
        return self.lake.table("silver", "unique_payments").read()
