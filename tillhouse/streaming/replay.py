"""Backfill the streaming tables from a directory of raw exports or from the bronze tables of a lake.

The exports are written to a job's inbox in arrival order, in two batches. The job processes each
batch and stops, so the second run resumes from its checkpoint like a regular nightly run. Tables
are written under ``output``, by default a new directory in ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_literal, truncate_to_day
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.scd2 import list_snapshot_dates
from tillhouse.plans.bronze import INGESTED_AT
from tillhouse.plans.history_jobs import CUSTOMER_VERSION_COLUMNS
from tillhouse.plans.retail import open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import read_uploads
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    SourceTable,
)
from tillhouse.sources.scratch import materialize, scratch_path
from tillhouse.streaming.ingest import (
    CustomerSnapshots,
    UniquePayments,
    UploadedOrders,
    ValidatedLines,
)
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.matching import OrderPaymentMatch
from tillhouse.streaming.orders import DailyStoreOrders, OrderStatus, OrderTotals


def replay(
    job: StreamJob,
    feeds: Mapping[str, DataFrame],
    arrival: str = "load_date",
    restart_on: date | None = None,
) -> DataFrame:
    """Run a new ``job`` over all rows in ``feeds`` and return its output table.

    Args:
        arrival: The column holding each row's arrival date or timestamp.
        restart_on: The start date of the second batch; defaults to the midpoint of the feeds' date range.
    """
    if job.has_started():
        raise ValueError(
            f"{job.name} has already run in {job.lake.root}; a replay would count its rows twice"
        )
    arrival_day = truncate_to_day(arrival)
    if restart_on is None:
        min_day, max_day = (
            union_by_name(df.select(arrival) for df in feeds.values())
            .agg(F.min(arrival_day), F.max(arrival_day))
            .first()
        )
        restart_on = min_day + (max_day - min_day) / 2 if min_day else date.max
    is_before_restart = arrival_day < day_literal(restart_on)
    for batch_filter in (is_before_restart, ~is_before_restart):
        writes = (
            (df.filter(batch_filter).write, f"{job.inbox}/{name}")
            for name, df in feeds.items()
        )
        run_concurrently(
            job.spark,
            (partial(writer.parquet, path, mode="append") for writer, path in writes),
        )
        job.run()
    job.finish()
    return job.result()


def stream_landing_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each uploaded order file into bronze exactly once, as it lands.

    Columns are resolved by header name. Rejected files and malformed lines are quarantined.
    """
    job = UploadedOrders(*_create_lake_and_inbox(spark, output))
    return replay(
        job, {"uploads": read_uploads(spark, data_dir)}, arrival="landed_at"
    ).drop(INGESTED_AT)


def stream_scd2_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 customer history as snapshots arrive, restarting before the last snapshot.

    The history matches that of ``scd2_customers``, regardless of how the snapshots are batched.
    """
    job = CustomerSnapshots(*_create_lake_and_inbox(spark, output))
    feeds = _load_feeds(spark, data_dir, CUSTOMERS)
    latest_snapshot_date = max(list_snapshot_dates(feeds[CUSTOMERS.name]), default=None)
    return replay(
        job, feeds, arrival="snapshot_date", restart_on=latest_snapshot_date
    ).select(*CUSTOMER_VERSION_COLUMNS)


def stream_items_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and price order lines as they arrive, with running totals per load.

    Lines are written to silver with their validation flags, and valid lines to a line-level fact table.
    The result has one row per load.
    """
    job = ValidatedLines(
        *_create_lake_and_inbox(spark, output), _load_product_keys(spark, data_dir)
    )
    return replay(job, _load_feeds(spark, data_dir, ORDER_ITEMS))


def stream_payments_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and deduplicate payments as they arrive, since the source repeats rows.

    Duplicates are detected across batches and restarts, and no payment is dropped for arriving late.
    """
    payments = replay(
        UniquePayments(*_create_lake_and_inbox(spark, output)),
        _load_feeds(spark, data_dir, PAYMENTS),
    )
    return payments.select(
        *payments.drop("payment_date_raw", "settle_date_raw", "load_date").columns,
        "load_date",
    )


def stream_daily_store_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count orders per store and day as they arrive, finalizing each day's counts after a week.

    Undated orders, orders dated after their load date and orders that arrive too late are written to a side
    table with a rejection reason.
    """
    return replay(
        DailyStoreOrders(*_create_lake_and_inbox(spark, output)),
        _load_feeds(spark, data_dir, ORDERS),
    )


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the order and payment streams, and identify orders still unpaid after three days.

    Returns one row per order and payment made within that window, provided the two were loaded at most two
    weeks apart. An unmatched order has one row with null payment columns.
    """
    return replay(
        OrderPaymentMatch(*_create_lake_and_inbox(spark, output)),
        _load_feeds(spark, data_dir, ORDERS, PAYMENTS),
    )


def stream_order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each order's line and refund totals from the order line and return streams.

    The totals match the order fact table, but also cover unknown order IDs, since the order may arrive later.
    """
    job = OrderTotals(
        *_create_lake_and_inbox(spark, output), _load_product_keys(spark, data_dir)
    )
    return replay(job, _load_feeds(spark, data_dir, ORDER_ITEMS, RETURNS))


def stream_order_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each order's latest status and status transitions from the order change feed.

    Changes are applied in ``change_id`` order, regardless of arrival order. ``was_reopened`` flags orders
    that moved from cancelled to another status.
    """
    return replay(
        OrderStatus(*_create_lake_and_inbox(spark, output)),
        _load_feeds(spark, data_dir, ORDER_CHANGES),
    )


def _create_lake_and_inbox(spark: SparkSession, output: str | None) -> tuple[Lake, str]:
    return Lake(spark, output), scratch_path(spark, "inbox")


def _load_feeds(
    spark: SparkSession, data_dir: str, *tables: SourceTable
) -> dict[str, DataFrame]:
    retail = open_retail(spark, data_dir)
    return {table.name: retail.raw(table) for table in tables}


def _load_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(open_retail(spark, data_dir).keys(PRODUCTS))
