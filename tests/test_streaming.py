"""Tests that streaming jobs produce the same output regardless of batch boundaries or crashes."""

from contextlib import suppress
from datetime import date
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_same_table,
    create_df,
    collect_row_counts,
    prefetch_fixture_results,
    run_sql,
    create_session_with_checkpoint_dir,
)
from tillhouse.definitions import build_definition_sql
from tillhouse.plans.bronze import to_bronze
from tillhouse.plans.history import PRODUCT_HISTORY, StoredHistory
from tillhouse.plans.retail import RetailModel
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.streaming.ingest import (
    CustomerSnapshots,
    UniquePayments,
    UploadedOrders,
    ValidatedLines,
)
from tillhouse.streaming.job import CatalogueJob
from tillhouse.streaming.matching import OrderPaymentMatch
from tillhouse.streaming.orders import DailyStoreOrders, OrderStatus, OrderTotals

STREAMS = {
    "stream_landing_orders": UploadedOrders,
    "stream_scd2_customers": CustomerSnapshots,
    "stream_items_validated": ValidatedLines,
    "stream_payments_dedup": UniquePayments,
    "stream_daily_store_orders": DailyStoreOrders,
    "stream_order_payment_match": OrderPaymentMatch,
    "stream_order_totals": OrderTotals,
    "stream_order_status": OrderStatus,
}
# Secondary output tables for each stream, mapped to queries whose row counts they must match.
SIDE_TABLES = {
    "stream_scd2_customers": {
        "quarantine.customers_scd2": f"FROM ({build_definition_sql('scd2_rejected_rows')}) WHERE dimension = 'customers'"
    },
    "stream_items_validated": {
        "silver.streamed_order_items": "FROM raw_order_items",
        "gold.streamed_fct_order_items": build_definition_sql("fct_order_items"),
    },
    "stream_daily_store_orders": {"quarantine.diverted_orders": f"""
            FROM raw_orders JOIN ({build_definition_sql("bronze_orders")}) b USING (order_id)
            WHERE (load_date - b.order_date::DATE BETWEEN 0 AND 7) IS NOT TRUE
        """},
    "stream_order_status": {
        "quarantine.streamed_order_changes": "FROM raw_order_changes WHERE order_id IS NULL"
    },
}
NUM_PARTS = 4
ARRIVAL_ORDERS = {"in_order": (0, 1, 2, 3), "one_delayed": (0, 2, 3, 1)}
ORDER_SENSITIVE = (
    "stream_scd2_customers",
    "stream_daily_store_orders",
    "stream_order_payment_match",
)


def write_feed_file(input_dir: Path, feed: str, table: pa.Table) -> None:
    """Add a file to a feed atomically, via a hidden temporary file, so a running job never reads a partial file."""
    folder = input_dir / feed
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def read_feed_part(folder: str, feed: str, part: int) -> pa.Table:
    """Return one slice of a feed in arrival order. Slices may separate duplicate rows or split a snapshot."""
    table = pq.read_table(
        Path(
            folder,
            "landing_files.parquet" if feed == "uploads" else f"raw_{feed}.parquet",
        )
    )
    (arrival_col,) = {"landed_at", "snapshot_date", "load_date"}.intersection(
        table.column_names
    )
    return table.sort_by(arrival_col)[
        len(table) * part // NUM_PARTS : len(table) * (part + 1) // NUM_PARTS
    ]


def crash_at_second_change():
    change_counter = count(1)

    def inject_failure(table: str) -> None:
        if next(change_counter) == 2:
            raise OSError(f"crashed while publishing {table}")

    return inject_failure


def remove_last_commits(lake: Lake) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after the last batch's writes."""
    for commits_dir in Path(lake.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def battered_job(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_failures(name: str, order: str):
        job_class = STREAMS[name]
        session = spark.newSession()
        input_dir = root / name / order / "inbox"
        catalogue_args = (
            [RetailModel(session, awkward_dir).keys(PRODUCTS)]
            if issubclass(job_class, CatalogueJob)
            else []
        )

        def create_job(commit_hook=None):
            return job_class(
                Lake(session, str(root / name / order / "lake"), commit_hook),
                str(input_dir),
                *catalogue_args,
            )

        for part in range(NUM_PARTS):
            for feed in job_class.feeds:
                write_feed_file(
                    input_dir,
                    feed,
                    read_feed_part(awkward_dir, feed, ARRIVAL_ORDERS[order][part]),
                )
            if part == 1:
                with suppress(StreamingQueryException):
                    create_job(crash_at_second_change()).run()
            create_job().run()
            if part == 2:
                remove_last_commits(create_job().lake)
                create_job().run()
        create_job().finish()
        return create_job()

    yield from prefetch_fixture_results(request, run_with_failures)


@pytest.mark.parametrize(
    ("name", "order"),
    [*product(STREAMS, ["in_order"]), *product(ORDER_SENSITIVE, ["one_delayed"])],
)
def test_output_is_exactly_once_despite_crashes_late_data_and_replays(
    battered_job, awkward_dir, name, order
):
    job = battered_job(name=name, order=order)
    expected = run_sql(build_definition_sql(name), awkward_dir)
    assert_same_table(job.result().select(*expected.column_names).toArrow(), expected)
    for table, expected_sql in SIDE_TABLES.get(name, {}).items():
        assert (
            job.lake.table(*table.split(".")).read().count()
            == len(run_sql(expected_sql, awkward_dir))
            > 0
        )


def make_order(order_id: int, day: date) -> dict:
    return {"order_id": order_id, "order_date": str(day), "load_date": day}


def test_order_is_unpaid_after_payment_window_until_late_payment_arrives(
    lake, tmp_path
):
    day = date(2026, 1, 1)
    orders = [make_order(1, day), make_order(2, date(2026, 1, 2)), make_order(3, day)]
    payments = [{"payment_id": 1, "order_id": 9, "load_date": date(2026, 1, 16)}]
    write_feed_file(tmp_path, ORDERS.name, create_arrow_table(ORDERS.schema, orders))
    write_feed_file(
        tmp_path, PAYMENTS.name, create_arrow_table(PAYMENTS.schema, payments)
    )
    job = OrderPaymentMatch(lake, str(tmp_path))
    job.run()
    assert collect_row_counts(job.result(), "order_id", "payment_id") == {
        (1, None): 1,
        (3, None): 1,
    }

    late_payment = {
        "payment_id": 2,
        "order_id": 1,
        "payment_date": str(day),
        "load_date": day,
    }
    write_feed_file(
        tmp_path, PAYMENTS.name, create_arrow_table(PAYMENTS.schema, [late_payment])
    )
    job.run()
    assert collect_row_counts(job.result(), "order_id", "payment_id") == {
        (1, 2): 1,
        (3, None): 1,
    }


def test_load_arriving_months_late_is_counted(lake, tmp_path):
    job = DailyStoreOrders(lake, str(tmp_path))
    for order_id, day in enumerate(
        [date(2026, 3, 1), date(2026, 3, 1), date(2026, 1, 1)]
    ):
        write_feed_file(
            tmp_path,
            ORDERS.name,
            create_arrow_table(ORDERS.schema, [make_order(order_id, day)]),
        )
        job.run()
    assert collect_row_counts(job.result(), "order_day", "order_count") == {
        (date(2026, 3, 1), 2): 1,
        (date(2026, 1, 1), 1): 1,
    }


def test_batches_clean_up_intermediate_results(spark, tmp_path):
    scratch_dir = tmp_path / "scratch"
    job = DailyStoreOrders(
        Lake(
            create_session_with_checkpoint_dir(spark, scratch_dir),
            str(tmp_path / "lake"),
        ),
        str(tmp_path),
        1,
    )
    for order_id in range(2):
        write_feed_file(
            tmp_path,
            ORDERS.name,
            create_arrow_table(ORDERS.schema, [make_order(order_id, date(2026, 3, 1))]),
        )
    job.run()
    assert collect_row_counts(job.result(), "order_count") == {(2,): 1}
    assert not list(scratch_dir.iterdir())


def test_running_job_picks_up_product_added_after_start(spark, lake, tmp_path):
    def add_product(product_id: int) -> None:
        row = {
            "product_id": product_id,
            "row_id": product_id,
            "updated_at": "2026-01-01",
            "snapshot_date": date(2026, 1, product_id),
        }
        StoredHistory(lake, PRODUCT_HISTORY).merge(
            to_bronze(create_df(spark, PRODUCTS.schema, [row]), PRODUCTS)
        )

    def write_order_item(product_id: int) -> None:
        line = {
            "order_item_id": product_id,
            "product_id": product_id,
            "load_date": date(2026, 1, 5),
        }
        write_feed_file(
            tmp_path, ORDER_ITEMS.name, create_arrow_table(ORDER_ITEMS.schema, [line])
        )

    add_product(1)
    write_order_item(1)
    job = ValidatedLines(lake, str(tmp_path))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_product(2)
        write_order_item(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(job.result(), "line_count", "orphaned_lines") == {
        (2, 0): 1
    }


@pytest.mark.parametrize("kind", [DailyStoreOrders, OrderPaymentMatch])
def test_loads_with_min_and_max_dates_are_not_dropped(lake, tmp_path, kind):
    write_feed_file(
        tmp_path,
        ORDERS.name,
        create_arrow_table(
            ORDERS.schema, [make_order(1, date.min), make_order(2, date.max)]
        ),
    )
    write_feed_file(tmp_path, PAYMENTS.name, create_arrow_table(PAYMENTS.schema, []))
    job = kind(lake, str(tmp_path))
    job.run()
    job.finish()
    assert collect_row_counts(job.result(), "order_day") == {
        (date.min,): 1,
        (date.max,): 1,
    }


def test_running_job_processes_new_files_one_per_batch(lake, tmp_path):
    def write_payments(*payment_ids: int) -> None:
        rows = [
            {"payment_id": payment_id, "load_date": date(2026, 1, 1)}
            for payment_id in payment_ids
        ]
        write_feed_file(
            tmp_path, PAYMENTS.name, create_arrow_table(PAYMENTS.schema, rows)
        )

    write_payments(1, 2)
    write_payments(2, 3)
    job = UniquePayments(lake, str(tmp_path), max_files_per_batch=1)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_payments(1, 4)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_row_counts(job.result(), "payment_id") == {
        (payment_id,): 1 for payment_id in (1, 2, 3, 4)
    }
    assert lake.table("silver", "unique_payments").version == 3
