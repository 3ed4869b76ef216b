"""Test that incremental loads with late-arriving rows match a full rebuild, regardless of batching."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_row_counts, write_tables
from tillhouse.definitions import build_definition_sql
from tillhouse.plans.incremental import (
    CorrectedOrders,
    DailySales,
    Increment,
    IncrementalOrderFact,
)
from tillhouse.plans.retail import RetailModel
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


def test_increments_are_idempotent_and_order_independent(spark, lake, awkward_dir):
    retail = RetailModel(spark, awkward_dir)
    customers = materialize(
        retail.current(CUSTOMERS, "first_name", "last_name", "loyalty_tier")
    )
    for batch_id in (2, 0, 2, 1):
        batch_dfs = (
            retail.bronze(table).filter(F.pmod(table.key, F.lit(3)) == batch_id)
            for table in TRANSACTIONS
        )
        fact = IncrementalOrderFact(
            lake, customers, retail.keys(PRODUCTS), retail.bronze(STORES)
        )
        fact.apply(Increment(f"part {batch_id}", *batch_dfs))
    assert fact.table.version == 3
    assert_matches_sql(
        fact.read(), build_definition_sql("fct_orders_incremental"), awkward_dir
    )


def test_corrections_are_idempotent_and_can_arrive_before_orders(
    spark, lake, awkward_dir
):
    retail = RetailModel(spark, awkward_dir)
    orders = CorrectedOrders(lake)
    changes = retail.bronze(ORDER_CHANGES)
    is_even = F.col("change_id") % 2 == 0
    orders.correct(changes.filter(is_even))
    orders.load(retail.bronze(ORDERS))
    orders.correct(changes.filter(~is_even))
    orders.correct(changes.filter(is_even))
    assert_matches_sql(
        orders.read(), build_definition_sql("orders_upsert"), awkward_dir
    )
    null_key_changes = changes.filter("order_id IS NULL").distinct()
    assert collect_row_counts(orders.rejects.read(), "change_id") == collect_row_counts(
        null_key_changes, "change_id"
    )


def test_late_order_item_refreshes_only_its_order_date(spark, lake, tmp_path):
    initial_load_date = date(2026, 3, 1)
    late_load_date = date(2026, 4, 1)
    price = Decimal("2.00")
    order_dates = ("2026-01-10", "2026-02-10", "2026-02-11")
    data_dir = write_tables(
        tmp_path,
        products=[
            {
                "row_id": 1,
                "product_id": 1,
                "updated_at": "2026-01-01",
                "snapshot_date": initial_load_date,
            }
        ],
        orders=[
            (order_id, 1, 1, order_date, None, None, initial_load_date)
            for order_id, order_date in enumerate(order_dates)
        ],
        order_items=[
            (1, 1, 1, 1, price, Decimal(0), initial_load_date),
            (2, 1, 1, 3, price, Decimal(0), late_load_date),
        ],
    )
    retail = RetailModel(spark, data_dir)
    orders = retail.bronze(ORDERS)
    order_items = retail.bronze(ORDER_ITEMS)
    sales = DailySales(lake, retail.keys(PRODUCTS))
    sales.build(orders, order_items.filter(F.col("load_date") < late_load_date))
    january_files = sales.table.read(["2026-01-01"]).inputFiles()

    assert sales.refresh(orders, order_items, late_load_date) == [date(2026, 2, 10)]
    assert {
        str(row.order_day): row.net_amount for row in sales.table.read().collect()
    } == dict(zip(order_dates, (0, 8, 0)))
    assert sales.table.read(["2026-01-01"]).inputFiles() == january_files


def test_single_order_correction_reads_and_rewrites_only_its_partition(spark, lake):
    def build_orders(ids_df, status: str):
        return ids_df.selectExpr(
            "id AS order_id",
            "id AS change_id",
            "1L AS customer_id",
            "1L AS store_id",
            "localtimestamp() AS order_date",
        ).withColumns({"status": F.lit(status), "channel": F.lit("online")})

    orders = CorrectedOrders(lake)
    orders.load(build_orders(spark.range(20_000), "pending"))
    target_partition = max(
        (
            partition
            for partition in orders.table.partitions
            if int(partition) <= 12_345
        ),
        key=int,
    )
    other_files = [
        Path(urlparse(file).path)
        for file in orders.table.read(
            set(orders.table.partitions) - {target_partition}
        ).inputFiles()
    ]
    original_contents = {file: file.read_bytes() for file in other_files}
    # Temporarily corrupt the other partitions' files so that any attempt to read them fails.
    for file in other_files:
        file.write_bytes(b"unreadable")
    orders.correct(build_orders(spark.range(12_345, 12_346), "cancelled"))
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert orders.table.contents.counts["row_count"] < 2000
    assert collect_row_counts(orders.read(), "status") == {
        ("pending",): 19_999,
        ("cancelled",): 1,
    }
