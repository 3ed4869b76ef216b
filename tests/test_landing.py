"""Landing zone tests. All CSV records are synthetic, and some are deliberately malformed."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_table, collect_row_counts, create_session
from tillhouse.sources.exports import read_exports
from tillhouse.sources.landing import (
    MALFORMED_RECORD_COLUMN,
    InvalidLandingError,
    LandedTable,
    landing_status,
    write_landing,
)
from tillhouse.sources.schemas import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RETURNS,
    SOURCE_TABLES,
    STORES,
)

TODAY = date(2026, 9, 1)
LINES_HEADER = "order_item_id,order_id,product_id,quantity,unit_price,discount\n"


@pytest.mark.parametrize("exports", ["awkward_dir", "empty_dir"])
def test_landing_round_trip_preserves_all_values(request, spark, tmp_path, exports):
    tables = read_exports(spark, request.getfixturevalue(exports))
    landing_dir = write_landing(spark, tables, str(tmp_path))
    for table in SOURCE_TABLES:
        landed = LandedTable(spark, landing_dir, table).read(TODAY).toArrow()
        assert landed[MALFORMED_RECORD_COLUMN].null_count == len(landed)
        assert_same_table(
            landed.drop_columns(MALFORMED_RECORD_COLUMN), tables[table.name].toArrow()
        )


@pytest.mark.parametrize(
    ("table", "values"),
    [
        (ORDER_ITEMS, "2,3,4,5.50,0.00"),
        (ORDERS, "2,3,01/09/2026,pending,online"),
        (PAYMENTS, '2,,,5.50,"a,b"'),
    ],
)
def test_large_file_is_split_across_tasks(spark, tmp_path, table, values):
    (tmp_path / table.name).mkdir()
    records = "".join(f"{record_id},{values},2026-09-01\n" for record_id in range(1000))
    (tmp_path / table.name / "all.csv").write_text(
        ",".join(table.stamped_columns) + "\n" + records
    )
    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "10k"})
    landed = LandedTable(session, str(tmp_path), table).read(TODAY)
    rows_per_task = collect_row_counts(landed.selectExpr("spark_partition_id()"))
    assert len(rows_per_task) > 1 and rows_per_task.total() == 1000


def test_quoted_newline_is_preserved_when_table_or_marker_file_enables_multiline(
    spark, tmp_path
):
    (tmp_path / "returns.csv").write_text(
        ",".join(RETURNS.columns) + '\n1,2,,5.00,"too small\nand torn"\n'
    )
    (tmp_path / "orders.csv").write_text(
        ",".join(ORDERS.columns) + '\n1,2,3,,"on\nhold",online\n'
    )
    (tmp_path / "orders.multi_line").touch()
    returns, orders = (
        LandedTable(spark, str(tmp_path), table).read(TODAY)
        for table in (RETURNS, ORDERS)
    )
    assert collect_row_counts(returns, "reason", MALFORMED_RECORD_COLUMN) == {
        ("too small\nand torn", None): 1
    }
    assert collect_row_counts(orders, "status", MALFORMED_RECORD_COLUMN) == {
        ("on\nhold", None): 1
    }


def test_plain_export_gets_load_date_and_keeps_malformed_records(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text(
        LINES_HEADER + "1,2,3,-4,5.5,0.0\n2,2,3,many,5.5,\n"
    )
    assert collect_row_counts(
        LandedTable(spark, str(tmp_path), ORDER_ITEMS).read(TODAY)
    ).keys() == {
        (1, 2, 3, -4, Decimal("5.50"), Decimal("0.00"), TODAY, None),
        (2, 2, 3, None, Decimal("5.50"), None, TODAY, "2,2,3,many,5.5,"),
    }


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (table_dir := tmp_path / "stores").mkdir()
    (table_dir / "a.csv").write_text(
        "store_id,region,store_name,channel\n1,north,Harbour,online\n"
    )
    (table_dir / "b.csv.gz").write_bytes(
        gzip.compress(
            b'"floor area",channel,region,store_name,store_id\n90,,south,Mill,2\n'
        )
    )
    landed = (
        LandedTable(spark, str(tmp_path), STORES)
        .read(TODAY)
        .drop(MALFORMED_RECORD_COLUMN)
    )
    assert landed.columns == [*STORES.columns, "floor area"]
    assert collect_row_counts(landed).keys() == {
        (1, "Harbour", "north", "online", None),
        (2, "Mill", "south", None, "90"),
    }


@pytest.mark.parametrize(
    "header",
    [
        "store_id,store_name,region",
        "store_id,store_name,region,channel,Region",
        "1,a,b,c",
    ],
)
def test_invalid_header_in_one_file_fails_table_read(spark, tmp_path, header):
    (table_dir := tmp_path / "stores").mkdir()
    (table_dir / "a.csv").write_text(",".join(STORES.columns))
    (table_dir / "b.csv").write_text(header)
    with pytest.raises(InvalidLandingError, match="stores: bad_header"):
        LandedTable(spark, str(tmp_path), STORES).read(TODAY)


def test_landing_status_reports_validation_result_per_table(spark, tmp_path):
    files = {
        "products.csv": "",
        "stores.csv": "store_id,store_name,region,channel\r\n\r\n",
        "orders.csv": "order_id;customer_id\n1;2\n",
        "order_items.csv": "\ufeff" + LINES_HEADER + "1,2,3,4,5.5,0.0",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert landing_status(spark, str(tmp_path)) == {
        **dict.fromkeys(("customers", "payments", "returns"), "missing"),
        **{
            "products": "empty",
            "stores": "no_rows",
            "orders": "bad_header",
            "order_items": "ok",
        },
    }
