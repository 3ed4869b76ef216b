"""Tests for upload ingestion using synthetic files, some of which are deliberately malformed."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    copy_with_overrides,
    assert_same_table,
    collect_row_counts,
    run_sql,
    write_tables,
)
from tillhouse.definitions import build_definition_sql
from tillhouse.plans.uploads import landing_customers_ingest
from tillhouse.plans.uploads_to_gold import landing_to_gold_run
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    SOURCE_TABLES,
    STORES,
    SourceTable,
)
from tillhouse.streaming.replay import stream_landing_orders


def write_uploads(tmp_path, files: list[tuple[int, str, str | None]]) -> str:
    """Write the uploads table from (drop ID, file name, content) tuples given in arrival order."""
    rows = [
        (file_id, drop_id, file_name, datetime(2026, 1, 1 + file_id % 28), content)
        for file_id, (drop_id, file_name, content) in enumerate(files)
    ]
    return write_tables(tmp_path / "exports", uploads=rows)


def make_upload_files(drop_id: int, **csv_by_table: str) -> list[tuple[int, str, str]]:
    return [
        (
            drop_id,
            table.file_name,
            f"{','.join(table.columns)}\n{csv_by_table.get(table.name, '')}",
        )
        for table in SOURCE_TABLES
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(landing_customers_ingest, CUSTOMERS), (stream_landing_orders, ORDERS)],
)
def test_rejected_files_and_malformed_lines_are_quarantined(
    spark, lake, tmp_path, job, table
):
    header = ",".join(table.columns)
    empty_fields = "," * (len(table.columns) - 1)
    contents = [
        f'{header}\n1{empty_fields}\n2,"open{empty_fields}\n3\nx{empty_fields}\n',
        f"{table.key}\n4\n",
        None,
        f"{header},{table.key}\n",
    ]
    loaded = job(
        spark,
        write_uploads(
            tmp_path,
            [
                (drop_id, table.file_name, content)
                for drop_id, content in enumerate(contents)
            ],
        ),
        lake.root,
    )
    rejected_lines, rejected_files = (
        lake.table("quarantine", f"uploaded_{table.name}_{suffix}").read()
        for suffix in ("lines", "files")
    )
    assert collect_row_counts(loaded, table.key) == {(1,): 1}
    assert sorted(
        collect_row_counts(
            rejected_lines, "file_id", "line_no", "line", "reason"
        ).elements()
    ) == [
        (0, 3, f'2,"open{empty_fields}', "bad_quoting"),
        (0, 4, "3", "field_count"),
        (0, 5, f"x{empty_fields}", "bad_number"),
    ]
    assert collect_row_counts(rejected_files, "file_id") == {(1,): 1, (2,): 1, (3,): 1}


def test_later_folders_take_precedence_and_rejected_folders_are_skipped(
    spark, lake, tmp_path
):
    first_upload = make_upload_files(
        1,
        customers="1,Ada,Berg,,,silver,2026-01-01",
        products="1,Kettle,,9.00,2026-01-01",
        orders="1,1,,,pending,\n,1,,,,",
        order_items="1,1,1,2,5.00,0.10\n1,1,1,2,5.00,0.10",
    )
    second_upload = make_upload_files(
        2, customers="1,Ada,Berg,,,gold,2026-01-02", orders="1,1,,,completed,"
    )
    rejected_upload = [
        *make_upload_files(3, orders="1,1,,,cancelled,")[1:],
        (3, "stores.csv", "store_id"),
    ]
    folder = write_uploads(tmp_path, [*second_upload, *first_upload, *rejected_upload])
    for _ in range(2):
        fact = landing_to_gold_run(spark, folder, lake.root)
        assert collect_row_counts(
            fact, "status", "current_loyalty_tier", "order_net_amount", "drop_id"
        ) == {("completed", "gold", Decimal(18), 2): 1}
    reasons = collect_row_counts(
        lake.table("quarantine", "refused_folders").read(),
        "drop_id",
        "file_name",
        "reason",
    )
    assert reasons == {
        (3, "customers.csv", "missing"): 1,
        (3, "stores.csv", "bad_header"): 1,
    }
    assert collect_row_counts(
        lake.table("quarantine", "uploaded_orders_rows").read(), "reason"
    ) == {("null_key",): 1, ("superseded",): 1}


def accepted_rows_sql(table: SourceTable) -> str:
    """Return SQL that selects a table's rows from accepted folders in export format, one snapshot day per folder."""
    select_exprs = [
        f"try_cast(fields[list_position(names, '{name}')] AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    ]
    rows_sql = f"""
        SELECT {", ".join(select_exprs)}, drop_id, row_number() OVER (ORDER BY drop_id, line_no) AS row_id,
               DATE '2000-01-01' + (dense_rank() OVER (ORDER BY drop_id))::INT AS snapshot_date,
               DATE '2000-01-01' AS load_date
        FROM (SELECT file_id, line_no, names, fields, reason FROM ({build_definition_sql("uploaded_lines")}))
        JOIN (
            SELECT drop_id, file_name, max(file_id) AS file_id FROM ({build_definition_sql("expected_uploads")})
            GROUP BY drop_id, file_name
            QUALIFY count_if(arg_max_null(is_accepted, file_id)) OVER (PARTITION BY drop_id) = 7
        ) USING (file_id)
        WHERE reason IS NULL AND file_name = '{table.file_name}'
    """
    latest_rows_sql = f"SELECT DISTINCT ON ({table.key}) * FROM ({rows_sql}) WHERE {table.key} IS NOT NULL ORDER BY row_id DESC"
    return latest_rows_sql if table in (STORES, ORDERS, PAYMENTS) else rows_sql


@pytest.mark.parametrize("exports", ["sf0.01", "empty"])
def test_order_fact_from_uploads_matches_reference_on_accepted_rows(
    shuffling_spark, sample_root, empty_dir, tmp_path, exports
):
    folder = empty_dir if exports == "empty" else str(sample_root / exports)
    accepted_exports_dir = copy_with_overrides(
        folder,
        tmp_path,
        **{f"raw_{table.name}": accepted_rows_sql(table) for table in SOURCE_TABLES},
    )
    expected = run_sql(
        f"SELECT f.*, drop_id FROM ({build_definition_sql('fct_orders')}) f JOIN raw_orders USING (order_id)",
        accepted_exports_dir,
    )
    assert_same_table(landing_to_gold_run(shuffling_spark, folder).toArrow(), expected)
    assert len(expected) > 0 or exports == "empty"
