"""Medallion pipeline tests: published tables, failure recovery and downstream jobs reading from the lake."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.support import (
    copy_with_overrides,
    assert_same_table,
    collect_row_counts,
    prefetch_fixture_results,
    run_sql,
)
from tillhouse.definitions import build_definition_sql
from tillhouse.jobs import all_jobs
from tillhouse.plans.bronze import INGESTED_AT
from tillhouse.plans.erasure import (
    IncompleteErasureError,
    erase_customers,
    verify_erasure,
)
from tillhouse.plans.gold import InvariantViolationError
from tillhouse.plans.medallion import run_medallion
from tillhouse.sources.exports import read_exports
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import InvalidLandingError, write_landing
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, SOURCE_TABLES

RUN_TIME = datetime(2026, 9, 1, 3, tzinfo=timezone.utc)

# Together, these jobs read every published table.
READERS = (
    "dq_null_rates",
    "dq_summary",
    "dq_foreign_keys",
    "dq_event_sequence",
    "dq_history_integrity",
    "dq_control_totals",
    "scd2_changed_rows",
    "scd2_rejected_rows",
    "sales_star_schema",
    "report_sales_cube",
    "report_tier_attribution",
    "daily_sales_late_refresh",
    "stream_payments_dedup",
)


@pytest.fixture(scope="module")
def landing(spark, awkward_dir, tmp_path_factory) -> str:
    return write_landing(
        spark, read_exports(spark, awkward_dir), str(tmp_path_factory.mktemp("landing"))
    )


@pytest.fixture(scope="module")
def unbroken(spark, landing, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    run_medallion(landing, lake, RUN_TIME)
    return lake


def get_table_versions(lake: Lake) -> dict[str, int]:
    return {str(table): table.version for table in lake.tables()}


def create_failing_lake(lake: Lake, failing_table: str) -> Lake:
    def inject_failure(table_name: str) -> None:
        if table_name == failing_table:
            raise OSError(f"crashed while publishing {table_name}")

    return Lake(lake.spark, lake.root, inject_failure)


def assert_same_tables(actual_lake: Lake, expected_lake: Lake) -> None:
    for actual, expected in zip(
        actual_lake.tables(), expected_lake.tables(), strict=True
    ):
        assert str(actual) == str(expected)
        assert_same_table(
            *(table.read().drop(INGESTED_AT).toArrow() for table in (actual, expected))
        )


def test_bronze_keeps_all_rows_with_single_ingestion_timestamp(unbroken, awkward_dir):
    bronze_tables = [table for table in unbroken.tables() if table.layer == "bronze"]
    assert len(bronze_tables) == 7
    for table in bronze_tables:
        source_count = len(run_sql(f"FROM raw_{table.name}", awkward_dir))
        assert table.contents.counts["row_count"] == source_count
        assert collect_row_counts(
            table.read().selectExpr(f"unix_seconds({INGESTED_AT})")
        ) == {(RUN_TIME.timestamp(),): source_count}


def test_failed_run_resumes_and_rerun_is_idempotent(landing, lake, unbroken):
    with pytest.raises(OSError):
        run_medallion(
            landing, create_failing_lake(lake, "silver.products_scd2"), RUN_TIME
        )
    assert [
        name for name in get_table_versions(lake) if name.startswith(("silver", "gold"))
    ] == ["silver.customers_scd2"]
    with pytest.raises(OSError):
        run_medallion(landing, create_failing_lake(lake, "gold.fct_orders"), RUN_TIME)
    assert [name for name in get_table_versions(lake) if name.startswith("gold")] == [
        "gold.fct_order_items"
    ]
    run_medallion(landing, lake, RUN_TIME)
    assert {
        version
        for name, version in get_table_versions(lake).items()
        if not name.startswith("quarantine")
    } == {1}
    assert_same_tables(lake, unbroken)

    run_medallion(landing, lake, RUN_TIME + timedelta(days=1))
    assert (
        get_table_versions(lake)["silver.customers_scd2"],
        get_table_versions(lake)["gold.fct_orders"],
    ) == (1, 2)
    assert_same_tables(lake, unbroken)


def test_run_without_broadcast_recovers_from_order_items_failure(
    shuffling_spark, landing, tmp_path, unbroken
):
    lake = Lake(shuffling_spark, str(tmp_path))
    with pytest.raises(OSError):
        run_medallion(
            landing,
            create_failing_lake(lake, "silver.order_items_validated"),
            RUN_TIME,
            catalog_prefix=None,
        )
    run_medallion(landing, lake, RUN_TIME, catalog_prefix=None)
    assert set(get_table_versions(lake).values()) == {1}
    assert_same_tables(lake, unbroken)
    assert [table.contents.counts for table in lake.tables()] == [
        table.contents.counts for table in unbroken.tables()
    ]


def test_invariant_violation_is_reported_and_raises_only_in_strict_mode(
    landing, unbroken
):
    invariants = run_medallion(landing, unbroken, RUN_TIME, stages=["gold"]).invariants
    assert (
        invariants["row_counts_match"]
        and invariants["multi_payment_orders"] > 0
        and not invariants["passed"]
    )
    with pytest.raises(InvariantViolationError):
        run_medallion(landing, unbroken, RUN_TIME, stages=["gold"], strict=True)


def test_nothing_is_published_if_source_table_is_missing(lake, tmp_path):
    (tmp_path / "stores.csv").write_text("store_id,store_name,region,channel\n")
    with pytest.raises(FileNotFoundError, match="customers, products, orders"):
        run_medallion(str(tmp_path), lake, RUN_TIME)
    assert lake.tables() == []


def write_csv_exports(folder: Path, **csv_by_table: str) -> str:
    """Write one CSV per source table, using the given file contents or defaulting to just the header."""
    for table in SOURCE_TABLES:
        (folder / table.file_name).write_text(
            csv_by_table.get(table.name, ",".join(table.columns))
        )
    return str(folder)


@pytest.mark.parametrize(
    ("text", "fault"), [("", "empty"), ("order_id;customer_id\n1;2\n", "bad_header")]
)
def test_empty_file_or_invalid_header_aborts_run_before_any_table_changes(
    unbroken, tmp_path, text, fault
):
    versions_before = get_table_versions(unbroken)
    with pytest.raises(InvalidLandingError, match=f"orders: {fault}"):
        run_medallion(
            write_csv_exports(tmp_path, orders=text),
            unbroken,
            RUN_TIME + timedelta(days=1),
        )
    assert get_table_versions(unbroken) == versions_before


def test_catalog_tables_reflect_each_run_under_schema_drift(spark, lake, tmp_path):
    reader = spark.newSession()
    header = ",".join(CUSTOMERS.columns)
    snapshots = [
        (header, "silver,2026-01-01"),
        (f"{header},phone", "gold,2026-01-02,555"),
        (header, "bronze,2026-01-03"),
    ]
    for run_index, (snapshot_header, values) in enumerate(snapshots):
        orders = f"{','.join(ORDERS.columns)}\n{run_index},1,,,,\n"
        landing = write_csv_exports(
            tmp_path,
            customers=f"{snapshot_header}\n1,,,,,{values}\n,,,,,{values}\n",
            orders=orders,
        )
        run_medallion(landing, lake, RUN_TIME + timedelta(days=run_index))
        assert collect_row_counts(reader.table("gold.fct_orders"), "order_id") == {
            (run_index,): 1
        }
        if run_index:
            assert collect_row_counts(
                reader.table("silver.customers_scd2"), "phone"
            ) == {(None,): run_index, ("555",): 1}
    for table in lake.tables():
        if table.layer != "quarantine":
            assert_same_table(
                reader.table(str(table)).toArrow(), table.read().toArrow()
            )


def test_catalog_reader_sees_only_latest_run(spark, awkward_dir, tmp_path):
    date_columns = {
        table.name: list(table.stamps)[-1] for table in SOURCE_TABLES if table.stamps
    }
    first_run_overrides = {
        f"raw_{name}": f"FROM raw_{name} WHERE {column} <= DATE '2026-06-01'"
        for name, column in date_columns.items()
    }
    run_totals = all_jobs()["medallion_catalog_run"](
        spark, awkward_dir, catalog_prefix="second_"
    )
    for run_number, folder in enumerate(
        [
            copy_with_overrides(awkward_dir, tmp_path, **first_run_overrides),
            awkward_dir,
        ],
        start=1,
    ):
        actual = run_totals.filter(f"run_number = {run_number}").drop("run_number")
        assert_same_table(
            actual.toArrow(), run_sql(build_definition_sql("published_totals"), folder)
        )


def test_erasure_nulls_only_pii_and_verification_detects_reingested_pii(
    spark, landing, lake, unbroken
):
    run_medallion(landing, lake, RUN_TIME, catalog_prefix="erased_")
    all_customers = lake.table("bronze", "customers").read()
    for customers in (all_customers, all_customers.limit(0)):
        for table in erase_customers(lake, customers):
            pii_columns = {
                "first_name",
                "last_name",
                "email",
                "customer_name",
                "scd_hash",
            } & set(table.read().columns)
            baseline = unbroken.table(table.layer, table.name)
            assert table.partitions == baseline.partitions
            assert_same_table(
                *(t.read().drop(*pii_columns).toArrow() for t in (table, baseline))
            )
            assert (
                table.read()
                .filter("customer_id IS NOT NULL")
                .dropna("all", subset=list(pii_columns))
                .isEmpty()
            )
        assert (
            spark.table("erased_gold.fct_orders")
            .filter("customer_name IS NOT NULL")
            .isEmpty()
        )
    run_medallion(
        landing,
        lake,
        RUN_TIME + timedelta(days=1),
        stages=["bronze"],
        catalog_prefix=None,
    )
    with pytest.raises(IncompleteErasureError):
        verify_erasure(lake)


def test_restart_job_fails_if_stop_point_is_never_reached(spark, empty_dir):
    with pytest.raises(ValueError, match="could not be stopped"):
        all_jobs()["medallion_restart"](spark, empty_dir, stop_before=["gold.unknown"])


@pytest.fixture(scope="module")
def read_from_lake(request, spark, unbroken):
    yield from prefetch_fixture_results(
        request, lambda name: all_jobs()[name](spark, unbroken.root).toArrow()
    )


@pytest.mark.parametrize("name", READERS)
def test_job_returns_same_rows_from_lake_and_exports(read_from_lake, awkward_dir, name):
    assert_same_table(
        read_from_lake(name=name), run_sql(build_definition_sql(name), awkward_dir)
    )
