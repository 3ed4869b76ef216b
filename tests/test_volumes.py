"""Tests for write volume, shuffle volume and per-task data size."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    get_query_plan,
    collect_row_counts,
    create_session_with_checkpoint_dir,
)
from tillhouse.jobs import all_jobs
from tillhouse.operators import lookup
from tillhouse.operators.flags import flag_orphans
from tillhouse.operators.lookup import repartition_for_aggregation
from tillhouse.operators.scd2 import Dimension
from tillhouse.operators.upsert import KeyedTable
from tillhouse.plans import gold, silver
from tillhouse.plans.history import StoredHistory
from tillhouse.plans.incremental import Increment, IncrementalOrderFact
from tillhouse.plans.retail import RetailModel
from tillhouse.plans.run import PipelineRun
from tillhouse.plans.stage_jobs import find_restated_orders
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, STORES, TRANSACTIONS
from tillhouse.sources.scratch import materialize


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the column names in each shuffle of a DataFrame's query plan."""
    inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def staged(monkeypatch) -> dict:
    """Capture the last DataFrame written to each table, keyed by table name."""
    staged_dfs, original_stage = {}, Table.stage

    def spy_stage(table, df, **options):
        staged_dfs[str(table)] = df
        return original_stage(table, df, **options)

    monkeypatch.setattr(Table, "stage", spy_stage)
    return staged_dfs


@pytest.fixture
def joined(monkeypatch) -> list:
    """Capture the fact DataFrame passed to each ``plain_join`` call."""
    fact_dfs = []
    original_plain_join = lookup.plain_join

    def spy_plain_join(fact_df, *args, **options):
        fact_dfs.append(fact_df)
        return original_plain_join(fact_df, *args, **options)

    for module in ("lookup", "scd2"):
        monkeypatch.setattr(f"tillhouse.operators.{module}.plain_join", spy_plain_join)
    return fact_dfs


def test_landing_files_are_compressed(spark, awkward_dir, tmp_path):
    all_jobs()["bronze_ingest_run"](
        create_session_with_checkpoint_dir(spark, tmp_path), awkward_dir
    )
    assert {file.suffix for file in tmp_path.glob("landing-*/*/part-*")} == {".gz"}


@pytest.mark.parametrize(
    ("column", "before", "after"),
    [
        ("customer_name", None, ""),
        ("order_date", datetime(2026, 1, 1), datetime(2026, 1, 1, microsecond=1)),
    ],
)
def test_restatement_detects_changes_in_unshuffled_columns(
    shuffling_spark, column, before, after
):
    fact = shuffling_spark.range(2).select(
        *(F.col("id").alias(name) for name in gold.ORDER_FACT_COLUMNS)
    )
    old, new = (
        fact.withColumn(column, F.when(F.col("order_id") == 1, F.lit(value)))
        for value in (before, after)
    )
    restated = find_restated_orders(old, new)
    assert collect_row_counts(restated, "order_id", "change") == {(1, "restated"): 1}
    assert [len(columns) for columns in get_shuffle_columns(restated)] == [6, 6]


def test_table_stores_sequential_ids_in_under_one_byte_each(spark, lake, tmp_path):
    table = lake.table("bronze", "ids").overwrite(spark.range(100_000))
    assert table.read().agg(F.sum("id")).first()[0] == sum(range(100_000))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000


@pytest.mark.parametrize(("keys", "shuffles"), [(500, 1), (1, 2)])
def test_initial_load_shuffles_twice_only_with_hot_keys(
    spark, lake, staged, keys, shuffles
):
    snapshots = spark.range(1000).selectExpr(
        "id AS row_id",
        f"id % {keys} AS key",
        "id AS price",
        "TIMESTAMP_NTZ'2026-01-01' AS updated_at",
        "date_add(DATE'2026-01-01', int(id / 1000)) AS snapshot_date",
    )
    history = StoredHistory(lake, Dimension("prices", "key", ("price",))).merge(
        snapshots
    )
    assert collect_row_counts(history.read(), "price") == {
        (price,): 1 for price in range(1000 - keys, 1000)
    }
    assert len(get_shuffle_columns(staged[str(history)])) == shuffles


def create_two_snapshots(spark, keys: int):
    """Create two daily snapshots of 1,000 rows each, with a unique price per row."""
    return spark.range(2000).selectExpr(
        "id AS row_id",
        f"id % 1000 % {keys} AS key",
        "id AS price",
        "TIMESTAMP_NTZ'2026-01-01' AS updated_at",
        "date_add(DATE'2026-01-01', int(id / 1000)) AS snapshot_date",
    )


@pytest.mark.parametrize(("keys", "shuffles"), [(500, 1), (1, 2)])
def test_incremental_merge_shuffles_twice_only_with_hot_keys(
    spark, lake, staged, keys, shuffles
):
    history = StoredHistory(lake, Dimension("prices", "key", ("price",)))
    snapshots = create_two_snapshots(spark, keys)
    history.merge(snapshots, [date(2026, 1, 1)])
    versions = collect_row_counts(
        history.merge(snapshots).read(), "price", "is_current"
    )
    assert versions == {
        (price, end == 2000): 1
        for end in (1000, 2000)
        for price in range(end - keys, end)
    }
    assert len(get_shuffle_columns(staged[str(history.table)])) == shuffles


def test_quarantine_does_not_shuffle_valid_rows(shuffling_spark, lake, joined):
    history = StoredHistory(
        Lake(shuffling_spark, lake.root), Dimension("prices", "key", ("price",))
    )
    history.merge(
        create_two_snapshots(shuffling_spark, keys=999).withColumn(
            "key", F.expr("nullif(key, 5)")
        )
    )
    reasons = {
        0: "duplicate_key",
        5: "null_key",
        1000: "duplicate_key",
        1005: "null_key",
    }
    assert collect_row_counts(
        history.rejects.read(), "row_id", "reason"
    ) == dict.fromkeys(reasons.items(), 1)
    assert [df.count() for df in joined] == [6]


def test_flag_orphans_shuffles_only_orphans_when_too_large_to_broadcast(
    shuffling_spark, joined
):
    flagged = flag_orphans(
        shuffling_spark.range(1000), shuffling_spark.range(900), "id", "is_orphan"
    )
    assert collect_row_counts(flagged) == {(key, key >= 900): 1 for key in range(1000)}
    assert [df.count() for df in joined] == [100]


def test_gold_run_does_not_shuffle_low_cardinality_order_strings(
    shuffling_spark, lake, awkward_dir, staged
):
    all_jobs()["gold_aggregate_run"](shuffling_spark, awkward_dir, lake.root)
    for table in ("silver.orders_enriched", "gold.fct_orders"):
        order_columns, *_ = (
            columns
            for columns in get_shuffle_columns(staged[table])
            if "order_date" in columns
        )
        assert not order_columns & {
            "status",
            "order_channel",
            "store_name",
            "region",
            "current_loyalty_tier",
        }
    assert any(
        "payment_id" in columns
        for columns in get_shuffle_columns(staged["gold.fct_orders"])
    )


def validated_lines(spark, *extra_exprs: str):
    """Create ten validated order lines: eight valid, one invalid and one of unknown validity."""
    base_exprs = (
        "id AS product_id",
        "int(nullif(id, 1)) AS quantity",
        "2.00 AS unit_price",
        "0.50 AS discount",
    )
    items = spark.range(10).selectExpr(*base_exprs, *extra_exprs)
    return silver.validate_order_items(items, items.select("product_id"))


def test_valid_lines_are_written_once_for_validated_and_priced_tables(spark, lake):
    lines = validated_lines(spark, "'new' AS gained")
    for _ in range(2):
        validated, priced = silver.publish_lines(PipelineRun(lake), lines)
    assert collect_row_counts(validated.read()) == collect_row_counts(lines)
    assert collect_row_counts(priced.read()) == collect_row_counts(
        silver.price_order_items(lines)
    )
    assert validated.contents.counts == {
        "row_count": 10,
        "flagged_rows": 1,
        "unknown_rows": 1,
    }
    active_dirs = set(map(str, Path(lake.root).glob("*/*/data-*"))) - set(
        lake.unused_folders()
    )
    assert spark.read.parquet(*active_dirs).count() == 10


def test_validated_lines_preserve_source_net_amount_column(spark, lake):
    validated, priced = silver.publish_lines(
        PipelineRun(lake), validated_lines(spark, "'as sent' AS Net_Amount")
    )
    assert collect_row_counts(validated.read(), "Net_Amount") == {("as sent",): 10}
    assert collect_row_counts(priced.read(), "net_amount") == {
        (amount,): 1 for amount in range(2, 10)
    }


def test_order_invariant_check_does_not_shuffle_amounts(shuffling_spark):
    fact = shuffling_spark.range(10).selectExpr(
        "id % 10 AS order_id", "id - 1 AS order_net_amount"
    )
    invariants = gold.check_order_invariants(
        fact, fact, shuffling_spark.range(12).selectExpr("id % 10 AS order_id")
    )
    assert not any(
        "order_net_amount" in columns for columns in get_shuffle_columns(invariants)
    )
    assert collect_row_counts(invariants) == {(10, 1, 2, 35, 10, True, False): 1}


def test_enrich_orders_does_not_shuffle_store_attributes(shuffling_spark, sample_dir):
    enriched = silver.enrich_orders(
        *map(
            RetailModel(shuffling_spark, sample_dir).bronze, (ORDERS, CUSTOMERS, STORES)
        )
    )
    assert not any(
        {"order_id", "store_name"} <= columns
        for columns in get_shuffle_columns(enriched)
    )


@pytest.mark.parametrize("view", [RetailModel.history, RetailModel.current])
def test_large_snapshots_without_hot_keys_are_shuffled_once(
    shuffling_spark, sample_dir, view
):
    assert (
        len(
            get_shuffle_columns(
                view(RetailModel(shuffling_spark, sample_dir), CUSTOMERS)
            )
        )
        == 1
    )


def test_incremental_rollup_does_not_shuffle_store_attributes(
    shuffling_spark, lake, sample_dir, monkeypatch
):
    retail = RetailModel(shuffling_spark, sample_dir)
    shuffles = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda _, changes, notes: shuffles.extend(get_shuffle_columns(changes)),
    )
    fact = IncrementalOrderFact(
        lake, retail.bronze(CUSTOMERS), retail.keys(PRODUCTS), retail.bronze(STORES)
    )
    fact.apply(Increment("all", *map(retail.bronze, TRANSACTIONS)))
    assert shuffles and not any(
        {"order_id", "store_name"} <= columns for columns in shuffles
    )


@pytest.fixture
def lines_for_seven_tasks(monkeypatch, sample_dir) -> None:
    file_size = Path(sample_dir, "raw_order_items.parquet").stat().st_size
    monkeypatch.setattr("tillhouse.operators.lookup._GROUPING_BYTES", file_size // 7)


def test_sales_cube_aggregates_in_size_bounded_partitions(
    spark, sample_dir, staged, lines_for_seven_tasks
):
    all_jobs()["report_sales_cube"](spark, sample_dir)
    assert set(
        re.findall(
            r"hashpartitioning\(order_id.*, (\d+)\)",
            get_query_plan(staged["gold.sales_cube"]),
        )
    ) == {"7"}


def test_repartition_is_skipped_for_hot_keys(spark):
    skewed_df = spark.range(1000).selectExpr("if(id < 500, 0, id) AS key")
    assert (
        get_shuffle_columns(
            repartition_for_aggregation(skewed_df, "key", keys_from=skewed_df)
        )
        == []
    )


def test_return_risk_model_aggregates_in_size_bounded_partitions(
    spark, sample_dir, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr("tillhouse.operators.lookup._GROUPING_BYTES", 2000)
    monkeypatch.setattr("tillhouse.models.return_risk.materialize", spy_materialize)
    all_jobs()["return_risk_model"](spark, sample_dir)
    (num_partitions,) = set(
        re.findall(r"hashpartitioning\(order_id.*, (\d+)\)", plans[-1])
    )
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sales_fact_does_not_shuffle_version_keys_or_amounts(
    shuffling_spark, sample_dir, staged
):
    all_jobs()["sales_star_schema"](shuffling_spark, sample_dir)
    shuffled_columns = set().union(*get_shuffle_columns(staged["gold.fct_sales"]))
    assert "order_item_id" in shuffled_columns
    assert not shuffled_columns & {
        "customer_version_key",
        "product_version_key",
        "gross_amount",
        "net_amount",
    }
