"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tests.support import get_query_plan
from tillhouse.jobs import all_jobs
from tillhouse.plans import gold
from tillhouse.plans.retail import RetailModel
from tillhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS


def count_shuffles(df) -> int:
    return get_query_plan(df).count("Exchange hashpartitioning")


def test_order_fact_shuffles_each_input_once(shuffling_spark, sample_dir):
    retail = RetailModel(shuffling_spark, sample_dir)
    lines = retail.bronze(ORDER_ITEMS).selectExpr(
        "order_id", "unit_price AS gross_amount", "unit_price AS net_amount"
    )
    returns = retail.bronze(RETURNS).selectExpr("*", "false AS is_orphaned")
    assert (
        count_shuffles(
            gold.build_order_fact(
                retail.bronze(ORDERS), lines, retail.validated_payments(), returns
            )
        )
        == 4
    )


@pytest.mark.parametrize("view", [RetailModel.history, RetailModel.current])
def test_scd2_plan_has_two_shuffles_and_one_array_aggregate(spark, sample_dir, view):
    versions = view(RetailModel(spark, sample_dir), CUSTOMERS)
    assert count_shuffles(versions) == 2
    assert len(re.findall(r"\baggregate\(events", get_query_plan(versions))) == 1


def test_order_date_filter_does_not_reparse_date(spark, sample_dir):
    orders = RetailModel(spark, sample_dir).orders("order_date", "status")
    plan = get_query_plan(
        orders.filter(
            "order_date BETWEEN '2026-01-01' AND '2026-02-01' AND status = 'pending'"
        ),
        "formatted",
    )
    assert plan.count("try_cast(") == 1
    assert "EqualTo(status,pending)" in plan


def test_report_scans_only_required_tables_and_columns(spark, sample_dir):
    report = all_jobs()["report_store_daily_trend"](spark, sample_dir)
    tables = {
        re.search(r"raw_(\w+)\.parquet", file).group(1) for file in report.inputFiles()
    }
    scans = " ".join(
        re.findall(
            r"(?:ReadSchema|PushedFilters): .*", get_query_plan(report, "formatted")
        )
    )
    assert tables == {"products", "stores", "orders", "order_items"}
    assert not re.search("product_name|customer_id|order_item_id|load_date", scans)
    assert "GreaterThan(quantity,0)" in scans


@pytest.mark.parametrize(
    "name",
    [
        "items_asof_product",
        "price_change_impact",
        "report_unsettled_balance",
        "tier_members_daily",
    ],
)
def test_time_range_jobs_avoid_nested_loop_joins_and_single_partition(
    shuffling_spark, sample_dir, name
):
    plan = get_query_plan(all_jobs()[name](shuffling_spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
