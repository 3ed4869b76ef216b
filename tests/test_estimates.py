"""Check that approximate results are within their stated error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import copy_with_overrides, collect_row_counts, run_sql, write_tables
from tillhouse.definitions import build_definition_sql
from tillhouse.reports import estimates
from tillhouse.sources.schemas import FOREIGN_KEYS


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, sample_root, awkward_dir, empty_dir) -> str:
    return {
        "sample": str(sample_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def read_orders(folder: str) -> list[dict]:
    return run_sql(build_definition_sql("fct_orders"), folder).to_pylist()


def test_approx_distinct_customers_at_every_grouping_level(spark, folder):
    customers_by_group = defaultdict(list)
    for order in read_orders(folder):
        if order["customer_id"] is not None and order["order_date"] is not None:
            region = order["region"]
            month = order["order_date"].date().replace(day=1)
            levels = {
                "region_month": (region, month),
                "region": (region, None),
                "month": (None, month),
            }
            for level, group_key in {**levels, "total": (None, None)}.items():
                customers_by_group[(level, *group_key)].append(order["customer_id"])

    rows = estimates.approx_distinct_customers(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(customers_by_group.keys())
    for row in rows:
        assert row.order_count == len(customers_by_group[row[:3]])
        assert row.approx_customers == pytest.approx(
            len(set(customers_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, folder):
    amounts_by_group = defaultdict(list)
    for order in read_orders(folder):
        if order["valid_item_count"]:
            amounts_by_group[order["region"], order["order_channel"]].append(
                order["order_net_amount"]
            )

    rows = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(amounts_by_group.keys())
    for row in rows:
        values = sorted(amounts_by_group[row[:2]])
        assert (row.order_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.002) * len(values) - 1
            )


def assert_finds_heavy_hitters(spark, folder: str, min_support: float = 0.01) -> None:
    rows = estimates.approx_heavy_keys(spark, folder, min_support).collect()
    for child, parent in FOREIGN_KEYS:
        keys = (
            run_sql(f"SELECT {parent.key} FROM raw_{child.name}", folder)[0]
            .drop_null()
            .to_pylist()
        )
        counts, heavy_hitters = Counter(keys), {
            row.key_value: row for row in rows if row[:2] == (child.name, parent.key)
        }
        assert {
            key for key, count in counts.items() if count >= min_support * len(keys)
        } <= heavy_hitters.keys()
        for key, row in heavy_hitters.items():
            assert row.filled_rows == len(keys) and counts[
                key
            ] >= min_support / 2 * len(keys)
            assert row.approx_rows == pytest.approx(
                counts[key], abs=min_support / 2 * len(keys)
            )


def test_finds_heavy_hitters(spark, folder):
    assert_finds_heavy_hitters(spark, folder)


@pytest.mark.parametrize("one_in", [100, 2000])
def test_finds_heavy_hitters_near_thresholds_with_high_key_cardinality(
    spark, tmp_path, one_in
):
    order_ids = [
        -1 if n % one_in == 0 else -2 if n % (2 * one_in + 1) == 1 else n
        for n in range(200_000)
    ]
    order_items = [
        {"order_item_id": n, "order_id": order_id}
        for n, order_id in enumerate(order_ids)
    ]
    assert_finds_heavy_hitters(
        spark, write_tables(tmp_path, order_items=order_items), 1 / one_in
    )


def test_audit_sample_selects_five_percent_of_each_stratum_uniformly(spark, folder):
    strata = defaultdict(dict)
    samples_by_stratum = defaultdict(list)
    for order in read_orders(folder):
        strata[order["region"], order["status"]][order["order_id"]] = order[
            "order_net_amount"
        ]
    for row in estimates.audit_sample_orders(spark, folder).collect():
        samples_by_stratum[row.region, row.status].append(row)

    assert samples_by_stratum.keys() == strata.keys()
    for stratum, rows in samples_by_stratum.items():
        amounts = strata[stratum]
        assert (
            len(rows)
            == len({row.order_id for row in rows})
            == math.ceil(len(amounts) / 20)
        )
        assert all(
            row[3:] == (amounts[row.order_id], len(amounts), len(amounts) / len(rows))
            for row in rows
        )
        median_order_id = sorted(amounts)[len(amounts) // 2]
        assert abs(
            sum(row.order_id < median_order_id for row in rows) - len(rows) / 2
        ) <= 2.5 * math.sqrt(len(rows))


def test_audit_sample_depends_on_seed_not_row_order(
    spark, shuffling_spark, sample_dir, tmp_path
):
    reversed_dir = copy_with_overrides(
        sample_dir, tmp_path, raw_orders="FROM raw_orders ORDER BY order_id DESC"
    )
    sample = collect_row_counts(estimates.audit_sample_orders(spark, sample_dir))
    assert (
        collect_row_counts(estimates.audit_sample_orders(shuffling_spark, reversed_dir))
        == sample
    )
    assert (
        collect_row_counts(estimates.audit_sample_orders(spark, sample_dir, seed=1))
        != sample
    )
