from dataclasses import asdict

import pytest

from tests.support import collect_row_counts, create_session, run_sql_definition
from tillhouse.plans.retail import RetailModel
from tillhouse.plans.twin import measure_rates, synthetic_twin
from tillhouse.sources.exports import write_exports
from tillhouse.sources.synthetic import Rates, TableSizes, generate_exports

SIZES = TableSizes(
    customers=20_000,
    products=500,
    stores=12,
    orders=20_000,
    order_items=40_000,
    returns=20_000,
)


def sampling_tolerance(rate: float, sample_size: int) -> float:
    """Return four standard errors of a rate measured over ``sample_size`` rows."""
    return 4 * (rate * (1 - rate) / max(sample_size, 1)) ** 0.5


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory) -> str:
    return write_exports(
        spark, generate_exports(spark, SIZES), str(tmp_path_factory.mktemp("generated"))
    )


def test_defects_occur_at_configured_rates(spark, generated):
    measured = {
        row.trait: row for row in measure_rates(RetailModel(spark, generated)).collect()
    }
    for trait, rate in asdict(Rates()).items():
        assert measured[trait].rate == pytest.approx(
            rate, abs=sampling_tolerance(rate, measured[trait].rows)
        ), trait


def test_tables_have_configured_sizes_and_unique_keys(generated):
    key_checks = run_sql_definition("dq_unique_keys", generated)
    assert key_checks.passed.all()
    assert dict(zip(key_checks.table_name, key_checks.row_count)) == {
        **asdict(SIZES),
        "payments": SIZES.orders,
    }


def test_dates_are_parseable_and_evenly_distributed_across_formats(generated):
    formats = run_sql_definition("dq_datetime_formats", generated)
    assert set(formats.date_format) == {"iso_date", "iso_datetime", "day_first"}
    assert formats.share.between(0.25, 0.42).all()


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    parallel_session = create_session(
        spark, {"spark.sql.leafNodeDefaultParallelism": "7"}
    )
    payments = collect_row_counts(generate_exports(spark, seed=1)["payments"])
    assert (
        collect_row_counts(generate_exports(parallel_session, seed=1)["payments"])
        == payments
    )
    assert collect_row_counts(generate_exports(spark, seed=2)["payments"]) != payments


@pytest.mark.parametrize("exports", ["sample_dir", "awkward_dir", "empty_dir"])
def test_synthetic_twin_matches_source_line_count_return_count_and_flag_rates(
    request, spark, exports
):
    comparison_rows = synthetic_twin(spark, request.getfixturevalue(exports)).collect()
    assert {row.trait for row in comparison_rows} == asdict(Rates()).keys()
    assert all(
        row.twin_rows == row.real_rows
        for row in comparison_rows
        if row.trait in ("negative_price", "orphaned_return")
    )
    for row in comparison_rows:
        assert row.twin_rate == pytest.approx(
            row.real_rate, abs=sampling_tolerance(row.real_rate, row.twin_rows)
        ), row.trait
