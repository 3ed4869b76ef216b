"""Tests for the silver and gold business rules, using a small synthetic dataset with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import write_tables
from tillhouse.plans import gold
from tillhouse.plans.retail import RetailModel
from tillhouse.plans.table_jobs import fct_orders
from tillhouse.sources.schemas import ORDERS, PAYMENTS

PRICE, NONE_OFF = Decimal("9.99"), Decimal("0.00")


@pytest.fixture(scope="module")
def retail(spark, tmp_path_factory) -> RetailModel:
    snapshot_fields = {"updated_at": "2026-01-01", "snapshot_date": date(2026, 1, 1)}
    customer_fields = {"first_name": "Ada", "last_name": "Berg", "loyalty_tier": "gold"}
    folder = write_tables(
        tmp_path_factory.mktemp("shop"),
        customers=[
            {"row_id": 1, "customer_id": 1, **customer_fields, **snapshot_fields},
            {"row_id": 2, "customer_id": 2, **snapshot_fields},
        ],
        products=[
            {"row_id": row_id, "product_id": 1, **snapshot_fields} for row_id in (1, 2)
        ],
        stores=[(1, "Harbour", "north", "in_store")],
        orders=[
            (1, 1, 1, "02/01/2026", "completed", "online"),
            (2, 2, 9),
            (3, 9, None),
        ],
        order_items=[
            (1, 1, 1, 3, PRICE, Decimal("0.15")),
            (2, 1, 1, 1, PRICE, None),
            (3, 1, 1, 0, PRICE, NONE_OFF),
            (4, 2, 1, None, PRICE, NONE_OFF),
            (5, 2, 1, None, -PRICE, NONE_OFF),
            (6, 2, 9, 1, PRICE, NONE_OFF),
            (7, 2, None, 1, PRICE, NONE_OFF),
            (8, 9, 1, 1, PRICE, NONE_OFF),
        ],
        payments=[
            (2, 1, "2026-01-02 10:00:00", "02/01/2026", Decimal("2.00")),
            (1, 1, "2026-01-02 23:00:00", "2026-01-03 01:00:00", Decimal("1.00")),
            (3, 9, "2026-01-02", "2026-01-02"),
            (4, None, "2026-01-02", "2025-12-30"),
            (5, 3, "2026-01-02", None),
        ],
        returns=[
            (1, 1, None, PRICE),
            (2, 1, None, None),
            (3, 9, None, PRICE),
            (4, None, None, PRICE),
        ],
    )
    return RetailModel(spark, folder)


@pytest.fixture(scope="module")
def fact(spark, retail):
    return fct_orders(spark, retail.folder)


def index_by_first_column(df, *columns: str) -> dict:
    rows = df.select(df.columns[0], *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1:] for row in rows}


def test_zero_quantity_is_invalid_and_null_is_unknown_unless_another_check_fails(
    retail,
):
    flags = (
        "is_negative_quantity",
        "is_negative_price",
        "is_orphaned_product",
        "is_valid",
    )
    assert index_by_first_column(retail.validated_lines(), *flags) == {
        **dict.fromkeys((1, 2, 8), (False, False, False, True)),
        3: (True, False, False, False),
        4: (None, False, False, None),
        5: (None, True, False, False),
        **dict.fromkeys((6, 7), (False, False, True, False)),
    }


def test_amounts_are_unrounded_and_computed_only_for_valid_lines(retail):
    assert index_by_first_column(retail.lines(), "gross_amount", "net_amount") == {
        1: (Decimal("29.97"), Decimal("25.4745")),
        2: (PRICE, None),
        8: (PRICE, PRICE),
    }


def test_settlement_sequence_uses_timestamps_and_lag_uses_calendar_days(retail):
    actual = index_by_first_column(
        retail.validated_payments(),
        "is_valid_settlement_sequence",
        "settlement_lag_days",
    )
    assert actual == {
        1: (True, 1),
        2: (False, 0),
        3: (True, 0),
        4: (False, -3),
        5: (None, None),
    }


def test_unmatched_returns_are_retained_and_flagged_as_orphaned(retail):
    actual = index_by_first_column(retail.matched_returns(), "is_orphaned")
    assert actual == {1: (False,), 2: (False,), 3: (True,), 4: (True,)}


def test_customer_name_is_empty_when_missing_and_null_when_unmatched(fact):
    assert index_by_first_column(
        fact, "customer_name", "current_loyalty_tier", "order_channel", "store_channel"
    ) == {
        1: ("Ada Berg", "gold", "online", "in_store"),
        2: ("", None, None, None),
        3: (None, None, None, None),
    }


def test_missing_totals_default_to_zero_except_gross_amount_and_payment(fact):
    assert index_by_first_column(
        fact, *gold.LINE_TOTALS, *gold.PAYMENT_DETAILS, *gold.RETURN_TOTALS
    ) == {
        1: (
            2,
            Decimal("39.96"),
            Decimal("25.4745"),
            Decimal("1.00"),
            True,
            1,
            2,
            PRICE,
        ),
        **dict.fromkeys((2, 3), (0, None, 0, None, None, None, 0, 0)),
    }


def test_multiple_payments_or_missing_order_violate_invariants(retail, fact):
    orders = retail.raw(ORDERS)
    payments = retail.raw(PAYMENTS)
    single_payments = payments.filter("payment_id <> 2")
    assert gold.report_invariants(
        gold.check_order_invariants(fact, orders, single_payments), strict=True
    )["passed"]
    incomplete_fact = fact.filter("order_id > 1")
    assert not gold.report_invariants(
        gold.check_order_invariants(incomplete_fact, orders, single_payments)
    )["passed"]
    with pytest.raises(gold.InvariantViolationError, match="'multi_payment_orders': 1"):
        gold.report_invariants(
            gold.check_order_invariants(fact, orders, payments), strict=True
        )
