"""Test reports and data quality checks against hand-calculated results for a four-order example dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, prefetch_fixture_results, write_tables
from tillhouse.jobs import all_jobs

DEC = "2025-12-01"
JAN = "2026-01-01"
FEB = "2026-02-01"
MAR = "2026-03-01"
EXAMPLE_TABLES = {
    "customers": [
        (
            1,
            "Ada",
            "Berg",
            "a@x.example",
            "2025-12-15",
            "silver",
            "2025-12-15",
            1,
            date(2026, 1, 1),
        ),
        (
            2,
            "Bo",
            " ",
            " A@x.example",
            "2026-02-20",
            None,
            "2025-12-20",
            2,
            date(2026, 1, 1),
        ),
        (
            1,
            "Ada",
            "Berg",
            "a@x.example",
            "2025-12-15",
            "gold",
            FEB,
            3,
            date(2026, 3, 1),
        ),
    ],
    "products": [
        (1, "Kettle", "kitchen", Decimal(10), DEC, 1, date(2026, 1, 1)),
        (2, "Mug", "kitchen", Decimal(5), DEC, 2, date(2026, 1, 1)),
        (1, "Kettle", "kitchen", Decimal(12), FEB, 3, date(2026, 3, 1)),
        (2, "Mug", "kitchen", Decimal(5), DEC, 4, date(2026, 3, 1)),
    ],
    "stores": [(1, "Harbour", "north", "online")],
    "orders": [
        (1, 1, 1, "2026-01-10", "completed", "online", date(2026, 1, 11)),
        (2, 1, 1, "10/02/2026", "completed", "online", date(2026, 2, 11)),
        (3, 2, 1, "2026-02-12 09:00:00", "Pending ", "online", date(2026, 2, 15)),
        (4, 9, None, "n/a", "cancelled", "in_store", date(2026, 2, 15)),
    ],
    "order_items": [
        (1, 1, 1, 2, Decimal(10), Decimal(0), date(2026, 1, 11)),
        (2, 1, 2, 2, Decimal(5), Decimal(0), date(2026, 1, 11)),
        (3, 2, 1, 5, Decimal(12), Decimal("0.25"), date(2026, 2, 11)),
        (4, 2, 2, -1, Decimal(5), Decimal(0), date(2026, 2, 10)),
        (5, 3, 7, 1, Decimal(4), Decimal(0), date(2026, 2, 15)),
    ],
    "payments": [
        (1, 1, "2026-01-10", "2026-01-16", Decimal(30), "card", date(2026, 1, 11)),
        (1, 1, "2026-01-10", "2026-01-16", Decimal(30), "card", date(2026, 1, 11)),
        (2, 2, "2026-02-10", "2026-02-08", Decimal(40), "card", date(2026, 2, 11)),
    ],
    "returns": [
        (1, 1, "2026-01-20", Decimal(36), "faulty", date(2026, 1, 21)),
        (2, 8, "2026-01-20", Decimal(1), "too loud", date(2026, 1, 21)),
    ],
}

# For jobs with large outputs, select only the rows that have hand-calculated expected values.
RESULT_FILTERS = {
    "report_sales_cube": "rolled_up IN (7, 15)",
    "report_store_daily_trend": "string(sales_day) IN ('2026-02-06', '2026-02-07', '2026-02-12')",
    "tier_members_daily": "string(as_of_day) IN ('2026-01-31', '2026-02-01')",
    "dq_daily_defect_alerts": "check_name = 'invalid_line'",
    "dq_datetime_formats": "table_name = 'orders'",
    "dq_null_rates": "null_count + blank_count > 0",
    "dq_unique_keys": "table_name IN ('customers', 'payments')",
    "dq_load_volumes": "table_name = 'orders' AND string(load_date) IN ('2026-01-11', '2026-01-12', '2026-01-18')",
}
EXPECTED = {
    "report_discount_bands": [
        ("kitchen", "none", 2, 4, 30, 0, 1 / 3),
        ("kitchen", "high", 1, 5, 60, 15, 2 / 3),
    ],
    "report_return_rate_tier": [
        ("gold", "online", 2, 1, 1, 75, 36, 0.5, 0.48),
        (None, "online", 1, 0, 0, 0, 0, 0.0, None),
        (None, "in_store", 1, 0, 0, 0, 0, 0.0, None),
    ],
    "report_return_reasons": [("north", "online", "faulty", 1, 36, 10.0)],
    "report_sales_cube": [
        (7, JAN, None, None, None, 2, 1, 4, 30, 30),
        (7, FEB, None, None, None, 1, 1, 5, 60, 45),
        (15, None, None, None, None, 3, 2, 9, 90, 75),
    ],
    "report_sales_region_month": [
        ("north", JAN, 1, 30, 30, 30, 36, 30.0, None),
        ("north", FEB, 2, 60, 45, 45, 0, 22.5, 1.5),
        (None, None, 1, 0, 0, 0, 0, 0.0, None),
    ],
    "report_settlement": [
        ("card", -2, 1, 1, 0, 40, 1 / 3),
        ("card", 6, 2, 0, 0, 60, 1.0),
    ],
    "report_store_daily_trend": [
        (1, "2026-02-06", 0, 0, 0, 30, 0, 0),
        (1, "2026-02-07", 0, 0, 0, 0, 0, 0),
        (1, "2026-02-12", 1, 0, 45, 45, 45, 0),
    ],
    "report_tier_attribution": [
        ("matched", "silver", "gold", 1, 1, 30, 36, True),
        ("matched", "gold", "gold", 1, 1, 45, 0, False),
        ("matched", None, None, 1, 1, 0, 0, False),
        ("unknown_customer", None, None, 1, 1, 0, 0, False),
    ],
    "report_top_products": [
        (JAN, "kitchen", 1, 1, "Kettle", 2, 20, 2 / 3),
        (JAN, "kitchen", 2, 2, "Mug", 2, 10, 1 / 3),
        (FEB, "kitchen", 1, 1, "Kettle", 5, 45, 1.0),
    ],
    "report_unsettled_balance": [
        *((f"2026-01-{day}", "card", 1, 30, 0, 0) for day in range(10, 15)),
        ("2026-01-15", "card", 1, 30, 1, 30),
    ],
    "revenue_bridge": [
        (JAN, "counted", 2, 30, 30),
        (FEB, "counted", 1, 60, 45),
        (FEB, "bad_quantity", 1, 5, 0),
        (FEB, "orphaned_product", 1, 4, 0),
    ],
    "payment_reconciliation": [
        (1, 30, 1, 30, 0, "matched"),
        (2, 45, 1, 40, -5, "underpaid"),
        (3, 0, 0, 0, 0, "unpaid"),
        (4, 0, 0, 0, 0, "unpaid"),
    ],
    "refund_overruns": [(1, 1, 1, 36, 30, 6)],
    "product_refund_allocation": [
        (1, 65, 2, 1, 24.0, 24 / 65),
        (2, 10, 1, 1, 12.0, 1.2),
    ],
    "customer_lifetime_value": [
        (1, "gold", 2, 75, 36, 39, "2026-01-10", "2026-02-10", 31, 1),
        (2, None, 1, 0, 0, 0, "2026-02-12", "2026-02-12", None, 1),
    ],
    "customer_rfm_scores": [(1, 203, 2, 75, 1, 1, 1)],
    "cohort_retention": [
        (DEC, 1, 1, 1, 1.0, 30, 30),
        (DEC, 2, 1, 1, 1.0, 45, 75),
        (FEB, 0, 1, 1, 1.0, 0, 0),
    ],
    "customer_identity_clusters": [(1, 1, 2), (2, 1, 2)],
    "tier_transitions": [(FEB, "silver", "gold", 1, 48.0)],
    "tier_members_daily": [
        ("2026-01-31", "silver", 1, 0.5),
        ("2026-01-31", None, 1, 0.5),
        (FEB, "gold", 1, 0.5),
        (FEB, None, 1, 0.5),
    ],
    "product_abc_classes": [
        (1, "kitchen", 65, 1, 65 / 75, "A"),
        (2, "kitchen", 10, 2, 1.0, "B"),
    ],
    "price_change_impact": [(1, MAR, FEB, 10, 12, 2, 5, 20, 45)],
    "fct_orders_violations": [(1, "repeated_payment", 30, 2, 2)],
    "dq_accepted_values": [("orders", "status", "Pending ", 1, "pending")],
    "dq_daily_defect_alerts": [
        ("invalid_line", "2026-01-11", 2, 0, 0.0, None, False),
        ("invalid_line", "2026-02-10", 1, 1, 1.0, None, False),
        ("invalid_line", "2026-02-11", 1, 0, 0.0, 1.0, False),
        ("invalid_line", "2026-02-15", 1, 1, 1.0, 0.5, False),
    ],
    "dq_datetime_formats": [
        (
            "orders",
            "order_date",
            "iso_date",
            1,
            0.25,
            "2026-01-10 00:00:00",
            "2026-01-10 00:00:00",
        ),
        (
            "orders",
            "order_date",
            "day_first",
            1,
            0.25,
            "2026-02-10 00:00:00",
            "2026-02-10 00:00:00",
        ),
        (
            "orders",
            "order_date",
            "iso_datetime",
            1,
            0.25,
            "2026-02-12 09:00:00",
            "2026-02-12 09:00:00",
        ),
        ("orders", "order_date", "unparseable", 1, 0.25, None, None),
    ],
    "dq_event_sequence": [
        ("order_before_signup", 3, 3, "2026-02-12", "2026-02-20", 8),
        ("settlement_before_payment", 2, 2, "2026-02-08", "2026-02-10", 2),
    ],
    "dq_foreign_keys": [
        ("orders", "customer_id", 4, 0, 1, 1, 9, 1, False),
        ("orders", "store_id", 4, 1, 0, 0, None, 0, True),
        ("order_items", "order_id", 5, 0, 0, 0, None, 0, True),
        ("order_items", "product_id", 5, 0, 1, 1, 7, 1, False),
        ("payments", "order_id", 3, 0, 0, 0, None, 0, True),
        ("returns", "order_id", 2, 0, 1, 1, 8, 1, False),
    ],
    "dq_late_arrivals": [
        ("orders", JAN, 1, 0, 0, 1, 0),
        ("orders", FEB, 3, 1, 1, 3, 0),
        ("order_items", JAN, 2, 0, 0, 1, 0),
        ("order_items", FEB, 3, 0, 1, 3, 1),
        ("payments", JAN, 2, 0, 0, 1, 0),
        ("payments", FEB, 1, 0, 0, 1, 0),
        ("returns", JAN, 2, 0, 0, 1, 0),
    ],
    "dq_null_rates": [
        ("customers", "last_name", 3, 0, 1, 0.0, True),
        ("customers", "loyalty_tier", 3, 1, 0, 1 / 3, True),
        ("orders", "store_id", 4, 1, 0, 0.25, False),
    ],
    "dq_unique_keys": [
        ("customers", "customer_id", 3, 0, 3, 0, 1, True),
        ("payments", "payment_id", 3, 0, 2, 1, 2, False),
        ("payments", "order_id", 3, 0, 2, 1, 2, False),
    ],
    "dq_summary": [
        ("invalid_line", 5, 2, 0, 0.4),
        ("bad_settlement", 3, 1, 0, 1 / 3),
        ("orphaned_return", 2, 1, 0, 0.5),
        ("undated_order", 4, 1, 0, 0.25),
    ],
    "dq_record_issues": [
        *(
            ("orders", 4, "2026-02-15", rule)
            for rule in ("undated", "unknown_customer_id", "unknown_store_id")
        ),
        ("order_items", 4, "2026-02-10", "bad_quantity"),
        ("order_items", 5, "2026-02-15", "unknown_product_id"),
        ("payments", 2, "2026-02-11", "settled_before_payment"),
        ("returns", 2, "2026-01-21", "unknown_order_id"),
    ],
    "dq_snapshot_turnover": [
        ("customers", JAN, 2, 2, 0, 0, None),
        ("customers", MAR, 1, 0, 0, 1, 0.5),
        ("products", JAN, 2, 2, 0, 0, None),
        ("products", MAR, 2, 0, 0, 0, 0.0),
    ],
    "dq_load_volumes": [
        ("orders", "2026-01-11", 1, None, "ok"),
        ("orders", "2026-01-12", 0, None, "ok"),
        ("orders", "2026-01-18", 0, 1.0, "missing"),
    ],
    "dq_history_integrity": [
        (name, 2, 2, 0, 3, 2, 0, 0, 0, 0, True) for name in ("customers", "products")
    ],
    "dq_control_totals": [
        ("order_items", 5, 89, 3, 90, 2, -1),
        ("payments", 3, 100, 2, 70, 1, 30),
        ("returns", 2, 37, 1, 36, 1, 1),
    ],
}


def plain(value):
    """Convert dates to strings and whole-number decimals to integers for comparison."""
    if isinstance(value, Decimal) and value == int(value):
        return int(value)
    return str(value) if isinstance(value, date) else value


@pytest.fixture(scope="module")
def rows_from(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), **EXAMPLE_TABLES)
    yield from prefetch_fixture_results(
        request,
        lambda name: all_jobs()[name](spark, data_dir)
        .filter(RESULT_FILTERS.get(name, "true"))
        .collect(),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(rows_from, name):
    assert_same_rows((map(plain, row) for row in rows_from(name=name)), EXPECTED[name])
