"""A small synthetic retail dataset with patterns for the models to learn, combined with the edge-case rows.

Customers have a high or low purchase frequency, and buy either online at a discount or in store at full price.
Each buys from a single product group, and about half churn at some point. Order volume is higher on weekends,
clothing orders have a high return rate, and every order is paid in full on the order date.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

from tests.awkward import generate_edge_case_tables

_START_DATE = date(2025, 3, 1)
_DAYS = [_START_DATE + timedelta(offset) for offset in range(549)]
_SHELF_CATEGORIES = (
    "clothing",
    "clothing",
    "kitchen",
    "kitchen",
    "pantry",
    "pantry",
    "gadgets",
    "gadgets",
)
_SHELF_SIZE = 40
_NUM_CUSTOMERS = 600
_STORE = 100
_PRICE = Decimal("10.00")


def generate_patterned_tables(seed: int) -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)
    ids = count(1_000_000)
    tables = generate_edge_case_tables(seed)
    tables["stores"].append((_STORE, "Harbour", "west", "in_store"))
    product_groups = [
        (category, [next(ids) for _ in range(_SHELF_SIZE)])
        for category in _SHELF_CATEGORIES
    ]
    for category, product_ids in product_groups:
        tables["products"] += [
            (
                product_id,
                "Article",
                category,
                _PRICE,
                str(_START_DATE),
                product_id,
                _START_DATE,
            )
            for product_id in product_ids
        ]

    def add_order(
        customer_id: int,
        order_date: date,
        category: str,
        product_ids: list[int],
        is_online: bool,
    ) -> None:
        order_id = next(ids)
        load_date = order_date + timedelta(1)
        channel, discount = (
            ("online", Decimal("0.20")) if is_online else ("in_store", Decimal("0.00"))
        )
        amount = round(len(product_ids) * _PRICE * (1 - discount), 2)
        tables["orders"].append(
            (
                order_id,
                customer_id,
                _STORE,
                str(order_date),
                "completed",
                channel,
                load_date,
            )
        )
        tables["order_items"] += [
            (next(ids), order_id, product_id, 1, _PRICE, discount, load_date)
            for product_id in product_ids
        ]
        tables["payments"].append(
            (
                order_id,
                order_id,
                str(order_date),
                str(load_date),
                amount,
                "card",
                load_date,
            )
        )
        if rng.random() < (0.4 if category == "clothing" else 0.03):
            tables["returns"].append(
                (order_id, order_id, str(load_date), amount, "wrong_size", load_date)
            )

    for _ in range(_NUM_CUSTOMERS):
        customer_id, (category, preferred_products), is_online = (
            next(ids),
            rng.choice(product_groups),
            rng.random() < 0.5,
        )
        tables["customers"].append(
            (
                customer_id,
                "Jo",
                "Berg",
                None,
                None,
                "gold",
                str(_START_DATE),
                customer_id,
                _START_DATE,
            )
        )
        purchase_rate = rng.choice([0.008, 0.04])
        churn_date = rng.choice([date.max, rng.choice(_DAYS)])
        for day in _DAYS:
            if day < churn_date and rng.random() < purchase_rate * (
                3 if day.weekday() >= 5 else 0.5
            ):
                add_order(
                    customer_id,
                    day,
                    category,
                    rng.sample(preferred_products, rng.randint(1, 4)),
                    is_online,
                )
    return tables
