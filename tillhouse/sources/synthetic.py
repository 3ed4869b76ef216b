"""Synthetic exports of any size with realistic data quality issues, for running the jobs without customer data.

Every random value is a hash of the seed, the column and the row id. Spark can therefore generate rows
in parallel, retried tasks produce identical rows, and the output does not depend on partitioning.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DATE_FORMATS
from tillhouse.sources import schemas

_FIRST_NAMES = (
    "Ada",
    "Bo",
    "Chen",
    "Dara",
    "Emeka",
    "Farah",
    "Goran",
    "Hana",
    "Iván",
    "Jo",
)
_LAST_NAMES = (
    "Abara",
    "Berg",
    "Costa",
    "Dubois",
    "Eze",
    "Fujii",
    "García",
    "Haddad",
    "Ivanov",
    "O'Neill",
)
_CATEGORIES = (
    "clothing",
    "footwear",
    "gadgets",
    "games",
    "garden",
    "kitchen",
    "pantry",
    "skincare",
)
_REGIONS = ("north", "east", "south", "west", "central")

# Inclusive (min, max) bounds for each generated numeric value.
_RANGES = {
    "days since signup": (30, 900),
    "days since order": (0, 180),
    "days since payment": (0, 180),
    "days since return": (0, 170),
    "days to settle": (1, 5),
    "days settled too early": (1, 3),
    "quantity": (1, 5),
    "percent off": (1, 30),
    "list price": (3, 250),
    "price charged": (3, 250),
    "amount paid": (10, 800),
    "amount refunded": (5, 400),
}
_PLACEHOLDER_ID = -1
_HUNDREDTH = Decimal("0.01")


@dataclass(frozen=True)
class TableSizes:
    """Row count per table. Every order gets one payment."""

    customers: int = 500
    products: int = 150
    stores: int = 12
    orders: int = 3000
    order_items: int = 7000
    returns: int = 250


@dataclass(frozen=True)
class Rates:
    """Fraction of rows with each data quality issue, and of order lines with a discount."""

    null_email: float = 0.03
    null_tier: float = 0.08
    negative_quantity: float = 0.02
    negative_price: float = 0.02
    unknown_product: float = 0.02
    discounted: float = 0.20
    settled_before_payment: float = 0.05
    negative_payment: float = 0.02
    orphaned_return: float = 0.03


def generate_exports(
    spark: SparkSession,
    sizes: TableSizes = TableSizes(),
    rates: Rates = Rates(),
    seed: int = 42,
    today: date = date(2026, 9, 1),
) -> dict[str, DataFrame]:
    """Generate the seven source tables, keyed by name, with ``today`` as the load and snapshot date."""
    rng = _SeededRandom(seed, today)
    exprs_by_table = _dimension_values(rng, rates) | _transaction_values(
        rng, sizes, rates
    )
    row_counts = {**asdict(sizes), "payments": sizes.orders}
    date_defaults = dict.fromkeys(
        ("updated_at", "snapshot_date", "load_date"), F.lit(today)
    )

    def build_table(table: schemas.SourceTable) -> DataFrame:
        columns = {
            table.key: F.col("id"),
            "row_id": F.col("id"),
            **date_defaults,
            **exprs_by_table[table.name],
        }
        columns |= {
            name: rng.spell(f"{table.name} {name}", columns[name])
            for name in table.date_columns
        }
        ids_df = spark.range(1, row_counts[table.name] + 1)
        return ids_df.select(
            *(
                columns[name].cast(dtype).alias(name)
                for name, dtype in table.stamped_columns.items()
            )
        )

    return {table.name: build_table(table) for table in schemas.SOURCE_TABLES}


class _SeededRandom:
    """Deterministic pseudorandom expressions over the ``id`` column. Different salts give independent values."""

    def __init__(self, seed: int, today: date):
        self._seed, self._today = seed, today

    def integer(self, salt: str, low: int, high: int) -> Column:
        return low + F.pmod(
            F.xxhash64(F.lit(f"{self._seed}/{salt}"), "id"), max(high - low + 1, 1)
        )

    def figure(self, range_name: str) -> Column:
        return self.integer(range_name, *_RANGES[range_name]).cast("int")

    def money(self, range_name: str) -> Column:
        low, high = _RANGES[range_name]
        return (
            self.integer(range_name, low * 100, high * 100).cast("decimal(12,0)")
            * _HUNDREDTH
        )

    def days_ago(self, range_name: str) -> Column:
        return F.date_sub(F.lit(self._today), self.figure(range_name))

    def chance(self, salt: str, rate: float) -> Column:
        return self.integer(salt, 0, 10**9 - 1) < rate * 10**9

    def pick(self, salt: str, values: Sequence[str]) -> Column:
        return F.lit(list(values))[self.integer(salt, 0, len(values) - 1)]

    def sign(self, salt: str, negative_rate: float) -> Column:
        return F.when(self.chance(f"{salt} sign", negative_rate), -1).otherwise(1)

    def parent(self, salt: str, parent_count: int, orphan_rate: float = 0.0) -> Column:
        """Generate a foreign key: a valid parent id or, for orphaned rows, a placeholder that matches no parent."""
        is_orphan = self.chance(f"{salt} orphan", orphan_rate)
        return F.when(is_orphan, _PLACEHOLDER_ID).otherwise(
            self.integer(salt, 1, parent_count)
        )

    def spell(self, salt: str, date_col: Column) -> Column:
        """Format ``date_col`` as a string in one of the accepted formats, chosen at random."""
        formatted_dates = [
            F.date_format(date_col, pattern) for pattern in DATE_FORMATS.values()
        ]
        return F.elt(
            self.integer(f"{salt} format", 1, len(formatted_dates)).cast("int"),
            *formatted_dates,
        )


def _dimension_values(rng: _SeededRandom, rates: Rates) -> dict[str, dict[str, Column]]:
    return {
        "customers": {
            "first_name": rng.pick("first name", _FIRST_NAMES),
            "last_name": rng.pick("last name", _LAST_NAMES),
            "email": F.when(
                ~rng.chance("no email", rates.null_email),
                F.format_string("c%d@shop.example", "id"),
            ),
            "signup_date": rng.days_ago("days since signup"),
            "loyalty_tier": F.when(
                ~rng.chance("no tier", rates.null_tier),
                rng.pick("tier", schemas.LOYALTY_TIERS),
            ),
        },
        "products": {
            "product_name": F.format_string("Product %d", "id"),
            "category": rng.pick("category", _CATEGORIES),
            "unit_price": rng.money("list price"),
        },
        "stores": {
            "store_name": F.format_string("Store %d", "id"),
            "region": rng.pick("region", _REGIONS),
            "channel": rng.pick("store channel", schemas.CHANNELS),
        },
    }


def _transaction_values(
    rng: _SeededRandom, sizes: TableSizes, rates: Rates
) -> dict[str, dict[str, Column]]:
    is_discounted = rng.chance("on offer", rates.discounted)
    is_settled_early = rng.chance("reversed", rates.settled_before_payment)
    payment_date = rng.days_ago("days since payment")
    settle_days = F.when(
        is_settled_early, -rng.figure("days settled too early")
    ).otherwise(rng.figure("days to settle"))
    return {
        "orders": {
            "customer_id": rng.parent("buyer", sizes.customers),
            "store_id": rng.parent("store", sizes.stores),
            "order_date": rng.days_ago("days since order"),
            "status": rng.pick("status", schemas.ORDER_STATUSES),
            "channel": rng.pick("order channel", schemas.CHANNELS),
        },
        "order_items": {
            "order_id": rng.parent("order of line", sizes.orders),
            "product_id": rng.parent("product", sizes.products, rates.unknown_product),
            "quantity": rng.figure("quantity")
            * rng.sign("quantity", rates.negative_quantity),
            "unit_price": rng.money("price charged")
            * rng.sign("price", rates.negative_price),
            "discount": F.when(
                is_discounted, rng.figure("percent off") * _HUNDREDTH
            ).otherwise(0),
        },
        "payments": {
            "order_id": F.col("id"),
            "payment_date": payment_date,
            "settle_date": F.date_add(payment_date, settle_days),
            "amount": rng.money("amount paid")
            * rng.sign("amount", rates.negative_payment),
            "payment_method": rng.pick("method", schemas.PAYMENT_METHODS),
        },
        "returns": {
            "order_id": rng.parent(
                "order of return", sizes.orders, rates.orphaned_return
            ),
            "return_date": rng.days_ago("days since return"),
            "refund_amount": rng.money("amount refunded"),
            "reason": rng.pick("reason", schemas.RETURN_REASONS),
        },
    }
