"""Schemas of the source exports. Types are declared, never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

# Metadata columns added at ingestion: dimensions arrive as full snapshots, transactions in nightly loads.
SNAPSHOT_METADATA_COLUMNS = {"row_id": "bigint", "snapshot_date": "date"}
LOAD_METADATA_COLUMNS = {"load_date": "date"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class SourceTable:
    """Schema and ingestion settings for one source export.

    Attributes:
        name: Name of the export and of its bronze table.
        columns: Source columns and their types, in CSV header order; the primary key comes first.
        stamps: Metadata columns added at ingestion.
        date_columns: String columns that hold a date or timestamp in one of the accepted formats.
        optional_columns: Nullable columns; the bronze layer adds a null flag for each.
        multi_line: Whether the export has free text that may span lines. If so, each file is read by a single task.
    """

    name: str
    columns: Mapping[str, str]
    stamps: Mapping[str, str]
    date_columns: tuple[str, ...] = ()
    optional_columns: tuple[str, ...] = ()
    multi_line: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def stamped_columns(self) -> dict[str, str]:
        return {**self.columns, **self.stamps}

    @property
    def schema(self) -> str:
        return to_ddl(self.stamped_columns)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


CUSTOMERS = SourceTable(
    "customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "signup_date": "string",
        "loyalty_tier": "string",
        "updated_at": "string",
    },
    SNAPSHOT_METADATA_COLUMNS,
    date_columns=("signup_date", "updated_at"),
    optional_columns=("email", "loyalty_tier"),
    multi_line=True,
)
PRODUCTS = SourceTable(
    "products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(12,2)",
        "updated_at": "string",
    },
    SNAPSHOT_METADATA_COLUMNS,
    date_columns=("updated_at",),
    multi_line=True,
)
STORES = SourceTable(
    "stores",
    {
        "store_id": "bigint",
        "store_name": "string",
        "region": "string",
        "channel": "string",
    },
    stamps={},
    multi_line=True,
)
ORDERS = SourceTable(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "store_id": "bigint",
        "order_date": "string",
        "status": "string",
        "channel": "string",
    },
    LOAD_METADATA_COLUMNS,
    date_columns=("order_date",),
)
ORDER_ITEMS = SourceTable(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "discount": "decimal(4,2)",
    },
    LOAD_METADATA_COLUMNS,
)
PAYMENTS = SourceTable(
    "payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "string",
        "settle_date": "string",
        "amount": "decimal(12,2)",
        "payment_method": "string",
    },
    LOAD_METADATA_COLUMNS,
    date_columns=("payment_date", "settle_date"),
)
RETURNS = SourceTable(
    "returns",
    {
        "return_id": "bigint",
        "order_id": "bigint",
        "return_date": "string",
        "refund_amount": "decimal(12,2)",
        "reason": "string",
    },
    LOAD_METADATA_COLUMNS,
    date_columns=("return_date",),
    multi_line=True,
)

TRANSACTIONS = (ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS)
SOURCE_TABLES = (CUSTOMERS, PRODUCTS, STORES, *TRANSACTIONS)

# CDC feed of order corrections: each row is a full order record with the source's sequence number.
ORDER_CHANGES = SourceTable(
    "order_changes",
    {"change_id": "bigint", **ORDERS.columns},
    LOAD_METADATA_COLUMNS,
    date_columns=("order_date",),
)

# Uploaded files awaiting ingestion, one row per upload with its full text content.
UPLOADS_SCHEMA = "file_id bigint, drop_id bigint, file_name string, landed_at timestamp_ntz, content string"

# (child, parent) table pairs; the foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDERS, STORES),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (PAYMENTS, ORDERS),
    (RETURNS, ORDERS),
)

# Accepted values of the source systems' categorical columns.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
ORDER_STATUSES = ("completed", "cancelled", "pending")
CHANNELS = ("in_store", "online")
PAYMENT_METHODS = ("card", "wallet", "gift_card", "bank_transfer")
RETURN_REASONS = ("faulty", "wrong_size", "not_wanted", "broken_on_arrival")
