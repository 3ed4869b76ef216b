"""The retail data model, exposed as DataFrames for checks, reports and downstream models.

For a published lake, the DataFrames read its tables. For a folder of raw exports, they are derived on
demand, and the query plan includes only the joins needed for the requested columns.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import scd2
from tillhouse.operators.frames import add_pushdown_barrier
from tillhouse.operators.lookup import is_broadcastable, lookup
from tillhouse.plans import gold, silver
from tillhouse.plans.bronze import to_bronze, to_export
from tillhouse.plans.history import HISTORIES, StoredHistory
from tillhouse.sources.exports import read_export
from tillhouse.sources.files import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RETURNS,
    STORES,
    SourceTable,
)

_LINE_COLUMNS = (*ORDER_ITEMS.stamped_columns, "gross_amount", "net_amount")


class RetailModel:
    """The retail model backed by a folder of raw exports."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # File listing and orphan key detection are slow on large tables, so memoize both.
        self.raw, self.validated_lines = cache(self.raw), cache(self.validated_lines)

    def raw(self, table: SourceTable) -> DataFrame:
        """Read a raw export without transforming it."""
        return read_export(self.spark, self.folder, table)

    def bronze(self, table: SourceTable) -> DataFrame:
        """Return an export with parsed dates and null flags."""
        return to_bronze(self.raw(table), table)

    def history(self, table: SourceTable) -> DataFrame:
        """Return all SCD2 versions of the customers or products, with their tracked columns."""
        dimension = HISTORIES[table]
        snapshots = scd2.select_scd_columns(self.bronze(table), dimension)
        return scd2.versions(
            scd2.classify_changes(
                snapshots, dimension, may_be_skewed=self._may_be_skewed(table)
            )
        )

    def current(self, table: SourceTable, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of each current customer or product version."""
        dimension = HISTORIES[table]
        snapshots = scd2.select_scd_columns(self.bronze(table), dimension, *columns)
        return scd2.get_current_versions(
            snapshots, dimension, self._may_be_skewed(table)
        ).select(table.key, *columns)

    def keys(self, table: SourceTable) -> DataFrame:
        """Return the unique keys of the known customers, products, stores or orders."""
        if table not in HISTORIES:
            return self.bronze(table).select(table.key)
        # Any key with a usable row has a current version, so there is no need to compute the history.
        return (
            self.bronze(table)
            .filter(scd2.is_usable(HISTORIES[table]))
            .select(table.key)
            .distinct()
        )

    def validated_lines(self) -> DataFrame:
        """Return every order line with its validity flags."""
        return silver.validate_order_items(
            self.bronze(ORDER_ITEMS), self.keys(PRODUCTS)
        )

    def validated_payments(self) -> DataFrame:
        """Return every payment with its settlement flag and lag."""
        return silver.validate_payments(self.bronze(PAYMENTS))

    def matched_returns(self) -> DataFrame:
        """Match returns to orders and flag the orphans."""
        return silver.match_returns(self.bronze(RETURNS), self.bronze(ORDERS))

    def lines(self, *product_columns: str) -> DataFrame:
        """Return the order line fact with the requested columns of each product's current version."""
        if product_columns:
            validated = silver.validate_order_items(
                self.bronze(ORDER_ITEMS), self.current(PRODUCTS, *product_columns)
            )
        else:
            validated = self.validated_lines()
        return silver.price_order_items(validated).select(
            *_LINE_COLUMNS, *product_columns
        )

    def lines_of_any_product(self) -> DataFrame:
        """Return the order line fact, possibly with unknown products. Saves a join if the caller joins products."""
        return silver.price_items_without_product_check(
            self.bronze(ORDER_ITEMS)
        ).select(*_LINE_COLUMNS)

    def orders(self, *columns: str) -> DataFrame:
        """Return ``order_id`` and the requested columns of the order fact."""
        requested_among = set(columns).intersection
        orders = self.bronze(ORDERS).withColumnRenamed("channel", "order_channel")
        if "order_date" in columns:
            orders = add_pushdown_barrier(orders, "order_date")
        if requested_among(("store_name", "region", "store_channel")):
            orders = silver.add_store(orders, self.bronze(STORES))
        if requested_among(("customer_name", "current_loyalty_tier")):
            orders = silver.add_customer(
                orders,
                self.current(CUSTOMERS, "first_name", "last_name", "loyalty_tier"),
            )
        rollups = []
        if requested_among(gold.LINE_TOTALS):
            rollups.append(gold.roll_up_lines(self.lines()))
        if requested_among(gold.PAYMENT_DETAILS):
            rollups.append(gold.get_first_payments(self.validated_payments()))
        if requested_among(gold.RETURN_TOTALS):
            rollups.append(gold.roll_up_returns(self.bronze(RETURNS)))
        return gold.add_rollups(orders, *rollups).select("order_id", *columns)

    def with_order(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Inner join ``lines`` to their orders, adding the requested order columns."""
        return lookup(
            lines,
            self.orders(*columns),
            "order_id",
            "inner",
            keys_from=self.bronze(ORDER_ITEMS),
        )

    def _may_be_skewed(self, table: SourceTable) -> bool:
        """Return whether a history needs skew handling. For small tables, that is cheaper than detecting hot keys."""
        return is_broadcastable(self.raw(table)) or scd2.has_hot_keys(
            self.raw(table), HISTORIES[table]
        )


class PublishedRetailModel(RetailModel):
    """The retail model backed by a lake that the medallion pipeline has published."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lake = Lake(spark, folder)
        self._read = cache(lambda layer, name: self._lake.table(layer, name).read())

    def raw(self, table: SourceTable) -> DataFrame:
        return to_export(self.bronze(table), table)

    def bronze(self, table: SourceTable) -> DataFrame:
        return self._read("bronze", table.name)

    def history(self, table: SourceTable) -> DataFrame:
        return StoredHistory(self._lake, HISTORIES[table]).versions()

    def current(self, table: SourceTable, *columns: str) -> DataFrame:
        return (
            StoredHistory(self._lake, HISTORIES[table])
            .current()
            .select(table.key, *columns)
        )

    def keys(self, table: SourceTable) -> DataFrame:
        return self.current(table) if table in HISTORIES else super().keys(table)

    def validated_lines(self) -> DataFrame:
        return self._read("silver", "order_items_validated")

    def validated_payments(self) -> DataFrame:
        return self._read("silver", "payments_validated")

    def matched_returns(self) -> DataFrame:
        return self._read("silver", "returns_matched")

    def lines(self, *product_columns: str) -> DataFrame:
        fact = self._read("gold", "fct_order_items").select(*_LINE_COLUMNS)
        return (
            lookup(fact, self.current(PRODUCTS, *product_columns), "product_id")
            if product_columns
            else fact
        )

    def lines_of_any_product(self) -> DataFrame:
        return self.lines()

    def orders(self, *columns: str) -> DataFrame:
        return self._read("gold", "fct_orders").select("order_id", *columns)


def open_retail(spark: SparkSession, folder: str) -> RetailModel:
    """Return the retail model for ``folder``, which contains either a published lake or raw exports."""
    is_lake = Folder(spark, folder).holds("gold/fct_orders")
    return (
        PublishedRetailModel(spark, folder) if is_lake else RetailModel(spark, folder)
    )
