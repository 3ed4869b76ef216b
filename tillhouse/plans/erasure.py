"""Erase the names and e-mail addresses of departed customers from a lake without changing any metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import NET_AMOUNT_TYPE, total
from tillhouse.operators import scd2
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.plans.history import version_partition
from tillhouse.plans.stage_jobs import medallion_full_run
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import refresh_views
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.landing import MALFORMED_RECORD_COLUMN
from tillhouse.sources.scratch import materialize

# The hash counts as PII because it could confirm a guessed name. A malformed record contains the whole raw line.
_PII_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "customer_name",
    "scd_hash",
    MALFORMED_RECORD_COLUMN,
)
_BRONZE = "bronze.customers"
_HISTORY = "silver.customers_scd2"
_FACT = "gold.fct_orders"
_QUARANTINE_TABLE = "quarantine.customers_scd2"
_PII_TABLES = (_BRONZE, _HISTORY, "silver.orders_enriched", _FACT, _QUARANTINE_TABLE)


class IncompleteErasureError(RuntimeError):
    """Raised when an erased customer still has PII in a stored table."""


def find_departed_customers(snapshots: DataFrame, absent_from: int = 2) -> DataFrame:
    """Return the ``customer_id`` of each customer who appears in none of the latest ``absent_from`` snapshots."""
    is_recent = scd2.in_snapshots(scd2.list_snapshot_dates(snapshots)[-absent_from:])
    presence = (
        snapshots.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.bool_or(is_recent).alias("stays"))
    )
    return presence.filter(~F.col("stays")).drop("stays")


def erase_customers(lake: Lake, customers: DataFrame) -> list[Table]:
    """Add ``customers`` to ``silver.erased_customers`` and null out the PII of every customer listed there.

    This covers the nightly job's tables and must be repeated after every run whose export still contains these
    customers. Each table is replaced atomically and its catalog views are refreshed. The operation is idempotent.
    The caller must delete the superseded files listed by ``Lake.unused_folders``, which still contain the PII.
    """
    erasure_log = lake.table("silver", "erased_customers")
    ids = customers.select("customer_id")
    erased_ids = erasure_log.overwrite(
        (ids.union(erasure_log.read()) if erasure_log.exists else ids).distinct()
    ).read()
    partition_exprs = {
        _HISTORY: version_partition(),
        _QUARANTINE_TABLE: F.col("snapshot_date"),
    }

    def erase_pii(table: Table) -> Table:
        df = table.read()
        flagged = lookup(
            df, erased_ids.withColumn("_erased", F.lit(True)), "customer_id"
        )
        redacted = flagged.withColumns(
            {
                name: F.when(F.isnull("_erased"), F.col(name))
                for name in _get_pii_columns(df)
            }
        )
        return table.publish(
            table.stage(
                redacted.drop("_erased"), partition=partition_exprs.get(str(table))
            )
        )

    tables = run_concurrently(
        lake.spark,
        (partial(erase_pii, lake.table(*name.split("."))) for name in _PII_TABLES),
    )
    refresh_views(lake, tables)
    return tables


def verify_erasure(lake: Lake) -> DataFrame:
    """Summarize the stored data for each customer in bronze. Raise if an erased customer still has PII."""

    def count_pii_per_row(table_name: str) -> DataFrame:
        df = lake.table(*table_name.split(".")).read()
        pii_count = sum(
            F.isnotnull(column).cast("int") for column in _get_pii_columns(df)
        )
        amount_columns = ["order_net_amount"] if table_name == _FACT else []
        return df.select(
            "customer_id",
            F.lit(table_name).alias("holder"),
            pii_count.alias("values"),
            *amount_columns,
        )

    def count_rows_in(table_name: str) -> Column:
        return F.count_if(F.col("holder") == table_name)

    erased_ids = lake.table("silver", "erased_customers").read()
    summary = materialize(
        union_by_name([*map(count_pii_per_row, _PII_TABLES), erased_ids])
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.isnull("holder")).alias("erased"),
            count_rows_in(_BRONZE).alias("bronze_rows"),
            count_rows_in(_HISTORY).alias("version_count"),
            count_rows_in(_FACT).alias("order_count"),
            total("order_net_amount", NET_AMOUNT_TYPE).alias("net_amount"),
            total(F.when(F.col("holder") != _QUARANTINE_TABLE, F.col("values"))).alias(
                "personal_values"
            ),
            total("values").alias("with_quarantine"),
        )
    )
    if violation := summary.filter(
        F.col("erased") & (F.col("with_quarantine") > 0)
    ).first():
        raise IncompleteErasureError(
            f"customer {violation.customer_id} still has personal values"
        )
    return summary.filter(F.col("bronze_rows") > 0).drop("with_quarantine")


def customer_erasure_run(
    spark: SparkSession, data_dir: str, output: str | None = None, absent_from: int = 2
) -> DataFrame:
    """Publish all layers, erase customers missing from the latest snapshots, and return a per-customer summary.

    Their SCD2 versions, orders and amounts are retained, so reports are unaffected.
    """
    lake = Lake(spark, output)
    medallion_full_run(spark, data_dir, lake.root)
    erase_customers(
        lake,
        find_departed_customers(lake.table("bronze", "customers").read(), absent_from),
    )
    return verify_erasure(lake)


def _get_pii_columns(rows: DataFrame) -> list[str]:
    return [name for name in _PII_COLUMNS if name in rows.columns]
