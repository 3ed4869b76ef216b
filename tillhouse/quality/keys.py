"""Data quality checks on keys: uniqueness, referential integrity, snapshot turnover and order fact invariants.

Every check aggregates by key first, so a skewed placeholder key on millions of rows is collapsed before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, safe_divide, total
from tillhouse.operators.flags import explode_true_flags
from tillhouse.operators.frames import literal_columns, union_by_name
from tillhouse.operators.scd2 import version_window
from tillhouse.plans.gold import add_rollups
from tillhouse.plans.history import HISTORIES
from tillhouse.plans.retail import open_retail
from tillhouse.sources.schemas import FOREIGN_KEYS, PAYMENTS, SOURCE_TABLES, SourceTable

UNIQUE_KEYS = (*((table, table.key) for table in SOURCE_TABLES), (PAYMENTS, "order_id"))


def check_uniqueness(df: DataFrame, table: SourceTable, key: str) -> DataFrame:
    """Check that ``key`` is non-null and unique (per snapshot, for snapshot tables) and return one summary row."""
    snapshot_columns = [name for name in table.stamps if name == "snapshot_date"]
    non_null_count = F.when(F.isnotnull(key), F.col("count"))
    metrics = (
        df.groupBy(key, *snapshot_columns)
        .count()
        .agg(
            *literal_columns(table_name=table.name, column_name=key),
            total("count").alias("row_count"),
            (total("count") - total(non_null_count)).alias("null_keys"),
            F.count(non_null_count).alias("distinct_keys"),
            F.count_if(non_null_count > 1).alias("repeated_keys"),
            coalesce_zero(F.max(non_null_count)).alias("max_rows_per_key"),
        )
    )
    return metrics.withColumn(
        "passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)
    )


def check_referential_integrity(
    child_df: DataFrame, parent_keys: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of child rows whose ``key`` is null or not in ``parent_keys``, which must be unique."""
    key_counts = (
        child_df.groupBy(key)
        .count()
        .join(parent_keys.withColumn("is_known", F.lit(True)), key, "left")
    )
    orphan_count = F.when(F.isnotnull(key) & F.isnull("is_known"), F.col("count"))
    top_orphan = F.min(
        F.when(orphan_count.isNotNull(), F.struct((-orphan_count).alias("rank"), key))
    )
    metrics = key_counts.agg(
        total("count").alias("row_count"),
        total(F.when(F.isnull(key), F.col("count"))).alias("null_keys"),
        total(orphan_count).alias("orphan_rows"),
        F.count(orphan_count).alias("orphan_keys"),
        top_orphan[key].alias("top_orphan_key"),
        coalesce_zero(F.max(orphan_count)).alias("top_orphan_rows"),
    )
    return metrics.withColumn("passed", F.col("orphan_rows") == 0)


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source table's key is non-null and unique, and that no order has multiple payments.

    Identical rows count as duplicates. Customer and product keys only need to be unique within a snapshot.
    """
    retail = open_retail(spark, data_dir)
    return union_by_name(
        check_uniqueness(retail.raw(table), table, key) for table, key in UNIQUE_KEYS
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key between the source tables and report the most frequent orphan key for each.

    Null keys are counted separately and do not fail the check. A single orphan key on many rows suggests a
    placeholder value in the source, while many distinct orphan keys suggest a missing load.
    """
    retail = open_retail(spark, data_dir)
    return union_by_name(
        check_referential_integrity(
            retail.raw(child), retail.keys(parent), parent.key
        ).select(*literal_columns(table_name=child.name, column_name=parent.key), "*")
        for child, parent in FOREIGN_KEYS
    )


def dq_snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, missing and returning customer and product keys in each snapshot relative to the previous one.

    The SCD2 histories do not expire missing keys, so they cannot reveal a truncated export.
    Here, truncation shows up as a high ``missing_share`` followed by a matching number of returning keys.
    """
    retail = open_retail(spark, data_dir)

    def count_keys_by_last_seen(table: SourceTable) -> DataFrame:
        """Count keys by snapshot date and the date of the last earlier snapshot that contained them."""
        snapshot_keys = retail.raw(table).select(table.key, "snapshot_date").distinct()
        with_last_seen = snapshot_keys.withColumn(
            "last_seen", F.lag("snapshot_date").over(version_window(table.key))
        )
        grouped = with_last_seen.groupBy(
            *literal_columns(dimension=table.name), "snapshot_date", "last_seen"
        )
        return grouped.agg(F.count(table.key).alias("keys"))

    snapshot_window = Window.partitionBy("dimension").orderBy(
        F.unix_date("snapshot_date")
    )
    previous_snapshot_date = F.max("snapshot_date").over(
        snapshot_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    snapshots = (
        union_by_name(map(count_keys_by_last_seen, HISTORIES))
        .withColumn("was_away", F.col("last_seen") < previous_snapshot_date)
        .groupBy("dimension", "snapshot_date")
        .agg(
            total("keys").alias("key_count"),
            total(F.when(F.isnull("last_seen"), F.col("keys"))).alias("new_keys"),
            total(F.when(F.col("was_away"), F.col("keys"))).alias("returning_keys"),
        )
    )
    previous_key_count = F.lag("key_count", default=0).over(snapshot_window)
    missing_count = previous_key_count - (
        F.col("key_count") - F.col("new_keys") - F.col("returning_keys")
    )
    return snapshots.withColumns(
        {
            "missing_keys": missing_count,
            "missing_share": safe_divide(missing_count, previous_key_count),
        }
    )


def fct_orders_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that violate an invariant: a negative total, multiple payments or duplicate rows.

    The result has one row per order and violated rule. Having no lines, payment or returns is not a violation.
    """
    retail = open_retail(spark, data_dir)
    row_count = F.count("*").alias("copies")
    duplicate_lines = (
        retail.lines()
        .groupBy("order_id", "order_item_id")
        .agg(row_count)
        .filter(F.col("copies") > 1)
    )
    line_flags = (
        duplicate_lines.select("order_id")
        .distinct()
        .withColumn("repeated_line", F.lit(True))
    )
    payment_stats = (
        retail.raw(PAYMENTS)
        .groupBy("order_id", "payment_id")
        .agg(row_count)
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("payment_rows"),
            (F.count("*") > 1).alias("several_payments"),
            (F.max("copies") > 1).alias("repeated_payment"),
        )
    )
    totals = retail.orders("order_net_amount", "valid_item_count")
    orders = add_rollups(totals, line_flags, payment_stats).withColumn(
        "negative_net", F.col("order_net_amount") < 0
    )
    return orders.select(
        "order_id",
        explode_true_flags(
            "negative_net", "several_payments", "repeated_payment", "repeated_line"
        ).alias("rule"),
        "order_net_amount",
        "valid_item_count",
        coalesce_zero("payment_rows").alias("payment_rows"),
    )
