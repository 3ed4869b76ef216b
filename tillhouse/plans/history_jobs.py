"""Jobs that build, preview and backfill the customer and product SCD2 histories.

Jobs that persist a history write it under ``output``, which defaults to a new directory in ``spark.checkpoint.dir``.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import scd2
from tillhouse.operators.frames import literal_columns, union_by_name
from tillhouse.operators.scd2 import Dimension
from tillhouse.plans.history import (
    CUSTOMER_HISTORY,
    HISTORIES,
    PRODUCT_HISTORY,
    StoredHistory,
)
from tillhouse.plans.retail import open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SourceTable
from tillhouse.sources.scratch import materialize, list_partition_values

_VALIDITY = ("valid_from", "valid_to", "is_current")
CUSTOMER_VERSION_COLUMNS = (
    "customer_id",
    "snapshot_date",
    *CUSTOMER_HISTORY.tracked,
    "signup_date",
    "scd_hash",
    *_VALIDITY,
)


def build_history(
    lake: Lake, dimension: Dimension, snapshots: DataFrame
) -> StoredHistory:
    """Run the initial load from the earliest snapshot if no history exists, then merge the remaining snapshots."""
    # Materialize by snapshot date so that dates are parsed once and each merge reads only its own partitions.
    history = StoredHistory(lake, dimension)
    snapshots = materialize(snapshots, "snapshot_date")
    if not history.table.exists:
        history.merge(
            snapshots, [*map(date.fromisoformat, list_partition_values(snapshots)[:1])]
        )
    history.merge(snapshots)
    return history


def scd2_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist and return the SCD2 history of each customer's name, email and loyalty tier.

    A version is valid from its ``updated_at`` until that of the next version, which enables point-in-time
    joins from past orders. A customer who is no longer in the export keeps their current version.
    """
    history = build_history(
        Lake(spark, output),
        CUSTOMER_HISTORY,
        open_retail(spark, data_dir).bronze(CUSTOMERS),
    )
    return history.versions().select(*CUSTOMER_VERSION_COLUMNS)


def scd2_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist and return the SCD2 history of each product's name, category and list price.

    Follows the same rules as the customer history. A product that is no longer in the export keeps its
    current version, so its old order lines remain valid.
    """
    history = build_history(
        Lake(spark, output),
        PRODUCT_HISTORY,
        open_retail(spark, data_dir).bronze(PRODUCTS),
    )
    return history.versions().select(
        "product_id", "snapshot_date", *PRODUCT_HISTORY.tracked, "scd_hash", *_VALIDITY
    )


def scd2_close_missing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist a product history that closes products missing from a snapshot and reopens them if they reappear.

    The source has no timestamp for either event, so both take effect at the start of the snapshot date, or at
    the key's previous event if that is later. ``closed_by`` distinguishes deletions from changes.
    """
    dimension = replace(PRODUCT_HISTORY, name="listed_products", close_missing=True)
    history = build_history(
        Lake(spark, output), dimension, open_retail(spark, data_dir).bronze(PRODUCTS)
    )
    return history.versions().select(
        "product_id", "snapshot_date", *dimension.tracked, *_VALIDITY, "closed_by"
    )


def scd2_initial_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the customer history from the earliest snapshot, with every version marked current.

    Each version is valid from its row's ``updated_at`` rather than from the load date.
    """
    snapshots = open_retail(spark, data_dir).bronze(CUSTOMERS)
    table = StoredHistory(Lake(spark, output), CUSTOMER_HISTORY).merge(
        snapshots, scd2.list_snapshot_dates(snapshots)[:1]
    )
    return table.read().select(*CUSTOMER_VERSION_COLUMNS)


def silver_scd2_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all snapshots into both SCD2 tables and return the merge log.

    The log has one row per dimension and snapshot, with counts of rows read and rejected, counts of new,
    changed, stale and unchanged keys, and the size of the history after the merge.
    """
    lake = Lake(spark, output)
    retail = open_retail(spark, data_dir)
    tasks = (
        partial(build_history, lake, dimension, retail.bronze(table))
        for table, dimension in HISTORIES.items()
    )
    return union_by_name(
        history.merge_log() for history in run_concurrently(spark, tasks)
    )


def scd2_backfill_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate late arrival of the second-latest customer snapshot and return the versions its backfill affects.

    A late-arriving snapshot can add versions, change the ``valid_to`` of others and make later ones redundant.
    The history is rolled back to that date and replayed, and the result is published atomically.
    """
    snapshots = open_retail(spark, data_dir).bronze(CUSTOMERS)
    history = StoredHistory(Lake(spark, output), CUSTOMER_HISTORY)
    snapshot_dates = scd2.list_snapshot_dates(snapshots)
    before = history.merge(snapshots, snapshot_dates[:-2] + snapshot_dates[-1:]).read()
    return diff_versions(
        before, history.merge(snapshots, snapshot_dates).read(), "customer_id"
    )


def diff_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare two states of a history and return the versions that were added, removed or changed ``valid_to``."""
    old, new = (
        history.select(
            key, "snapshot_date", F.struct("valid_from", "valid_to").alias(side)
        )
        for side, history in (("old", before), ("new", after))
    )
    action = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.col("old.valid_to").eqNullSafe(F.col("new.valid_to")), "retimed")
    )
    diff = old.join(new, [key, "snapshot_date"], "full").select(
        key,
        "snapshot_date",
        action.alias("action"),
        F.coalesce("new.valid_from", "old.valid_from").alias("valid_from"),
        F.col("old.valid_to").alias("old_valid_to"),
        F.col("new.valid_to").alias("new_valid_to"),
    )
    return diff.filter(F.isnotnull("action"))


def scd2_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which customers the latest snapshot adds or changes, and which tracked columns differ.

    Returns one row per customer with a new version. Review it before a merge to catch upstream problems,
    such as an entire column being nulled out.
    """
    retail = open_retail(spark, data_dir)
    latest_dates = scd2.list_snapshot_dates(retail.bronze(CUSTOMERS))[-1:]
    versions = scd2.with_previous_version(
        retail.history(CUSTOMERS),
        "customer_id",
        "valid_from",
        *CUSTOMER_HISTORY.tracked,
    )
    previous = F.col("previous")
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(previous[name]), name)
        for name in CUSTOMER_HISTORY.tracked
    ]
    return versions.filter(scd2.in_snapshots(latest_dates)).select(
        "customer_id",
        F.when(previous.isNull(), "new").otherwise("changed").alias("change"),
        "updated_at",
        previous["valid_from"].alias("previous_valid_from"),
        F.when(previous.isNotNull(), F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def scd2_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rejected customer and product snapshot rows, each with its rejection reason.

    In order of precedence, the reasons are null_key, bad_timestamp, duplicate_key (dropped when deduplicating
    its snapshot) and stale (different from the current version but older).
    """
    lake = Lake(spark, output)
    retail = open_retail(spark, data_dir)

    def quarantine_rejected_rows(table: SourceTable, dimension: Dimension) -> DataFrame:
        snapshots = retail.bronze(table)
        classified = scd2.classify_changes(
            scd2.select_scd_columns(snapshots, dimension), dimension
        )
        rejected = scd2.get_rejected_rows(snapshots, classified, dimension)
        quarantine_table = lake.table("quarantine", f"{table.name}_rejected").overwrite(
            rejected
        )
        return quarantine_table.read().select(
            *literal_columns(dimension=table.name),
            "row_id",
            "snapshot_date",
            F.col(table.key).alias("key_value"),
            "updated_at_raw",
            "reason",
        )

    return union_by_name(
        run_concurrently(
            spark,
            (
                partial(quarantine_rejected_rows, *source)
                for source in HISTORIES.items()
            ),
        )
    )


def scd2_duplicate_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys duplicated within a snapshot, which would get multiple current versions without deduplication.

    One distinct state indicates harmless duplicates; more than one indicates conflicting source records.
    """
    retail = open_retail(spark, data_dir)

    def count_rows_per_key(table: SourceTable, dimension: Dimension) -> DataFrame:
        state_counts = (
            retail.raw(table)
            .groupBy("snapshot_date", table.key, *dimension.tracked)
            .count()
        )
        grouped = state_counts.groupBy(
            *literal_columns(dimension=table.name),
            "snapshot_date",
            F.col(table.key).alias("key_value"),
        )
        return grouped.agg(
            F.sum("count").alias("open_rows"), F.count("*").alias("distinct_states")
        )

    return union_by_name(
        count_rows_per_key(*source) for source in HISTORIES.items()
    ).filter(F.col("open_rows") > 1)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each customer in the dimension."""
    return open_retail(spark, data_dir).current(
        CUSTOMERS, *CUSTOMER_HISTORY.tracked, "signup_date", "updated_at"
    )
