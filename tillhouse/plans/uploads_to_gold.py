"""Build the gold fact tables from uploaded folders of CSV files. Each folder is accepted or rejected as a whole."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import scd2
from tillhouse.operators.lookup import lookup
from tillhouse.operators.scd2 import Dimension
from tillhouse.plans import gold
from tillhouse.plans.history import HISTORIES, HistoryIntegrityError
from tillhouse.plans.run import PipelineRun
from tillhouse.plans.silver import publish_silver
from tillhouse.plans.uploads import EXPECTED_FILES, has_required_columns, load_uploads
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import read_uploads
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import (
    ORDERS,
    PAYMENTS,
    SOURCE_TABLES,
    STORES,
    SourceTable,
)
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# These tables are deduplicated by key, keeping the most recently uploaded row.
_UNIQUE_ID_TABLES = (STORES, ORDERS, PAYMENTS)


def check_folders(uploads: DataFrame) -> DataFrame:
    """Return each folder's ``is_accepted`` flag with the latest ``file_id`` and rejection ``reason`` per expected file."""
    file_name = F.col("file_name")
    has_valid_header = F.coalesce(
        *(
            F.when(file_name == table.file_name, has_required_columns(table))
            for table in SOURCE_TABLES
        )
    )
    files = uploads.select(
        "drop_id",
        "file_name",
        F.struct("file_id", has_valid_header.alias("fits")).alias("upload"),
    )

    def check_file(expected_file: str):
        latest_upload = F.max(F.when(file_name == expected_file, F.col("upload")))
        reason = F.when(latest_upload.isNull(), "missing").when(
            ~latest_upload["fits"], "bad_header"
        )
        return F.struct(
            F.lit(expected_file).alias("file_name"),
            latest_upload["file_id"].alias("file_id"),
            reason.alias("reason"),
        )

    folders = files.groupBy("drop_id").agg(
        F.array(*map(check_file, EXPECTED_FILES)).alias("files")
    )
    is_accepted = F.forall("files", lambda file: file["reason"].isNull())
    return folders.select(
        "drop_id", is_accepted.alias("is_accepted"), F.inline("files")
    )


def landing_to_gold_run(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Process complete upload folders with valid headers through all layers, and return the order fact table.

    Each folder is one customer and product snapshot, ordered by ``drop_id``, and each order records its
    source folder. Rejected folders, malformed lines and rejected rows are quarantined. Every table is
    fully rebuilt from all uploads, so reruns do not create duplicates.
    """
    run = PipelineRun(Lake(spark, output))
    uploads = read_uploads(spark, data_dir)
    files = materialize(check_folders(uploads))
    run.overwrite(
        "quarantine",
        "refused_folders",
        files.filter(F.isnotnull("reason")).drop("is_accepted"),
    )
    accepted = materialize(
        uploads.join(files.filter("is_accepted"), "file_id", "left_semi"), "file_name"
    )

    bronze_dfs = run_concurrently(
        spark, (partial(_load_bronze, run, table, accepted) for table in SOURCE_TABLES)
    )
    bronze = {table.name: df for table, df in zip(SOURCE_TABLES, bronze_dfs)}
    current_dimensions = run_concurrently(
        spark,
        (
            partial(_store_history, run, dimension, bronze[dimension.name])
            for dimension in HISTORIES.values()
        ),
    )
    publish_silver(run, bronze, *current_dimensions)
    _, fact = gold.publish_gold(run, bronze[ORDERS.name].select("order_id", "drop_id"))
    gold.report_invariants(gold.check_published_invariants(run.lake), strict)
    log.info(
        "rows written: %s",
        {str(table): table.contents.counts["row_count"] for table in run.lake.tables()},
    )
    return fact.read()


def _load_bronze(
    run: PipelineRun, table: SourceTable, accepted: DataFrame
) -> DataFrame:
    uploads = accepted.filter(F.col("file_name") == table.file_name)
    df, malformed_lines, _ = load_uploads(
        uploads, table, run.time, origin=("drop_id", "line_no")
    ).values()
    run.overwrite("quarantine", f"uploaded_{table.name}_lines", malformed_lines)
    if table in _UNIQUE_ID_TABLES:
        df = materialize(df)
        upload_position = F.struct("drop_id", "line_no")
        classified_rows = lookup(
            df,
            df.groupBy(table.key).agg(F.max(upload_position).alias("last")),
            table.key,
        )
        reason = F.when(F.isnull(table.key), "null_key").when(
            upload_position != F.col("last"), "superseded"
        )
        classified_rows = classified_rows.withColumn("reason", reason).drop("last")
        run.overwrite(
            "quarantine",
            f"uploaded_{table.name}_rows",
            classified_rows.filter(F.isnotnull("reason")),
        )
        df = classified_rows.filter(F.isnull("reason")).drop("reason")
    return run.overwrite("bronze", table.name, df).read()


def _store_history(
    run: PipelineRun, dimension: Dimension, bronze: DataFrame
) -> DataFrame:
    """Publish an SCD2 history, treating each folder as a snapshot, and return its current versions."""
    column_mapping = {"drop_id": "snapshot_date", "line_no": "row_id"}
    snapshots = bronze.withColumnsRenamed(column_mapping)
    reverse_mapping = {new: old for old, new in column_mapping.items()}
    classified_rows = materialize(scd2.classify_changes(snapshots, dimension))
    versions = scd2.versions(classified_rows)
    name = f"{dimension.name}_scd2"
    if (
        not versions.filter("is_current")
        .groupBy(dimension.key)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise HistoryIntegrityError(
            f"{name} would have keys with several open versions"
        )
    run.overwrite(
        "quarantine",
        name,
        scd2.get_rejected_rows(
            snapshots, classified_rows, dimension
        ).withColumnsRenamed(reverse_mapping),
    )
    return (
        run.overwrite("silver", name, versions.withColumnsRenamed(reverse_mapping))
        .read()
        .filter("is_current")
    )
