"""Jobs that run the medallion pipeline, or one of its stages, on a directory of raw exports.

Every job writes its tables under ``output``, which defaults to a new directory in ``spark.checkpoint.dir``.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import NET_AMOUNT_TYPE, total
from tillhouse.operators.frames import (
    literal_columns,
    cross_join_summaries,
    union_by_name,
    create_summary_df,
)
from tillhouse.plans import gold, medallion
from tillhouse.plans.bronze import publish_bronze
from tillhouse.plans.history import merge_histories
from tillhouse.plans.medallion import NightlyRun
from tillhouse.plans.retail import RetailModel
from tillhouse.plans.run import PipelineRun, now
from tillhouse.plans.silver import publish_silver
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import read_exports
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.landing import write_landing
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS, SOURCE_TABLES
from tillhouse.sources.scratch import materialize, scratch_path

# Order fact columns included in the restatement report, mapped to their output aliases.
_RESTATED_COLUMNS = {
    "current_loyalty_tier": "loyalty_tier",
    "order_net_amount": "net_amount",
    "payment_amount": "payment_amount",
    "total_refund_amount": "refund_amount",
}
# A table's control total uses the first of these columns present in its schema.
_CONTROL_TOTAL_COLUMNS = (
    "order_net_amount",
    "net_amount",
    "unit_price",
    "amount",
    "refund_amount",
)
# Skip catalog registration so that a trial run does not repoint catalog tables at its own lake.
_run_without_catalog = partial(medallion.run_medallion, catalog_prefix=None)


class SimulatedFailure(RuntimeError):
    """Raised to deliberately interrupt a run when testing recovery."""


def medallion_full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the exports as CSV, run all four stages, and return the published order fact table.

    This runs the nightly job end to end. Data quality issues and invariant violations are logged, not raised.
    """
    lake = Lake(spark, output)
    _run_without_catalog(
        _write_scratch_landing(spark, read_exports(spark, data_dir)), lake, now()
    )
    return lake.table("gold", "fct_orders").read()


def bronze_ingest_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the seven landed exports into bronze and return row, unparsed date and null flag counts per table.

    Counts are collected during the write. A date counts as unparsed only if its raw text was present.
    """
    run = NightlyRun(
        Lake(spark, output),
        landing=_write_scratch_landing(spark, read_exports(spark, data_dir)),
    )
    return _summarise_write_counts(
        spark, medallion.ingest_stage(run), "row_count", "unparsed_dates", "null_flags"
    )


def silver_transform_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the five silver tables from bronze and the SCD2 histories, and return row and defect counts per table.

    ``flagged_rows`` counts invalid order lines, out-of-sequence settlements or orphaned returns, and
    ``unknown_rows`` counts rows whose flag could not be evaluated. Neither kind is filtered out.
    """
    run = NightlyRun(Lake(spark, output))
    publish_bronze(run, read_exports(spark, data_dir))
    merge_histories(run.lake)
    return _summarise_write_counts(
        spark,
        medallion.transform_stage(run),
        "row_count",
        "flagged_rows",
        "unknown_rows",
    )


def gold_aggregate_run(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish both fact tables from silver and return a single-row audit of the written data.

    The audit checks the invariants and reconciles the total line net amount, which is either attributed
    to an order or reported as unattached. With ``strict``, an invariant violation fails the job.
    """
    run = PipelineRun(Lake(spark, output))
    retail = RetailModel(spark, data_dir)
    customers = retail.current(CUSTOMERS, "first_name", "last_name", "loyalty_tier")
    publish_silver(
        run,
        {t.name: retail.bronze(t) for t in SOURCE_TABLES},
        customers,
        retail.keys(PRODUCTS),
    )
    lines, orders = (table.read() for table in gold.publish_gold(run))
    audit = materialize(
        cross_join_summaries(
            gold.check_published_invariants(run.lake),
            gold.reconcile_line_amounts(lines, orders),
        )
    )
    gold.report_invariants(audit, strict)
    return audit.select(
        "line_rows",
        "order_rows",
        "source_order_rows",
        "row_counts_match",
        "negative_net_orders",
        "multi_payment_orders",
        "line_net_amount",
        "order_net_amount",
        "unattached_net_amount",
        "passed",
    )


def medallion_next_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_through: date = date(2026, 6, 1),
) -> DataFrame:
    """Run the pipeline on data received by a cutoff date, then on all data, and return the changed orders.

    The second run extends the stored SCD2 histories and overwrites every other table. Late-arriving rows and
    tier changes therefore restate previously reported orders, which downstream consumers need to know about.
    """
    lake, facts = Lake(spark, output), []
    for landing in _write_partial_and_full_landings(spark, data_dir, first_run_through):
        _run_without_catalog(landing, lake, now())
        facts.append(lake.table("gold", "fct_orders").read())
    return find_restated_orders(*facts)


def medallion_catalog_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_through: date = date(2026, 6, 1),
    catalog_prefix: str = "",
) -> DataFrame:
    """Run the pipeline twice with catalog registration, querying every table by name after each run.

    Queries use a separate session that shares only the catalog. The result holds the row count and
    control total for each run and table.
    """
    lake = Lake(spark, output)
    reader = spark.newSession()
    results = []
    for run_number, landing in enumerate(
        _write_partial_and_full_landings(spark, data_dir, first_run_through), start=1
    ):
        report = medallion.run_medallion(
            landing, lake, now(), catalog_prefix=catalog_prefix
        )
        tasks = (
            partial(_compute_control_total, reader, catalog_prefix, *name.split("."))
            for name in report.tables
        )
        results += [
            {"run_number": run_number, **metrics}
            for metrics in run_concurrently(spark, tasks)
        ]
    schema = {
        "run_number": "int",
        "layer": "string",
        "table_name": "string",
        "row_count": "bigint",
        "amount_total": NET_AMOUNT_TYPE,
    }
    return create_summary_df(spark, results, schema)


def medallion_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_before: Iterable[str] = ("silver.products_scd2", "gold.fct_orders"),
) -> DataFrame:
    """Test recovery by failing before each given table and restarting, then return counts for all tables.

    Each failure is injected at the worst-case point: after the table's files are written but before it is published.
    """
    lake = Lake(spark, output)
    landing = _write_scratch_landing(spark, read_exports(spark, data_dir))
    run_time = now()
    for name in stop_before:
        with suppress(SimulatedFailure):
            _run_without_catalog(
                landing,
                Lake(spark, lake.root, gate=partial(_inject_failure, name)),
                run_time,
            )
            raise ValueError(
                f"the run could not be stopped before {name}, which it did not have to publish"
            )
    report = _run_without_catalog(landing, lake, run_time)
    return union_by_name(
        _summarise_table(lake.table(*name.split("."))) for name in report.tables
    )


def find_restated_orders(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Return the orders in ``new_fact`` that are new or changed in any column, with old and new values.

    Columns omitted from the output are compared by a SHA-256 hash truncated to 128 bits to avoid shuffling them.
    """
    hashed_columns = (
        F.col(name).cast("string")
        for name in gold.ORDER_FACT_COLUMNS
        if name not in _RESTATED_COLUMNS
    )
    digest = F.unhex(
        F.substring(F.sha2(F.to_json(F.array(*hashed_columns)), 256), 1, 32)
    )
    compared_columns = {
        "digest": digest,
        **{alias: F.col(name) for name, alias in _RESTATED_COLUMNS.items()},
    }
    old, new = (
        fact.select(
            "order_id",
            *(
                column.alias(f"{side}_{name}")
                for name, column in compared_columns.items()
            ),
        )
        for side, fact in (("old", old_fact), ("new", new_fact))
    )
    change_condition = " OR ".join(
        f"NOT old_{name} <=> new_{name}" for name in compared_columns
    )
    changed_orders = new.join(old.hint("merge"), "order_id", "left").filter(
        change_condition
    )
    return changed_orders.select(
        "order_id",
        F.when(F.isnull("old_digest"), "new").otherwise("restated").alias("change"),
        *(
            f"{side}_{alias}"
            for alias in _RESTATED_COLUMNS.values()
            for side in ("old", "new")
        ),
    )


def filter_arrived_by(df: DataFrame, day: date) -> DataFrame:
    """Return the rows that arrived on or before ``day``, or all rows if there is no arrival date column."""
    arrival_columns = [
        name for name in ("load_date", "snapshot_date") if name in df.columns
    ]
    return df.filter(F.col(arrival_columns[0]) <= day) if arrival_columns else df


def _write_scratch_landing(
    spark: SparkSession, exports: Mapping[str, DataFrame]
) -> str:
    return write_landing(
        spark, exports, scratch_path(spark, "landing"), compressed=True
    )


def _write_partial_and_full_landings(
    spark: SparkSession, data_dir: str, first_through: date
) -> Iterator[str]:
    """Write and yield a landing directory with the data received by ``first_through``, then one with all data."""
    exports = read_exports(spark, data_dir)
    yield _write_scratch_landing(
        spark,
        {name: filter_arrived_by(df, first_through) for name, df in exports.items()},
    )
    yield _write_scratch_landing(spark, exports)


def _compute_control_total(
    reader: SparkSession, prefix: str, layer: str, name: str
) -> dict:
    df = reader.table(f"{prefix}{layer}.{name}")
    amount_totals = [
        total(column, NET_AMOUNT_TYPE)
        for column in _CONTROL_TOTAL_COLUMNS
        if column in df.columns
    ] or [F.lit(None)]
    count, amount = df.agg(F.count("*"), amount_totals[0].cast("string")).first()
    return {
        "layer": layer,
        "table_name": name,
        "row_count": count,
        "amount_total": amount,
    }


def _inject_failure(stop: str, table: str) -> None:
    if table == stop:
        raise SimulatedFailure(f"stopped before publishing {table}")


def _summarise_write_counts(
    spark: SparkSession, tables: Iterable[Table], *counts: str
) -> DataFrame:
    rows = [{"table_name": table.name, **table.contents.counts} for table in tables]
    return create_summary_df(
        spark, rows, {"table_name": "string", **dict.fromkeys(counts, "bigint")}
    )


def _summarise_table(table: Table) -> DataFrame:
    df = table.read()
    current_version_count = (
        F.count_if("is_current")
        if "is_current" in df.columns
        else F.lit(None).cast("bigint")
    )
    return df.agg(
        *literal_columns(layer=table.layer, table_name=table.name),
        F.count("*").alias("row_count"),
        current_version_count.alias("open_versions"),
    )
