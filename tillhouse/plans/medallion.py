"""The end-to-end medallion pipeline: landing CSV files to bronze, dimension history, silver and gold."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from tillhouse.operators.scd2 import Dimension
from tillhouse.plans.bronze import publish_bronze
from tillhouse.plans.gold import (
    publish_gold,
    check_published_invariants,
    report_invariants,
)
from tillhouse.plans.history import HISTORIES, StoredHistory, merge_histories
from tillhouse.plans.run import PipelineRun
from tillhouse.plans.silver import publish_silver
from tillhouse.sources.catalog import register_views
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.landing import (
    has_ingest_metadata,
    open_landing,
    require_loadable,
)
from tillhouse.sources.schemas import SOURCE_TABLES, SourceTable
from tillhouse.sources.scratch import transient_steps

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run summary: the counts from each table's last write and the order fact's invariant check results."""

    tables: dict[str, dict[str, int]]
    invariants: dict[str, Any]


@dataclass(frozen=True)
class NightlyRun(PipelineRun):
    """A pipeline run configured with the seven source tables and the customer and product dimensions."""

    sources: Sequence[SourceTable] = SOURCE_TABLES
    dimensions: Sequence[Dimension] = tuple(HISTORIES.values())


def ingest_stage(run: NightlyRun) -> list[Table]:
    """Overwrite bronze from the landing folder. Write nothing if a table is missing, empty or has a bad header."""
    tables = open_landing(run.lake.spark, run.landing, run.sources)
    require_loadable(tables)
    return publish_bronze(
        run,
        {landed.table.name: landed.read(run.time.date()) for landed in tables},
        run.sources,
    )


def history_stage(run: NightlyRun) -> list[Table]:
    """Create or update the customer and product SCD2 histories from bronze."""
    # An export without ingest metadata is treated as the run date's snapshot, so a second one that day replaces it.
    without_metadata = [
        dim.name
        for dim in run.dimensions
        if not has_ingest_metadata(run.lake.spark, run.landing, dim.name)
    ]
    return merge_histories(
        run.lake, dict.fromkeys(without_metadata, run.time.date()), run.dimensions
    )


def transform_stage(run: NightlyRun) -> list[Table]:
    """Overwrite the remaining silver tables from bronze and the current dimension versions."""
    bronze = {
        table.name: run.lake.table("bronze", table.name).read() for table in run.sources
    }
    customers, products = (
        StoredHistory(run.lake, dimension).current() for dimension in run.dimensions
    )
    return publish_silver(run, bronze, customers, products)


STAGES = {
    "bronze": ingest_stage,
    "history": history_stage,
    "silver": transform_stage,
    "gold": publish_gold,
}


def run_medallion(
    landing: str,
    lake: Lake,
    run_time: datetime,
    *,
    stages: Collection[str] = tuple(STAGES),
    strict: bool = False,
    catalog_prefix: str | None = "",
    sources: Sequence[SourceTable] = NightlyRun.sources,
    dimensions: Sequence[Dimension] = NightlyRun.dimensions,
) -> RunReport:
    """Run the four stages in order, each reading the tables published upstream.

    A failed stage aborts the run; calling again with the same arguments resumes from the point of
    failure. Data quality issues are flagged and counted but do not fail the run.

    Args:
        landing: The folder of CSV exports.
        run_time: Written to ``_ingested_at`` on every bronze row.
        stages: The subset of ``STAGES`` to run, for orchestrators that schedule one task per stage.
        strict: Raise ``InvariantViolationError`` if the published order fact violates an invariant.
        catalog_prefix: Prefix for the Spark catalog names of each stage's tables, such as ``gold.fct_orders``,
            to avoid collisions between lakes. Pass ``None`` to skip registration.
        sources, dimensions: Configuration overrides, for example to type or track a column added to an export.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    run, tables = NightlyRun(lake, run_time, landing, sources, dimensions), []
    for name, stage in STAGES.items():
        if name in stages:
            log.info("stage %s of the run of %s", name, run_time.isoformat())
            with transient_steps(lake.spark):
                published = stage(run)
            if catalog_prefix is not None:
                register_views(lake, published, catalog_prefix)
            tables += published
    invariants = (
        report_invariants(check_published_invariants(lake), strict)
        if "gold" in stages
        else {}
    )
    return RunReport(
        {str(table): dict(table.contents.counts) for table in tables}, invariants
    )
