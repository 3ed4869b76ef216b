"""Persisted SCD Type 2 history tables for customers and products."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators import scd2
from tillhouse.operators.frames import alias_columns, union_by_name, create_summary_df
from tillhouse.operators.scd2 import Dimension
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.schemas import CUSTOMERS, PRODUCTS

log = logging.getLogger(__name__)

CUSTOMER_HISTORY = Dimension(
    "customers", "customer_id", ("first_name", "last_name", "email", "loyalty_tier")
)
PRODUCT_HISTORY = Dimension(
    "products", "product_id", ("product_name", "category", "unit_price")
)
HISTORIES = {CUSTOMERS: CUSTOMER_HISTORY, PRODUCTS: PRODUCT_HISTORY}

MERGE_COUNTS = (
    "rows_read",
    "rows_rejected",
    "new_keys",
    "changed_keys",
    "stale_keys",
    "unchanged_keys",
    "current_rows",
    "total_versions",
    "duplicate_current_keys",
)
_CUMULATIVE_COUNTS = ("current_rows", "duplicate_current_keys")
# Skew threshold: a key with more rows than this in one snapshot is too large for a single task.
_FLOOD = 10_000
_LATEST_PARTITION = "latest"
# Partition for classified rows that are not versions. Staged in the same pass as the versions, but never published.
_FINDINGS = "findings"


class HistoryIntegrityError(RuntimeError):
    """Raised before publishing when a merge would leave a key with multiple open versions."""


def version_partition() -> Column:
    """Return the partition expression for the versions in a history table."""
    return F.coalesce(F.col("superseded_in").cast("string"), F.lit(_LATEST_PARTITION))


class StoredHistory:
    """The ``silver.<dimension>_scd2`` table and its quarantine table of rejected rows.

    One partition holds the latest version of every key, and earlier versions are partitioned by the
    snapshot that superseded them. A merge reads and rewrites only the latest partition, so its cost scales
    with the snapshot size rather than the length of the history.
    """

    def __init__(self, lake: Lake, dimension: Dimension):
        self._lake = lake
        self.dimension = dimension
        self.table = lake.table("silver", f"{dimension.name}_scd2")
        self.rejects = lake.table("quarantine", f"{dimension.name}_scd2")

    @property
    def applied_days(self) -> list[date]:
        """The dates of the applied snapshots, oldest first."""
        return sorted(map(date.fromisoformat, self.table.notes.get("snapshots", {})))

    def versions(self) -> DataFrame:
        """Return all versions, each with the bronze columns of its source row."""
        return self.table.read()

    def current(self) -> DataFrame:
        """Return the current versions without reading the partitions of superseded versions."""
        return self.table.read([_LATEST_PARTITION]).filter("is_current")

    def merge_log(self) -> DataFrame:
        """Return one row per applied snapshot with its merge counts and the post-merge history totals."""
        entries = self.table.notes.get("snapshots", {})
        rows = [
            {"dimension": self.dimension.name, "snapshot_date": day, **counts}
            for day, counts in entries.items()
        ]
        columns = {
            "dimension": "string",
            "snapshot_date": "date",
            **dict.fromkeys(MERGE_COUNTS, "bigint"),
        }
        return create_summary_df(self._lake.spark, rows, columns)

    def merge(
        self,
        snapshots: DataFrame,
        snapshot_dates: list[date] | None = None,
        *,
        resent: date | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Merge pending snapshots, closing and inserting versions in one atomic commit.

        Performs the initial load if no history exists. If a snapshot is older than one already
        applied, the history is rolled back to that date and replayed, so the later snapshots must
        also be provided. Columns newly added to the snapshots are null in older versions.

        Args:
            snapshot_dates: The snapshot dates to consider. Defaults to all dates in ``snapshots``.
            resent: The date of a redelivered snapshot, which replaces the one already applied for that date.
            notes: Metadata published along with the versions.
        """
        snapshot_dates = scd2.count_snapshot_rows(
            snapshots
            if snapshot_dates is None
            else snapshots.filter(scd2.in_snapshots(snapshot_dates))
        )
        applied_dates = self.applied_days
        pending_dates = [
            day for day in snapshot_dates if day not in applied_dates or day == resent
        ]
        if not pending_dates and set(self.dimension.tracked) <= set(
            self.table.contents.schema.names
        ):
            log.info("%s already holds every offered snapshot", self.table)
            return self.table
        start_date = min(pending_dates, default=date.max)
        replay_counts = {
            day: row_count
            for day, row_count in snapshot_dates.items()
            if day >= start_date
        }
        rollback_dates = [day for day in applied_dates if day >= start_date]
        if missing_dates := sorted(set(rollback_dates) - set(replay_counts)):
            raise ValueError(
                f"to fit in the snapshot of {start_date}, {self.table} needs the later ones again: {missing_dates}"
            )

        affected_partitions = [_LATEST_PARTITION, *map(str, rollback_dates)]
        existing = (
            scd2.get_latest_versions_before(
                self.table.read(affected_partitions), start_date
            )
            if self.table.exists
            else None
        )
        return self._apply(
            snapshots.filter(scd2.in_snapshots(replay_counts)),
            replay_counts,
            existing,
            affected_partitions,
            notes or {},
        )

    def _apply(
        self,
        incoming: DataFrame,
        row_counts: Mapping[date, int],
        existing: DataFrame | None,
        affected_partitions: list[str],
        notes: Mapping[str, Any],
    ) -> Table:
        """Classify incoming rows against ``existing`` and publish the result, replacing ``affected_partitions``."""
        classified = scd2.classify_changes(
            incoming,
            self.dimension,
            existing,
            scd2.has_hot_keys(incoming, self.dimension),
        )
        partition_expr = F.when(scd2.is_version(), version_partition())
        metrics = {
            "row_count": F.count_if(scd2.is_version()),
            "floods": F.count_if(F.col("usable_rows") > _FLOOD),
        }
        staged = self.table.stage(
            classified, partition=partition_expr.otherwise(_FINDINGS), counts=metrics
        )
        findings = self._lake.scan(staged, [_FINDINGS])
        rejection_candidates = scd2.get_rejection_candidates(
            incoming, findings, self.dimension
        )
        rejected = scd2.get_rejected_rows(
            rejection_candidates,
            findings,
            self.dimension,
            may_be_skewed=staged.counts["floods"] > 0,
        )
        # Preserve existing quarantine columns even if they have since been dropped from the export.
        empty_quarantine = self._lake.scan(self.rejects.contents, partitions=())
        staged_rejects = self.rejects.stage(
            union_by_name([rejected, empty_quarantine]),
            partition=F.col("snapshot_date"),
        )

        counts = self._count_by_snapshot(
            self._lake.scan(staged), self._lake.scan(staged_rejects), row_counts
        )
        if any(entry["duplicate_current_keys"] for entry in counts.values()):
            raise HistoryIntegrityError(
                f"{self.table} would have keys with several open versions"
            )
        # Publish the quarantine first: if the job fails between the two commits, a retry overwrites the same dates.
        self.rejects.publish(staged_rejects, replacing=map(str, row_counts))
        version_partitions = {
            label: folders
            for label, folders in staged.partitions.items()
            if label != _FINDINGS
        }
        staged_versions = replace(
            staged,
            schema=scd2.versions(classified).schema,
            partitions=version_partitions,
        )
        return self.table.publish(
            staged_versions,
            replacing=affected_partitions,
            notes={**notes, "snapshots": counts},
        )

    def _count_by_snapshot(
        self, classified: DataFrame, rejected: DataFrame, row_counts: Mapping[date, int]
    ) -> dict[str, dict[str, int]]:
        """Return ``MERGE_COUNTS`` per snapshot: computed for dates in ``row_counts``, from metadata for earlier ones."""
        change_type = F.col("verdict")
        rejection_events = rejected.select(
            "snapshot_date", F.col("reason").alias("verdict")
        )
        agg_exprs = {
            "rows_rejected": F.count_if(change_type.isin("null_key", "bad_timestamp")),
            "new_keys": F.count_if(change_type == "new"),
            "changed_keys": F.count_if(change_type.isin("changed", "reopened")),
            "stale_keys": F.count_if(change_type == "stale"),
            "with_verdict": F.count(change_type),
            **{name: total(name) for name in _CUMULATIVE_COUNTS},
        }
        events = union_by_name(
            [scd2.get_version_events(classified, self.dimension.key), rejection_events]
        )
        counts_by_date = dict(
            events.groupBy("snapshot_date")
            .agg(F.struct(*alias_columns(agg_exprs)))
            .collect()
        )

        stored_counts = self.table.notes.get("snapshots", {})
        entries = {
            str(day): stored_counts[str(day)]
            for day in self.applied_days
            if day not in row_counts
        }
        running_totals = Counter(
            total_versions=entries[max(entries)]["total_versions"] if entries else 0
        )
        for day in sorted({*counts_by_date, *row_counts}):
            counts = (
                counts_by_date[day].asDict()
                if day in counts_by_date
                else dict.fromkeys(agg_exprs, 0)
            )
            running_totals.update({name: counts[name] for name in _CUMULATIVE_COUNTS})
            if day in row_counts:
                running_totals["total_versions"] += (
                    counts["new_keys"] + counts["changed_keys"]
                )
                # Rows that neither opened a version nor were rejected survived deduplication but changed nothing.
                unchanged_count = row_counts[day] - counts.pop("with_verdict")
                entries[str(day)] = {
                    **counts,
                    **running_totals,
                    "rows_read": row_counts[day],
                    "unchanged_keys": unchanged_count,
                }
        return entries


def merge_histories(
    lake: Lake,
    resent: Mapping[str, date] | None = None,
    dimensions: Sequence[Dimension] = tuple(HISTORIES.values()),
) -> list[Table]:
    """Create or update the SCD2 tables from bronze. ``resent`` maps a dimension name to a snapshot date to reapply."""

    def merge_dimension(dimension: Dimension) -> Table:
        snapshots = lake.table("bronze", dimension.name).read()
        return StoredHistory(lake, dimension).merge(
            snapshots, resent=(resent or {}).get(dimension.name)
        )

    return run_concurrently(
        lake.spark, (partial(merge_dimension, dimension) for dimension in dimensions)
    )
