"""Slowly changing dimension (SCD) Type 2 history from full snapshots, as pure DataFrame functions.

Whether a row opens a version depends on the version current at that time, so a key's snapshots
must be processed in order. Rather than running one merge job per snapshot, each snapshot is first
deduplicated to one row per key, using an aggregation that Spark partially applies before the shuffle.
Each key's remaining rows, at most one per snapshot, are then folded in a single expression.
Any number of snapshots therefore costs two shuffles, and unchanged rows are dropped in the fold.

Snapshot DataFrames include ``snapshot_date`` and ``row_id``, the arrival order within the snapshot.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_literal, is_in_dates
from tillhouse.functions.text import row_hash
from tillhouse.operators.frames import (
    collect_distinct_periods,
    literal_columns,
    union_by_name,
)
from tillhouse.operators.lookup import (
    flag_bloom_matches,
    find_hot_keys,
    lookup,
    plain_join,
)

# SCD metadata added to the snapshot's columns. ``closed_in`` is the snapshot that closed a
# version and ``superseded_in`` the one that opened the next; they differ only after a deletion.
VERSION_COLUMNS = (
    "scd_hash",
    "valid_from",
    "valid_to",
    "is_current",
    "closed_by",
    "closed_in",
    "superseded_in",
)

_OPENING_VERDICTS = ("stored", "new", "changed", "reopened")
_REJECTING_VERDICTS = ("stale", "duplicate_key")


@dataclass(frozen=True)
class Dimension:
    """SCD Type 2 configuration for one table.

    Attributes:
        name: The source table.
        key: The business key.
        tracked: Columns that open a new version when they change, compared with exact, null-safe equality.
        time_column: The source update timestamp, which bounds the versions. Processing time is never used.
        close_missing: Whether a key missing from a snapshot is treated as deleted rather than left open.
    """

    name: str
    key: str
    tracked: tuple[str, ...]
    time_column: str = "updated_at"
    close_missing: bool = False


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates, oldest first."""
    return collect_distinct_periods(snapshots, F.col("snapshot_date"))


def count_snapshot_rows(snapshots: DataFrame) -> dict[date, int]:
    """Return the row count of each snapshot, oldest first."""
    return dict(
        sorted(
            snapshots.filter(F.isnotnull("snapshot_date"))
            .groupBy("snapshot_date")
            .count()
            .collect()
        )
    )


def in_snapshots(dates: Iterable[date]) -> Column:
    """Return whether a row's ``snapshot_date`` is in ``dates``."""
    return is_in_dates(F.col("snapshot_date"), dates)


def is_usable(dimension: Dimension) -> Column:
    """Return whether a snapshot row has the non-null key and timestamp required for versioning."""
    return F.isnotnull(dimension.key) & F.isnotnull(dimension.time_column)


def select_scd_columns(
    snapshots: DataFrame, dimension: Dimension, *extra_cols: str
) -> DataFrame:
    """Select the columns needed to classify changes, plus ``extra_cols``. Spark cannot prune inside the fold."""
    required_cols = (
        dimension.key,
        "snapshot_date",
        "row_id",
        dimension.time_column,
        *dimension.tracked,
        *extra_cols,
    )
    return snapshots.select(*dict.fromkeys(required_cols))


def has_hot_keys(snapshots: DataFrame, dimension: Dimension) -> bool:
    """Return whether any key has too large a share of the rows for one task. Runs a short Spark job."""
    return bool(
        find_hot_keys(snapshots.filter(F.isnotnull(dimension.key)), [dimension.key])
    )


def classify_changes(
    snapshots: DataFrame,
    dimension: Dimension,
    stored: DataFrame | None = None,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Classify each key's latest row in each snapshot against the history up to that snapshot.

    Duplicates within a snapshot are resolved by latest update timestamp, then highest ``row_id``.

    Args:
        stored: The ``get_latest_versions_before`` result for these snapshots, if a history exists.
        may_be_skewed: Pass false if no key holds a large share of the rows, to save one shuffle.

    Returns:
        One row per classification, with the latest row's columns, the number of ``usable_rows``
        before deduplication, and a ``verdict``:

        * new, changed, reopened, stored: a version, with its ``VERSION_COLUMNS``.
        * deleted: the key is missing from the snapshot, and ``close_missing`` is set.
        * stale: the latest row differs from the current version but is older than it.
        * duplicate_key: duplicates were discarded, regardless of how the latest row was classified.
    """
    changes = _explode_steps(
        _build_timelines(snapshots, dimension, stored, may_be_skewed),
        dimension,
        _fold_events(dimension),
    )
    # Only steps that open or close a version have a valid_from. Each is valid until the next such step.
    window = Window.partitionBy(dimension.key, F.isnull("valid_from")).orderBy(
        "snapshot_date"
    )
    next_verdict = F.lead("verdict").over(window)
    next_date = F.lead("snapshot_date").over(window)
    is_deleted = next_verdict == "deleted"
    return changes.withColumns(
        {
            "scd_hash": F.coalesce("scd_hash", row_hash(dimension.tracked)),
            "valid_to": F.lead("valid_from").over(window),
            "is_current": next_verdict.isNull(),
            "closed_by": F.when(is_deleted, "deletion").when(~is_deleted, "change"),
            "closed_in": next_date,
            "superseded_in": F.when(
                is_deleted, F.lead("snapshot_date", 2).over(window)
            ).otherwise(next_date),
        }
    )


def is_version() -> Column:
    """Return whether a row of a ``classify_changes`` result is a version."""
    return F.col("verdict").isin(*_OPENING_VERDICTS)


def versions(changes: DataFrame) -> DataFrame:
    """Extract the version history from a ``classify_changes`` result."""
    return changes.filter(is_version()).drop("verdict", "usable_rows")


def get_current_versions(
    snapshots: DataFrame, dimension: Dimension, may_be_skewed: bool = True
) -> DataFrame:
    """Return each key's current version after all snapshots, without generating rows for closed versions."""
    latest = F.slice(_fold_events(dimension), 1, 1)
    timelines = _build_timelines(
        snapshots, dimension, stored=None, may_be_skewed=may_be_skewed
    )
    return versions(_explode_steps(timelines, dimension, latest)).drop("scd_hash")


def get_rejected_rows(
    snapshots: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Return the snapshot rows rejected from the history, each with its ``reason``.

    Args:
        may_be_skewed: Pass false if no key is heavily duplicated within a snapshot, to skip hot key detection.
    """
    keys = [dimension.key, "snapshot_date"]
    rejections = changes.filter(F.col("verdict").isin(*_REJECTING_VERDICTS))
    rejections = rejections.select(
        *keys, F.col("row_id").alias("winner_id"), "verdict"
    ).withColumn("spread", F.lit(0))
    # Unusable rows need no match, so salt them to keep them from all landing in one task.
    salted = snapshots.withColumn(
        "spread", F.when(is_usable(dimension), 0).otherwise(F.hash("row_id"))
    )
    is_rejected = (F.col("row_id") == F.col("winner_id")) == (
        F.col("verdict") == "stale"
    )
    reason = (
        F.when(F.isnull(dimension.key), "null_key")
        .when(F.isnull(dimension.time_column), "bad_timestamp")
        .otherwise(F.col("verdict"))
    )
    join = lookup if may_be_skewed else plain_join
    joined = join(salted, rejections, [*keys, "spread"], "left", condition=is_rejected)
    return joined.select(*snapshots.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def get_rejection_candidates(
    snapshots: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Prefilter snapshots to a superset of ``get_rejected_rows``, with few false positives for large inputs."""
    rejections = changes.filter(F.col("verdict").isin(*_REJECTING_VERDICTS))
    flagged = flag_bloom_matches(
        snapshots, rejections, [dimension.key, "snapshot_date"], "_candidate"
    )
    return flagged.filter(F.col("_candidate") | ~is_usable(dimension)).drop(
        "_candidate"
    )


def get_latest_versions_before(history: DataFrame, snapshot_date: date) -> DataFrame:
    """Return each key's latest version as it was before ``snapshot_date``, for resuming ``classify_changes``."""
    cutoff = day_literal(snapshot_date)
    was_latest = (F.col("snapshot_date") < cutoff) & (
        F.isnull("superseded_in") | (F.col("superseded_in") >= cutoff)
    )
    return history.filter(was_latest).withColumn(
        "closed_in", F.when(F.col("closed_in") < cutoff, F.col("closed_in"))
    )


def with_previous_version(history: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous version, or null for its first version."""
    return history.withColumn(
        "previous", F.lag(F.struct(*columns)).over(version_window(key))
    )


def version_window(key: str) -> WindowSpec:
    """Return a window over a key's versions, oldest first. It stays small, with at most one row per snapshot."""
    return Window.partitionBy(key).orderBy("snapshot_date")


def get_version_events(changes: DataFrame, key: str) -> DataFrame:
    """Return one event each time a version opens or closes, with the ``snapshot_date`` that caused it.

    Opening events include their ``verdict``. ``current_rows`` is the change in the number of open versions,
    and ``duplicate_current_keys`` is the change in the number of keys with multiple open versions.
    """
    opening = F.struct("snapshot_date", F.lit(1).alias("current_rows"), "verdict")
    closing = F.struct(
        F.col("closed_in").alias("snapshot_date"),
        *literal_columns(current_rows=-1, verdict=None),
    )
    events = (
        changes.filter(is_version())
        .select(key, F.inline(F.array(opening, closing)))
        .dropna(subset="snapshot_date")
    )
    window = Window.partitionBy(key).orderBy("snapshot_date", "current_rows")
    open_count = F.sum("current_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicate_delta = (open_count > 1).cast("int") - (
        open_count - F.col("current_rows") > 1
    ).cast("int")
    return events.withColumn("duplicate_current_keys", duplicate_delta).drop(key)


def _date_array(dates: Sequence[date]) -> Column:
    return F.array(*map(day_literal, dates)).cast("array<date>")


def _events(
    snapshots: DataFrame,
    dimension: Dimension,
    stored: DataFrame | None,
    may_be_skewed: bool,
) -> DataFrame:
    """Build events per key and snapshot date, partitioned by key. ``kind`` is offered, stored or absent."""
    keys = [dimension.key, "snapshot_date"]

    def build_payload(df: DataFrame) -> Column:
        return F.struct(
            *(name for name in df.columns if name not in (*keys, *VERSION_COLUMNS))
        )

    incoming = snapshots.filter(F.isnotnull(dimension.key)).select(
        *keys,
        F.lit("offered").alias("kind"),
        build_payload(snapshots).alias("row"),
        F.lit(None).cast("string").alias("scd_hash"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
    )
    prior_events = []
    if stored is not None:
        existing = stored.select(
            *keys,
            F.lit("stored").alias("kind"),
            build_payload(stored).alias("row"),
            "scd_hash",
            "valid_from",
        )
        deleted = stored.filter(F.isnotnull("closed_in")).select(
            dimension.key,
            F.col("closed_in").alias("snapshot_date"),
            F.lit("absent").alias("kind"),
        )
        prior_events = [existing, deleted]
    if may_be_skewed:
        # A partial collect_list before the shuffle would only wrap each event in a single-element list.
        return union_by_name(
            [_winners(incoming, dimension), *prior_events]
        ).repartition(dimension.key)
    return _winners(
        union_by_name([incoming, *prior_events]).repartition(dimension.key), dimension
    )


def _winners(events: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate incoming events per key and snapshot, adding ``usable_rows``. Other events are already unique."""
    is_incoming = F.col("kind") == "offered"
    updated_at = F.col("row")[dimension.time_column]
    precedence = F.when(
        ~is_incoming | updated_at.isNotNull(), F.struct(updated_at, F.col("row.row_id"))
    )
    return events.groupBy(
        dimension.key, "snapshot_date", "kind", "scd_hash", "valid_from"
    ).agg(
        F.max_by("row", precedence).alias("row"),
        F.when(is_incoming, F.count(updated_at)).alias("usable_rows"),
    )


def _build_timelines(
    snapshots: DataFrame,
    dimension: Dimension,
    stored: DataFrame | None,
    may_be_skewed: bool = True,
) -> DataFrame:
    """Collect each key's ``events`` into an array, oldest first."""
    events = _events(snapshots, dimension, stored, may_be_skewed)
    fields = [field for field in events.schema if field.name != dimension.key]
    collected = F.collect_list(F.struct(*(field.name for field in fields)))

    def build_absent_event(snapshot_date: Column) -> Column:
        values = {"snapshot_date": snapshot_date, "kind": F.lit("absent")}
        return F.struct(
            *(
                values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in fields
            )
        )

    if dimension.close_missing:
        dates = _date_array(list_snapshot_dates(snapshots))
        collected = F.concat(
            collected,
            F.transform(
                F.array_except(dates, collected["snapshot_date"]), build_absent_event
            ),
        )
    return events.groupBy(dimension.key).agg(F.sort_array(collected).alias("events"))


def _fold_events(dimension: Dimension) -> Column:
    """Fold a key's ``events`` into steps, each with an ``event``, a ``verdict`` and an effective timestamp ``at``.

    Steps that open or close a version are prepended, so the first is always the current state.
    Steps that only reject rows have no timestamp and are appended.
    """
    latest = "get(steps, 0)"
    updated_at = f"event.row.{dimension.time_column}"
    # Only deletion handling requires snapshot_date to be a date. Otherwise any increasing number works.
    day_start = (
        "CAST(event.snapshot_date AS TIMESTAMP_NTZ)"
        if dimension.close_missing
        else "NULL"
    )
    detected_at = f"greatest({day_start}, {latest}.at)"
    is_unchanged = " AND ".join(
        f"event.row.{name} <=> {latest}.event.row.{name}" for name in dimension.tracked
    )

    def build_step(
        verdict: str, effective_at: str = "CAST(NULL AS TIMESTAMP_NTZ)"
    ) -> str:
        return f"named_struct('event', event, 'verdict', '{verdict}', 'at', {effective_at})"

    def prepend_step(verdict: str, effective_at: str) -> str:
        return f"array({build_step(verdict, effective_at)}) || steps"

    return F.expr(f"""
        aggregate(
            events,
            transform(filter(events, event -> event.usable_rows > 1), event -> {build_step("duplicate_key")}),
            (steps, event) -> CASE
                WHEN event.kind = 'stored' THEN {prepend_step("stored", "event.valid_from")}
                WHEN event.kind = 'absent' AND {latest}.verdict IN {_OPENING_VERDICTS}
                    THEN {prepend_step("deleted", detected_at)}
                WHEN event.row IS NULL THEN steps
                WHEN {latest}.at IS NULL THEN {prepend_step("new", updated_at)}
                WHEN {latest}.verdict = 'deleted' THEN {prepend_step("reopened", detected_at)}
                WHEN {is_unchanged} THEN steps
                WHEN {updated_at} < {latest}.at THEN steps || array({build_step("stale")})
                ELSE {prepend_step("changed", updated_at)}
            END
        )
    """)


def _explode_steps(
    timelines: DataFrame, dimension: Dimension, steps: Column
) -> DataFrame:
    return timelines.select(dimension.key, F.inline(steps)).selectExpr(
        dimension.key,
        "event.snapshot_date",
        "event.row.*",
        "event.scd_hash",
        "event.usable_rows",
        "verdict",
        "at AS valid_from",
    )
