"""Point-in-time join of events to an SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.operators.scd2 import version_window


def asof_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_time: str,
    columns: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the version of its key that was valid at ``event_time``.

    For the join, each version covers the interval up to the next version's start, and a key's first
    version also covers earlier and null timestamps. An event with a known key therefore joins to exactly
    one row, and a single join yields all added columns without dropping or duplicating events. Each
    event is compared only with its own key's versions, of which there is at most one per snapshot.

    Adds:
        match_status: unknown_key, no_date, before_first_version, after_deletion or matched.
        in_force: Struct of ``valid_from`` and ``columns`` for the valid version; null unless matched.
        earliest, current: The same struct for the key's first and current versions.
    """
    window = version_window(key)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_struct = F.struct("valid_from", *columns)
    intervals = history.select(
        key,
        version_struct.alias("in_force"),
        F.first(version_struct).over(unbounded_window).alias("earliest"),
        F.last(F.when(F.col("is_current"), version_struct))
        .over(unbounded_window)
        .alias("current"),
        (F.row_number().over(window) == 1).alias("_is_first"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.lead("valid_from").over(window).alias("_next_from"),
    )
    ts = F.col(event_time)
    null_or_early = ts.isNull() | (ts < F.col("_from"))
    condition = F.when(null_or_early, F.col("_is_first")).otherwise(
        F.isnull("_next_from") | (ts < F.col("_next_from"))
    )
    status = (
        F.when(F.isnull("_is_first"), "unknown_key")
        .when(ts.isNull(), "no_date")
        .when(null_or_early, "before_first_version")
        .when(ts >= F.col("_to"), "after_deletion")
        .otherwise("matched")
    )
    return lookup(
        events, intervals, key, condition=condition, keys_from=keys_from
    ).select(
        *events.columns,
        status.alias("match_status"),
        F.when(status == "matched", F.col("in_force")).alias("in_force"),
        "earliest",
        "current",
    )
