"""Daily balances from date intervals, without a range join to a calendar table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_balances(
    intervals: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Sum ``measures`` per group over the intervals active on each ``day`` of the period.

    An interval runs from ``start_day`` (inclusive) to ``end_day`` (exclusive), and is open-ended if
    ``end_day`` is null. Each emits a positive delta at its start and a negative delta at its end, so
    it costs two rows regardless of length. The window processes at most one row per group and day.
    Days before a group's first interval produce no rows.
    """
    start = F.greatest("start_day", F.lit(first_day))
    end = F.col("end_day")

    def build_delta(day: Column, sign: int) -> Column:
        return F.struct(
            day.alias("moved_on"),
            *((F.col(name) * sign).alias(name) for name in measures)
        )

    deltas = (
        intervals.filter(F.isnotnull("start_day") & (end.isNull() | (start < end)))
        .select(
            *group_cols, F.inline(F.array(build_delta(start, 1), build_delta(end, -1)))
        )
        .filter(F.col("moved_on") <= last_day)
        .groupBy(*group_cols, "moved_on")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    window = Window.partitionBy(*group_cols).orderBy("moved_on")
    valid_through = F.coalesce(
        F.date_sub(F.lead("moved_on").over(window), 1), F.lit(last_day)
    )
    balances = deltas.withColumns(
        {
            "holds_through": valid_through,
            **{name: F.sum(name).over(window) for name in measures},
        }
    )
    return balances.select(
        F.explode(F.sequence("moved_on", "holds_through")).alias("day"),
        *group_cols,
        *measures
    )
