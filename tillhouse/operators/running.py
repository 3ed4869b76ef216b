"""Exact running totals and ranks over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_safe_add
from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.scratch import materialize

_SLICE = "_slice"
_SLICE_OFFSET = "_carried"


def add_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each expression in ``totals``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned and
    summed within each partition, then offset by the group's total from preceding partitions.
    A running total of 1 gives a rank. ``order`` must have no ties within a group.
    """
    # Range boundaries are resampled on each evaluation, so materialize to keep the partition ids stable.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(_SLICE, F.spark_partition_id())
    )
    subtotals = partitioned.groupBy(*group, _SLICE).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    preceding = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = F.struct(
        *(F.sum(name).over(preceding).alias(name) for name in totals)
    )
    offsets = subtotals.select(
        *group,
        _SLICE,
        F.when(F.count("*").over(preceding) > 0, prefix_sums).alias(_SLICE_OFFSET)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    broadcast_offsets = F.broadcast(offsets.filter(F.isnotnull(_SLICE_OFFSET)))

    window = (
        Window.partitionBy(*group, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        name: null_safe_add(F.sum(value).over(window), F.col(_SLICE_OFFSET)[name])
        for name, value in totals.items()
    }
    return (
        null_safe_join(partitioned, broadcast_offsets, [*group, _SLICE], "left")
        .withColumns(running)
        .drop(_SLICE, _SLICE_OFFSET)
    )
