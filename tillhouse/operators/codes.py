"""Keeping repetitive texts out of a shuffle, where each row spells out all of its values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import is_broadcastable
from tillhouse.sources.scratch import Step, materialize

# This many combinations make a broadcast of some tens of megabytes.
_MAX_CODES = 100_000
_CODE, _VALUES = "_code", "_values"


def apply_with_dictionary_encoding(
    rows: DataFrame, columns: Sequence[str], step: Step
) -> DataFrame:
    """The rows of ``step(rows)``, with one number standing in for ``columns`` while the step runs.

    A short job lists the combinations of their values. If those are too many to broadcast, or the rows too
    few to be worth it, the step gets the rows as they are.

    Args:
        rows: Are read twice, so they should come from a stored table.
        step: Keeps the columns that it is given, may add others after them, and uses none of ``columns``.
    """
    if is_broadcastable(rows):
        return step(rows)
    values = F.struct(*columns)
    combinations = rows.select(values.alias(_VALUES)).distinct()
    codes = materialize(combinations.withColumn(_CODE, F.monotonically_increasing_id()))
    if codes.count() > _MAX_CODES:
        return step(rows)
    # Within a struct, null equals null.
    result = step(
        rows.join(F.broadcast(codes), values == F.col(_VALUES), "left").drop(
            _VALUES, *columns
        )
    )
    added = [name for name in result.columns if name not in (*rows.columns, _CODE)]
    return (
        result.join(F.broadcast(codes), _CODE, "left")
        .select("*", f"{_VALUES}.*")
        .select(*rows.columns, *added)
    )
