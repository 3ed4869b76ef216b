"""Keyed upserts into a published table, with cost proportional to the batch rather than the table size.

The table is range-partitioned on its first key, and each partition is labeled with its lower bound.
The affected partitions can therefore be derived from the batch alone, and all others are pruned. New range
boundaries are sampled from the batch by key hash, which also avoids scanning the existing rows.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.lake import Table
from tillhouse.sources.scratch import materialize, transient_steps

_MIN_LONG = -(2**63)
# Target size of a new range, as a fraction of the rows merged so far, clamped to the limits below.
_RANGE_SHARE = 1 / 64
_MIN_RANGE_ROWS, _MAX_RANGE_ROWS = 200, 1_000_000


def sum_merge_rules(*columns: str) -> dict[str, str]:
    """Return merge rules that add the existing and incoming values, ignoring nulls as ``sum`` does."""
    return {
        name: f"coalesce(old.{name} + new.{name}, old.{name}, new.{name})"
        for name in columns
    }


def replace_merge_rules(condition: str, *columns: str) -> dict[str, str]:
    """Return merge rules that take the incoming values, including nulls, when a SQL condition is true."""
    return {name: f"if({condition}, new.{name}, old.{name})" for name in columns}


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. The first key must be an integer or a date, and should increase over time.

    Attributes:
        rules: SQL expression per column over the aliases ``old`` and ``new``, as in the ``SET`` clause of a
            ``MERGE``. A missing side is all null. Columns without a rule take ``new`` when that row is present.
        nullable_keys: Whether key columns may be null, in which case the join uses null-safe equality.
    """

    table: Table
    keys: Sequence[str]
    rules: Mapping[str, str] = field(default_factory=dict)
    nullable_keys: bool = False

    def stored_near(self, df: DataFrame) -> DataFrame:
        """Read the range partitions that cover the first-key values in ``df``."""
        range_starts = (
            df.select(_find_range_start(self._position(df), self.table.partitions))
            .distinct()
            .collect()
        )
        return self.table.read(str(start) for (start,) in range_starts)

    def upsert(
        self, updates: DataFrame, *, notes: Mapping[str, Any] | None = None
    ) -> Table:
        """Atomically upsert ``updates``, which must have one row per key."""
        with transient_steps(updates.sparkSession):
            return self._rewrite_ranges(
                materialize(updates, compression="zstd"), notes or {}
            )

    def _rewrite_ranges(self, updates: DataFrame, notes: Mapping[str, Any]) -> Table:
        rows_merged = self.table.notes.get("rows_merged", 0) + updates.count()
        rows_per_range = min(
            max(int(rows_merged * _RANGE_SHARE), _MIN_RANGE_ROWS), _MAX_RANGE_ROWS
        )
        range_key = self._position(updates)
        new_start = F.when(
            F.xxhash64(*self.keys) < _MIN_LONG + 2**64 // rows_per_range, range_key
        )
        start_pairs = (
            updates.select(
                _find_range_start(range_key, self.table.partitions), new_start
            )
            .distinct()
            .collect()
        )

        affected_partitions = {str(start) for start, _ in start_pairs}.intersection(
            self.table.partitions
        )
        merged = (
            self._merge(self.table.read(affected_partitions), updates)
            if affected_partitions
            else updates
        )
        range_starts = (
            start for pair in start_pairs for start in pair if start is not None
        )
        staged = self.table.stage(
            merged, partition=_find_range_start(range_key, range_starts), rebalance=True
        )
        return self.table.publish(
            staged,
            replacing=affected_partitions,
            notes={**notes, "rows_merged": rows_merged},
        )

    def _position(self, df: DataFrame) -> Column:
        """Return the first key as a number, mapping null to the minimum value."""
        key = self.keys[0]
        return F.coalesce(
            F.unix_date(key) if (key, "date") in df.dtypes else F.col(key),
            F.lit(_MIN_LONG),
        )

    def _merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Full outer join on the keys and apply the merge rules. The result has the columns of ``updates``."""
        equality_op = "<=>" if self.nullable_keys else "="
        join_condition = F.expr(
            " AND ".join(f"old.{key} {equality_op} new.{key}" for key in self.keys)
        )
        incoming = updates.withColumn("_is_present", F.lit(True))
        joined = existing.alias("old").join(
            incoming.alias("new"), join_condition, "full"
        )
        merge_exprs = replace_merge_rules("new._is_present", *updates.columns) | dict(
            self.rules
        )
        return joined.selectExpr(
            *(
                f"CAST({merge_exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in updates.dtypes
            )
        )


def _find_range_start(range_key: Column, range_starts: Iterable[int | str]) -> Column:
    """Binary search ``range_starts`` for the largest value less than or equal to ``range_key``."""
    sorted_starts = sorted({_MIN_LONG, *map(int, range_starts)})
    starts_array = F.from_json(F.lit(json.dumps(sorted_starts)), "array<bigint>")

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, index + step) <= range_key, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(sorted_starts).bit_length()))]
    return F.get(starts_array, F.aggregate(F.lit(steps), F.lit(0), advance_index))
