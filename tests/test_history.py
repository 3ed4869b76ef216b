"""SCD Type 2 tests: individual rules, then random snapshots compared with a row-by-row reference implementation."""

import random
from collections import namedtuple
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_row_counts
from tillhouse.operators import scd2
from tillhouse.operators.asof import asof_join
from tillhouse.plans.history import StoredHistory
from tillhouse.quality.layers import audit_history
from tillhouse.sources.lake import Lake

PEOPLE = scd2.Dimension("people", "id", ("first", "last"))
SCHEMA = "row_id bigint, id bigint, snapshot_date date, updated_at timestamp_ntz, first string, last string"
Record = namedtuple("Record", "row_id id snapshot_date updated_at first last")


def day_to_timestamp(day: int | None) -> datetime | None:
    return day and datetime(2026, 1, day)


def records(rows) -> list[Record]:
    """Build records from (key, snapshot day, update day, first, last) tuples, assigning sequential row IDs."""
    return [
        Record(
            row_id,
            key,
            day_to_timestamp(day).date(),
            day_to_timestamp(update_day),
            *names,
        )
        for row_id, (key, day, update_day, *names) in enumerate(rows)
    ]


def generate_random_records(seed: int) -> list[Record]:
    choice = random.Random(seed).choice
    return records(
        (
            key,
            day,
            choice([None, 1, day - 3, day, day, day + 4]),
            choice(["a", "a", None]),
            choice("bbc"),
        )
        for day in (4, 8, 12, 16, 20)
        for key in (None, *range(150))
        for _ in range(choice([0, 1, 1, 1, 2]))
    )


@dataclass
class Version:
    opener: Record
    valid_from: datetime
    valid_to: datetime | None = None
    closed_by: str | None = None


class ReferenceScd2:
    """Pure-Python SCD2 implementation that computes the expected versions and rejection reasons row by row."""

    def __init__(self, rows: list[Record], close_missing: bool):
        self.versions = []
        self.reasons = {}
        self._latest = {}
        for snapshot_date in sorted({row.snapshot_date for row in rows}):
            snapshot = [row for row in rows if row.snapshot_date == snapshot_date]
            for record in self._winners(snapshot):
                self._offer(record)
            for key in self._latest.keys() - {row.id for row in snapshot}:
                if close_missing and not (latest := self._latest[key]).closed_by:
                    latest.valid_to, latest.closed_by = (
                        max(day_to_timestamp(snapshot_date.day), latest.valid_from),
                        "deletion",
                    )

    def _winners(self, snapshot: list[Record]) -> list[Record]:
        latest_by_key = {}
        for row in sorted(
            snapshot,
            key=lambda row: (row.updated_at or datetime.min, row.row_id),
            reverse=True,
        ):
            if row.id is None:
                self.reasons[row.row_id] = "null_key"
            elif row.updated_at is None:
                self.reasons[row.row_id] = "bad_timestamp"
            elif latest_by_key.setdefault(row.id, row) != row:
                self.reasons[row.row_id] = "duplicate_key"
        return list(latest_by_key.values())

    def _offer(self, row: Record) -> None:
        latest = self._latest.get(row.id)
        valid_from = row.updated_at
        if latest and latest.closed_by:
            valid_from = max(day_to_timestamp(row.snapshot_date.day), latest.valid_to)
        elif latest and (row.first, row.last) == (
            latest.opener.first,
            latest.opener.last,
        ):
            return
        elif latest and valid_from < latest.valid_from:
            self.reasons[row.row_id] = "stale"
            return
        elif latest:
            latest.valid_to, latest.closed_by = valid_from, "change"
        self._latest[row.id] = Version(row, valid_from)
        self.versions.append(self._latest[row.id])


def assert_matches_reference(history: StoredHistory, rows: list[Record]) -> None:
    reference = ReferenceScd2(rows, history.dimension.close_missing)
    assert_same_rows(
        history.versions()
        .select("row_id", "valid_from", "valid_to", "is_current", "closed_by")
        .collect(),
        (
            (v.opener.row_id, v.valid_from, v.valid_to, not v.closed_by, v.closed_by)
            for v in reference.versions
        ),
    )
    assert_same_rows(
        history.rejects.read().select("row_id", "reason").collect(),
        reference.reasons.items(),
    )


# Each case covers one key: input rows as (snapshot day, update day, first, last), expected versions as (from, to).
CASES = {
    "a change closes at the source's time": (
        [(10, 1, "a", "b"), (20, 15, "a", "c")],
        [(1, 15), (15, None)],
    ),
    "a new edit time alone is no change": (
        [(10, 1, "a", "b"), (20, 15, "a", "b")],
        [(1, None)],
    ),
    "an absent key stays open": ([(10, 1, "a", "b")], [(1, None)]),
    "a value moving to the next column": (
        [(10, 1, "a", None), (20, 2, None, "a")],
        [(1, 2), (2, None)],
    ),
    "text moving across a separator": (
        [(10, 1, "a||b", "c"), (20, 2, "a", "b||c")],
        [(1, 2), (2, None)],
    ),
    "empty text is not null": (
        [(10, 1, "", "b"), (20, 2, None, "b")],
        [(1, 2), (2, None)],
    ),
    "an equal edit time leaves a zero-length version": (
        [(10, 5, "a", "b"), (20, 5, "a", "c")],
        [(5, 5), (5, None)],
    ),
    "an older state is stale": ([(10, 5, "a", "b"), (20, 4, "a", "c")], [(5, None)]),
    "an unreadable time is rejected": (
        [(10, 5, "a", "b"), (20, None, "a", "c")],
        [(5, None)],
    ),
    "the latest edit in a snapshot wins": (
        [(10, 7, "a", "b"), (10, 6, "a", "c")],
        [(7, None)],
    ),
}


@pytest.fixture(scope="module")
def case_history(spark):
    rows = [
        (key, *row)
        for key, (case_rows, _) in enumerate(CASES.values())
        for row in case_rows
    ]
    return scd2.versions(
        scd2.classify_changes(create_df(spark, SCHEMA, records(rows)), PEOPLE)
    )


@pytest.fixture(scope="module")
def case_versions(case_history):
    return case_history.orderBy("id", "snapshot_date").collect()


@pytest.mark.parametrize(("key", "case"), list(enumerate(CASES)), ids=CASES)
def test_scd2_rule(case_versions, key, case):
    actual = [
        (row.valid_from, row.valid_to, row.is_current)
        for row in case_versions
        if row.id == key
    ]
    assert actual == [
        (day_to_timestamp(start), day_to_timestamp(end), end is None)
        for start, end in CASES[case][1]
    ]


def test_scd_hash_concatenates_non_null_tracked_values(case_versions):
    for row in case_versions:
        hash_input = "||".join(
            value for value in (row.first, row.last) if value is not None
        )
        assert row.scd_hash == sha256(hash_input.encode()).hexdigest()


def test_audit_passes_valid_history_and_fails_unclosed_versions(case_history):
    valid_audit = audit_history(case_history, PEOPLE).first()
    assert (
        valid_audit.passed,
        valid_audit.zero_length_versions,
        valid_audit.changes_with_same_hash,
    ) == (True, 1, 2)
    unclosed = case_history.withColumns(
        {"is_current": F.lit(True), "valid_to": F.lit(None).cast("timestamp_ntz")}
    )
    unclosed_audit = audit_history(unclosed, PEOPLE).first()
    assert (
        unclosed_audit.passed,
        unclosed_audit.duplicate_current_keys,
        unclosed_audit.overlapping_versions,
    ) == (False, 5, 5)


@pytest.mark.parametrize("close_missing", [False, True])
def test_incremental_merge_and_backfill_match_reference(spark, lake, close_missing):
    rows = generate_random_records(seed=close_missing)
    snapshots = create_df(spark, SCHEMA, rows)
    history = StoredHistory(lake, replace(PEOPLE, close_missing=close_missing))
    first, second, skipped, fourth, fifth = scd2.list_snapshot_dates(snapshots)
    for snapshot_dates in ([first, second], [fourth], [fifth]):
        history.merge(snapshots, snapshot_dates)
    assert_matches_reference(history, [row for row in rows if row[2] != skipped])

    with pytest.raises(ValueError, match="needs the later ones again"):
        history.merge(snapshots, [skipped])
    version = history.merge(snapshots).version
    assert_matches_reference(history, rows)
    assert history.merge(snapshots).version == version
    last_entry = history.merge_log().orderBy(F.desc("snapshot_date")).first()
    assert last_entry.total_versions == history.versions().count()
    assert last_entry.current_rows == history.current().count()


def test_new_tracked_column_evolves_schema_without_rewriting_closed_versions(
    spark, lake
):
    snapshots = create_df(
        spark,
        SCHEMA,
        records([(1, 10, 1, "a", "x"), (1, 11, 2, "b", "x"), (1, 12, 3, "b", "x")]),
    )
    initial_dates = [date(2026, 1, 10), date(2026, 1, 11)]
    initial_table = StoredHistory(lake, replace(PEOPLE, tracked=("first",))).merge(
        snapshots.drop("last"), initial_dates
    )
    closed_files = initial_table.read(["2026-01-11"]).inputFiles()
    evolved_df = StoredHistory(lake, PEOPLE).merge(snapshots).read()
    expected = [
        ("a", None, day_to_timestamp(2)),
        ("b", None, day_to_timestamp(3)),
        ("b", "x", None),
    ]
    assert_same_rows(evolved_df.select("first", "last", "valid_to").collect(), expected)
    assert closed_files and set(closed_files) < set(evolved_df.inputFiles())


def test_asof_join_matches_version_valid_at_event_time(shuffling_spark):
    # Key 1: "a" from day 2, a zero-length "b", "c" from day 5, deleted on day 13 and reinserted as "d" on day 14.
    rows = [
        (1, 10, 2, "a", ""),
        (1, 11, 5, "b", ""),
        (1, 12, 5, "c", ""),
        (2, 13, 1, "z", ""),
        (1, 14, 6, "d", ""),
    ]
    snapshots = create_df(shuffling_spark, SCHEMA, records(rows))
    history = scd2.versions(
        scd2.classify_changes(snapshots, replace(PEOPLE, close_missing=True))
    )
    expected = [
        (1, day_to_timestamp(1), "before_first_version", None, "a", "d"),
        (1, day_to_timestamp(2), "matched", "a", "a", "d"),
        (1, day_to_timestamp(5), "matched", "c", "a", "d"),
        (1, day_to_timestamp(5), "matched", "c", "a", "d"),
        (1, day_to_timestamp(13), "after_deletion", None, "a", "d"),
        (1, day_to_timestamp(14), "matched", "d", "a", "d"),
        (1, None, "no_date", None, "a", "d"),
        (2, day_to_timestamp(20), "after_deletion", None, "z", None),
        (3, day_to_timestamp(5), "unknown_key", None, None, None),
        (None, None, "unknown_key", None, None, None),
    ]
    events = create_df(shuffling_spark, "id bigint, time timestamp_ntz", expected)
    joined = asof_join(events, history, "id", "time", ["first"])
    actual = joined.select(
        "id",
        "time",
        "match_status",
        "in_force.first",
        "earliest.first",
        "current.first",
    )
    assert_same_rows(actual.collect(), expected)


def test_merge_and_asof_join_match_reference_over_year_of_snapshots(
    shuffling_spark, tmp_path
):
    choice = random.Random(3).choice
    snapshot_times = [datetime(2025, 1, 1) + timedelta(days) for days in range(365)]
    rows = [
        Record(
            row_id,
            key,
            snapshot_time.date(),
            snapshot_time - timedelta(hours=choice([1, 1, 1, 60])),
            choice("ab"[: 1 + key % 2]),
            choice("cccd"),
        )
        for row_id, (snapshot_time, key) in enumerate(product(snapshot_times, range(6)))
    ]
    snapshots = create_df(shuffling_spark, SCHEMA, rows)
    history = StoredHistory(Lake(shuffling_spark, str(tmp_path)), PEOPLE)
    history.merge(
        snapshots, [snapshot_time.date() for snapshot_time in snapshot_times[:-1]]
    )
    assert history.merge(snapshots).contents.counts["row_count"] <= 12
    assert_matches_reference(history, rows)
    assert collect_row_counts(
        history.merge_log(), "rows_read", "current_rows", "duplicate_current_keys"
    ) == {(6, 6, 0): 365}

    versions = ReferenceScd2(rows, close_missing=False).versions
    expected = [
        (
            key,
            event_time,
            [
                v.opener.row_id
                for v in versions
                if v.opener.id == key and v.valid_from <= event_time
            ][-1],
        )
        for key, event_time in product(range(6), snapshot_times[::7])
    ]
    events = create_df(shuffling_spark, "id bigint, time timestamp_ntz", expected)
    joined = asof_join(events, history.versions(), "id", "time", ["row_id"])
    assert_same_rows(joined.select("id", "time", "in_force.row_id").collect(), expected)


def test_merge_deduplicates_hot_key_within_snapshot(shuffling_spark, tmp_path):
    rows = records(
        [(1, 10, 1, "a", "b")] * 12_000
        + [(None, 10, 1, "a", "b"), (2, 10, 1, "a", "b")]
    )
    history = StoredHistory(Lake(shuffling_spark, str(tmp_path)), PEOPLE)
    history.merge(create_df(shuffling_spark, SCHEMA, rows))
    assert_matches_reference(history, rows)


def test_version_events_count_duplicate_key_while_two_versions_are_open(spark):
    versions = [
        (1, date(2026, 1, 1), date(2026, 1, 3), "new"),
        (1, date(2026, 1, 2), None, "changed"),
    ]
    classified = create_df(
        spark, "id bigint, snapshot_date date, closed_in date, verdict string", versions
    )
    events = scd2.get_version_events(classified, "id").orderBy("snapshot_date")
    assert [
        (row.current_rows, row.duplicate_current_keys) for row in events.collect()
    ] == [(1, 0), (1, 1), (-1, -1)]
