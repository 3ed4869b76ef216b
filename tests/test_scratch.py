"""Tests that intermediate results are deleted when their scope exits and all other data is preserved."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import collect_row_counts, create_session_with_checkpoint_dir
from tillhouse.sources.scratch import (
    materialize,
    materialize_all,
    scratch_path,
    materialize_steps,
    transient_steps,
)


@pytest.fixture
def session(spark, tmp_path):
    return create_session_with_checkpoint_dir(spark, tmp_path)


def count_tables(folder: Path) -> int:
    return len(list(folder.rglob("_SUCCESS")))


def test_scope_deletes_own_intermediates_across_threads(session, tmp_path):
    before_df = materialize(session.range(1))
    with transient_steps(session):
        intermediate_dfs = [
            materialize(session.range(2)),
            *materialize_all(session.range(3), session.range(4)),
        ]
        intermediate_dfs[-1].write.parquet(
            result_path := scratch_path(session, "result")
        )
        assert count_tables(tmp_path) == 5
    after_df = materialize(session.range(5))
    assert count_tables(tmp_path) == 3
    assert [
        df.count() for df in (before_df, session.read.parquet(result_path), after_df)
    ] == [1, 4, 5]


def test_failed_scope_deletes_own_intermediates_and_preserves_outer_scope(
    session, tmp_path
):
    with transient_steps(session):
        outer_df = materialize(session.range(2))
        with pytest.raises(OSError, match="stopped"), transient_steps(session):
            materialize(outer_df)
            raise OSError("stopped")
        assert (outer_df.count(), count_tables(tmp_path)) == (2, 1)
    assert not list(tmp_path.iterdir())


def test_materialize_steps_retains_only_input_and_latest_result(session, tmp_path):
    def double_ids(df: DataFrame) -> DataFrame:
        return materialize(df).withColumn("id", 2 * F.col("id"))

    input_df = materialize(session.range(1, 3))
    for step, result_df in enumerate(materialize_steps(input_df, [double_ids] * 3), 1):
        assert collect_row_counts(result_df) == {(2**step,): 1, (2 * 2**step,): 1}
        assert count_tables(tmp_path) == 2
    assert collect_row_counts(input_df) == {(1,): 1, (2,): 1}
