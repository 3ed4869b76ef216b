import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import collect_row_counts
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import iterate_materialized, materialize, scratch_path


def collect_ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_unpublished_table_cannot_be_read(spark, lake):
    table = lake.table("gold", "numbers")
    table.stage(spark.range(3))
    assert not table.exists and lake.tables() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_replaces_rows_and_schema_while_reading_same_table(spark, lake):
    table = lake.table("gold", "numbers").overwrite(spark.range(3))
    original_df = table.read()
    table.overwrite(
        original_df.select(F.col("id").cast("string").alias("text")),
        counts={"top": F.max("text")},
    )
    reopened = lake.table("gold", "numbers")
    assert collect_row_counts(reopened.read()).keys() == {("0",), ("1",), ("2",)}
    assert reopened.contents.counts == {"row_count": 3, "top": "2"}
    assert collect_row_counts(original_df) == collect_row_counts(spark.range(3))


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("gold", "numbers").overwrite(spark.range(3))
    with pytest.raises(Exception, match="row 70 is bad"):
        table.overwrite(
            spark.range(100).filter(
                F.assert_true(F.col("id") != 70, "row 70 is bad").isNull()
            )
        )
    assert collect_ids(lake.table("gold", "numbers")) == [0, 1, 2]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 30_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    table = lake.table("gold", "numbers").overwrite(df)
    assert table.contents.counts == {"row_count": 30_000}
    assert collect_ids(table) == list(range(30_000))


def test_second_concurrent_writer_is_rejected(spark, lake):
    first_writer = lake.table("gold", "numbers")
    second_writer = lake.table("gold", "numbers")
    first_writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(spark.range(2))
    assert collect_ids(lake.table("gold", "numbers")) == [0]


def test_pre_publish_hook_can_abort_commit(spark, lake):
    def reject_commit(table_name: str) -> None:
        raise PermissionError(table_name)

    with pytest.raises(PermissionError, match="gold.numbers"):
        Lake(spark, lake.root, gate=reject_commit).table("gold", "numbers").overwrite(
            spark.range(1)
        )
    assert not lake.table("gold", "numbers").exists


def test_partition_overwrite_preserves_other_partition_files(spark, lake):
    table = lake.table("gold", "numbers").append(
        spark.range(6), partition=F.col("id") % 2, notes={"first": 1}
    )
    even_files = table.read(["0"]).inputFiles()
    table.publish(
        table.stage(spark.range(7, 8), partition=F.col("id") % 2),
        replacing=["1"],
        notes={"second": 2},
    )
    assert collect_ids(table) == [0, 2, 4, 7]
    assert set(even_files) < set(table.read().inputFiles())
    assert lake.table("gold", "numbers").notes == {"first": 1, "second": 2}


def test_append_allows_new_columns_and_rejects_missing_columns(spark, lake):
    table = lake.table("gold", "numbers").append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("note", F.lit("new")))
    assert collect_row_counts(table.read()).keys() == {(0, None), (1, "new")}
    with pytest.raises(ValueError, match="note"):
        table.append(spark.range(2, 3))


def test_compaction_merges_files_and_preserves_rows_and_metadata(spark, lake):
    table = lake.table("gold", "numbers")
    for start in (0, 4, 8):
        table.append(
            spark.range(start, start + 4),
            partition=F.col("id") % 2,
            notes={"start": start},
        )
    table.compact()
    assert (collect_ids(table), table.notes) == (list(range(12)), {"start": 8})
    assert [
        len(table.read([partition]).inputFiles()) for partition in table.partitions
    ] == [1, 1]


def test_deleting_unused_folders_leaves_exactly_the_referenced_files(spark, lake):
    unpartitioned = lake.table("silver", "whole").overwrite(spark.range(2))
    lake.table("gold", "promoted").publish(unpartitioned.contents)
    unpartitioned.overwrite(spark.range(3)).overwrite(spark.range(4))
    partitioned = lake.table("gold", "parted").append(
        spark.range(4), partition=F.col("id") % 2
    )
    partitioned.publish(
        partitioned.stage(spark.range(1), partition=F.col("id")), replacing=["0"]
    )
    lake.table("gold", "abandoned").stage(spark.range(1))

    for folder in lake.unused_folders():
        shutil.rmtree(folder)
    referenced_files = {
        file for table in lake.tables() for file in table.read().inputFiles()
    }
    assert {
        f"file://{file}" for file in Path(lake.root).rglob("*.parquet")
    } == referenced_files
    assert [collect_ids(table) for table in lake.tables()] == [
        [0, 1, 3],
        [0, 1],
        [0, 1, 2, 3],
    ]


def test_published_tables_are_queryable_as_sql_views(spark, lake):
    lake.table("silver", "few").overwrite(spark.range(2))
    lake.table("gold", "none").append(spark.range(0), partition=F.col("id"))
    lake.create_views()
    assert (
        spark.sql(
            "SELECT id FROM silver_few UNION ALL SELECT id FROM gold_none"
        ).count()
        == 2
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_iterate_materialized_retains_only_latest_state(spark):
    states = iterate_materialized(
        spark.range(3), lambda state: state.selectExpr("2 * id AS id")
    )
    first_files = next(states).inputFiles()
    second_state = next(states)
    assert sorted(row.id for row in second_state.collect()) == [0, 2, 4]
    assert first_files and not any(
        Path(file.removeprefix("file://")).exists() for file in first_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
