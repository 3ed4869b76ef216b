"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder

Step = Callable[[DataFrame], DataFrame]

_transient_folder: ContextVar[str | None] = ContextVar("transient_folder", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{_get_checkpoint_root(spark)}/{_unique_name(prefix)}"


@contextmanager
def transient_steps(spark: SparkSession) -> Iterator[None]:
    """Store DataFrames materialized in this block in a temporary directory that is deleted on exit, even on failure.

    Intended for work that ends in a write, such as a micro-batch. A DataFrame materialized inside the
    block cannot be read after it exits. Paths from ``scratch_path`` are not affected.
    """
    checkpoint_root = Folder(spark, _get_checkpoint_root(spark))
    dir_name = _unique_name("transient")
    token = _transient_folder.set(f"{checkpoint_root.path}/{dir_name}")
    try:
        yield
    finally:
        _transient_folder.reset(token)
        checkpoint_root.delete(dir_name)


def materialize(frame: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, so it is computed only once.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. Parquet also enables
    column and partition pruning downstream and gives later joins accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(
        frame, _step_path(frame.sparkSession, "step"), *partition_by, **options
    )


def materialize_steps(
    state_df: DataFrame, steps: Iterable[Step]
) -> Iterator[DataFrame]:
    """Apply ``steps`` in sequence, starting from ``state_df``, and yield each materialized result.

    Once a result is written, the previous result and the step's intermediate data are deleted. The checkpoint
    directory therefore holds at most two results and one step's intermediate data, regardless of the step count.
    """
    spark = state_df.sparkSession
    loop_dir = Folder(spark, _step_path(spark, "loop"))
    for step_index, step in enumerate(steps):
        with transient_steps(spark):
            state_df = _write_and_read_back(
                step(state_df), f"{loop_dir.path}/{step_index}"
            )
        if step_index:
            loop_dir.delete(str(step_index - 1))
        yield state_df


def iterate_materialized(initial_df: DataFrame, step: Step) -> Iterator[DataFrame]:
    """Materialize and yield ``initial_df``, then each iteration of ``step``. Each write deletes the previous result."""
    return materialize_steps(initial_df, chain([lambda df: df], repeat(step)))


def list_partition_values(materialized_df: DataFrame) -> list[str]:
    """Return a materialized DataFrame's non-null partition values, sorted as strings, using only its file paths."""
    values = {
        file_path.split("/")[-2].partition("=")[2]
        for file_path in materialized_df.inputFiles()
    }
    return sorted(values - {"__HIVE_DEFAULT_PARTITION__"})


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(materialize, frame) for frame in frames)
    )


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _step_path(spark: SparkSession, prefix: str) -> str:
    return f"{_transient_folder.get() or _get_checkpoint_root(spark)}/{_unique_name(prefix)}"


def _write_and_read_back(
    frame: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    frame.write.options(**options).partitionBy(*partition_by).parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return materialized_df.select(*frame.columns) if partition_by else materialized_df
