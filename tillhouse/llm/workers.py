"""Session setup for operators that run Python code on the executors."""

import io
import zipfile
from functools import lru_cache
from importlib import resources
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import scratch_path

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@lru_cache(maxsize=16)
def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in Python workers and cap the Arrow batch size unless already configured.

    Batches are kept small because each is copied several times off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the library source and distribute it to the executors, unless it was already submitted as an archive."""
    package_root = resources.files("tillhouse")
    if not isinstance(package_root, Path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_root.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_root.parent).as_posix(),
                source_file.read_bytes(),
            )
    directory, _, filename = f"{scratch_path(spark, 'library')}.zip".rpartition("/")
    Folder(spark, directory).create(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{directory}/{filename}")
