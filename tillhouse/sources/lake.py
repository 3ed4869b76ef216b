"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A small versioned JSON manifest then lists the folders
that make up the table, and readers use the latest version. As a result, readers never see a partial
write, a job can overwrite the table it is reading, and job metadata (``notes``) is committed
together with the rows it describes. This module never deletes data.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import scratch_path

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "_partition"
_DEFAULT_PARTITION = "all"
# The Parquet v2 writer uses delta encoding for IDs and timestamps.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class TableManifest:
    """Metadata for written data: its schema, folders by partition value, and counts observed during the write."""

    schema: StructType
    partitions: Mapping[str, list[str]]
    counts: Mapping[str, int] = field(default_factory=dict)


class Lake:
    """A data lake that stores tables under ``<root>/<layer>/<name>``.

    Args:
        root: Root path of the lake. Defaults to a new folder under ``spark.checkpoint.dir``.
        gate: Pre-commit hook called with ``layer.name``. Raising an exception aborts the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        gate: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root or scratch_path(spark, "lake")
        self.gate = gate
        self.folder = Folder(spark, self.root)

    def table(self, layer: str, name: str) -> Table:
        """Return the table at its current version. It does not have to be published yet."""
        return Table(self, layer, name)

    def tables(self) -> list[Table]:
        """List all published tables."""
        candidates = (
            self.table(*versions_dir.split("/")[:2])
            for versions_dir in self.folder.matching("*/*/versions")
        )
        return [table for table in candidates if table.exists]

    def create_views(self) -> None:
        """Register each table's current version as a temporary view, such as ``gold_fct_orders``."""
        for table in self.tables():
            table.read().createOrReplaceTempView(f"{table.layer}_{table.name}")

    def unused_folders(self) -> list[str]:
        """List data folders that no table currently references, for a retention job to delete while no writer is active."""
        referenced = {
            path
            for table in self.tables()
            for paths in table.contents.partitions.values()
            for path in paths
        }
        unused = []
        for data_folder in self.folder.matching("*/*/data-*"):
            partition_folders = set(
                self.folder.matching(f"{data_folder}/{_PARTITION_COLUMN}=*")
            ) or {data_folder}
            unused += (
                sorted(partition_folders - referenced)
                if partition_folders & referenced
                else [data_folder]
            )
        return [f"{self.root}/{folder}" for folder in unused]

    def scan(
        self, manifest: TableManifest, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the data in a staged or published manifest, optionally limited to ``partitions``."""
        partition_values = manifest.partitions if partitions is None else partitions
        paths = [
            f"{self.root}/{folder}"
            for value in partition_values
            for folder in manifest.partitions.get(value, ())
        ]
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in manifest.schema)
            )
        return self.spark.read.schema(manifest.schema).parquet(*paths)


class Table:
    """A table snapshot, pinned to the version this instance loaded or last published.

    Publishing raises ``FileExistsError`` if another writer has committed since that version.
    """

    def __init__(self, lake: Lake, layer: str, name: str):
        self.lake = lake
        self.layer = layer
        self.name = name
        self._versions = f"{layer}/{name}/versions"
        latest = lake.folder.matching(f"{self._versions}/*.json", last=1)
        metadata = json.loads(lake.folder.read_text(latest[0])) if latest else {}
        self.version: int = metadata.get("version", 0)
        self.notes: dict[str, Any] = metadata.get("notes", {})
        self.contents = TableManifest(
            StructType.fromJson(metadata["schema"]) if metadata else StructType(),
            metadata.get("partitions", {}),
            metadata.get("counts", {}),
        )

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def exists(self) -> bool:
        """Whether the table has ever been published."""
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The sorted values of the partitions that contain data."""
        return sorted(self.contents.partitions)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(
                f"{self} has not been published under {self.lake.root}"
            )
        return self.lake.scan(self.contents, partitions)

    def stage(
        self,
        rows: DataFrame,
        *,
        partition: Column | None = None,
        rebalance: bool = False,
        counts: Mapping[str, Column] | None = None,
    ) -> TableManifest:
        """Write ``rows`` to a new data folder that is not visible to readers until published.

        Args:
            partition: Partition expression. It must be non-null and have low cardinality, such as a month.
            rebalance: Shuffle before writing to produce evenly sized files regardless of partition size.
            counts: Aggregates to observe during the write, in addition to the row count.
        """
        folder = f"{self.layer}/{self.name}/data-{uuid.uuid4().hex}"
        path = f"{self.lake.root}/{folder}"
        observation = Observation()
        aggregates = [
            expr.alias(name)
            for name, expr in {"row_count": F.count(F.lit(1)), **(counts or {})}.items()
        ]
        if partition is None:
            rows.observe(observation, *aggregates).write.options(
                **_PARQUET_WRITE_OPTIONS
            ).parquet(path)
            return TableManifest(
                rows.schema, {_DEFAULT_PARTITION: [folder]}, observation.get
            )
        df_with_partition = rows.withColumn(_PARTITION_COLUMN, partition)
        output_df = (
            df_with_partition.hint("rebalance", _PARTITION_COLUMN)
            if rebalance
            else df_with_partition
        )
        output_df.observe(observation, *aggregates).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).partitionBy(_PARTITION_COLUMN).parquet(path)
        subfolders = self.lake.folder.matching(f"{folder}/{_PARTITION_COLUMN}=*")
        return TableManifest(
            rows.schema,
            {subfolder.rpartition("=")[2]: [subfolder] for subfolder in subfolders},
            observation.get,
        )

    def publish(
        self,
        staged: TableManifest,
        *,
        replacing: Iterable[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Commit staged data, overwriting the partitions in ``replacing`` (all partitions by default).

        If existing rows are retained, columns can be added (they are null in those rows),
        but cannot be dropped or change type. ``notes`` are merged into the table's notes.
        """
        replaced_partitions = set(self.partitions if replacing is None else replacing)
        partitions = {
            value: paths
            for value, paths in self.contents.partitions.items()
            if value not in replaced_partitions
        }
        if partitions and (
            missing_columns := _column_signatures(self.contents.schema)
            - _column_signatures(staged.schema)
        ):
            raise ValueError(
                f"{self} keeps rows with columns that the new rows lack: {sorted(missing_columns)}"
            )
        for value, folders in staged.partitions.items():
            partitions[value] = [*partitions.get(value, ()), *folders]
        metadata = {
            "version": self.version + 1,
            "schema": staged.schema.jsonValue(),
            "partitions": partitions,
            "counts": staged.counts,
            "notes": {**self.notes, **(notes or {})},
        }
        if self.lake.gate:
            self.lake.gate(str(self))
        self.lake.folder.create(
            f"{self._versions}/{metadata['version']:012d}.json",
            json.dumps(metadata).encode(),
        )
        self.version, self.notes = metadata["version"], metadata["notes"]
        self.contents = TableManifest(staged.schema, partitions, staged.counts)
        log.info("published %s version %d: %s", self, self.version, dict(staged.counts))
        return self

    def overwrite(
        self,
        rows: DataFrame,
        *,
        counts: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Replace the table's rows and its schema."""
        return self.publish(self.stage(rows, counts=counts), notes=notes)

    def append(
        self,
        rows: DataFrame,
        *,
        partition: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Append rows, creating the table if it does not exist."""
        return self.publish(
            self.stage(rows, partition=partition), replacing=(), notes=notes
        )

    def compact(self) -> Table:
        """Compact each partition that appends have fragmented across multiple folders into evenly sized files."""
        fragmented_partitions = [
            value
            for value, folders in self.contents.partitions.items()
            if len(folders) > 1
        ]
        for value in fragmented_partitions:
            self.publish(
                self.stage(
                    self.read([value]).hint("rebalance"), partition=F.lit(value)
                ),
                replacing=[value],
            )
        return self


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}
