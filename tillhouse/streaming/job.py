"""Shared infrastructure for streaming jobs: file sources, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import is_in_dates, month_label
from tillhouse.operators.frames import collect_distinct_periods
from tillhouse.operators.upsert import KeyedTable
from tillhouse.plans.history import PRODUCT_HISTORY, StoredHistory
from tillhouse.sources.catalog import register_views
from tillhouse.sources.files import Folder
from tillhouse.sources.lake import Lake, Table
from tillhouse.sources.scratch import transient_steps


@dataclass(frozen=True)
class MicroBatchWriter:
    """Idempotent writer for one micro-batch.

    Spark may replay the last batch after a restart. Each table records its latest batch id in the
    same commit as the data, so a table that has already committed this batch is skipped.
    """

    query: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        """Commit metadata that marks this batch as written to a table."""
        return {f"{self.query}.batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.notes.get(f"{self.query}.batch", -1) >= self.number

    def append(
        self, table: Table, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to the table idempotently and return the staged copy for downstream use."""
        staged = table.stage(df, partition=partition)
        if not self.is_in(table):
            table.publish(staged, replacing=(), notes=self.notes)
        return table.lake.scan(staged)

    def upsert(self, target: KeyedTable, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` into the target unless it has already committed this batch."""
        if not self.is_in(target.table):
            target.upsert(changes_df, notes=self.notes)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<inbox>/<feed>`` into lake tables.

    Checkpoints are also stored in the lake, so a new instance with the same paths resumes the job.

    Args:
        max_files_per_batch: Rate limit that spreads a backlog over several batches. Files are processed oldest first.
    """

    name: ClassVar[str]
    feeds: ClassVar[Mapping[str, str]]

    def __init__(self, lake: Lake, inbox: str, max_files_per_batch: int | None = None):
        self.spark = lake.spark
        self.lake = lake
        self.inbox = inbox
        self._max_files_per_batch = max_files_per_batch

    def feed(self, feed_name: str) -> DataFrame:
        """Read one of ``feeds`` as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(self.feeds[feed_name])
        if self._max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._max_files_per_batch)
        return reader.parquet(f"{self.inbox}/{feed_name}")

    def rows(self) -> DataFrame:
        """Return the input stream whose batches are passed to ``process``. Defaults to the job's only feed."""
        (feed_name,) = self.feeds
        return self.feed(feed_name)

    @abstractmethod
    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        """Apply one micro-batch to the job's tables. Materialized intermediate results are deleted afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def finish(self) -> None:
        """Flush any output that is still waiting for more input, once the feeds have ended."""

    def has_started(self) -> bool:
        """Return whether the job has ever run in this lake."""
        return Folder(self.spark, self.lake.root).holds(f"checkpoints/{self.name}")

    def start(
        self, every: str | None = None, catalog_prefix: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if none is given.

        Args:
            catalog_prefix: If given, tables changed by a batch are registered in the Spark catalog, with this prefix on
                the layer name. This happens before the batch commits, so an interrupted registration reruns on restart.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with transient_steps(self.spark):
                self.process(batch_df, writer := MicroBatchWriter(self.name, batch_id))
            if catalog_prefix is not None:
                register_views(
                    self.lake,
                    list(filter(writer.is_in, self.lake.tables())),
                    catalog_prefix,
                )

        return (
            self.rows()
            .writeStream.option(
                "checkpointLocation", f"{self.lake.root}/checkpoints/{self.name}"
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
            .start()
        )

    def run(self, every: str | None = None, catalog_prefix: str | None = None) -> None:
        """Start the job and block until all available files are processed or, with an interval, until it fails."""
        query = self.start(every, catalog_prefix)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class CatalogueJob(StreamJob):
    """Base class for jobs that validate order lines against a product catalogue.

    Args:
        products: A static product catalogue. If omitted, each batch reads the current product versions from the lake.
    """

    def __init__(
        self,
        lake: Lake,
        inbox: str,
        products: DataFrame | None = None,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(lake, inbox, max_files_per_batch)
        self._products = products

    def catalogue(self) -> DataFrame:
        """Return the ``product_id`` of each product currently in the catalogue."""
        products_df = (
            StoredHistory(self.lake, PRODUCT_HISTORY).current()
            if self._products is None
            else self._products
        )
        return products_df.select("product_id")


def deduplicate_against_table(
    df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose key is not in ``table``, which must be partitioned by month of ``load_date``.

    Duplicates share the same load date, so only existing rows with the batch's load dates are checked.
    Unlike watermark-based deduplication, this neither drops late loads nor expires old keys, and
    heavily duplicated rows are reduced map-side before the shuffle.
    """
    if not table.partitions:
        return df.distinct()
    load_dates = collect_distinct_periods(df, F.col("load_date"))
    existing_df = table.read({month_label(day) for day in load_dates}).filter(
        is_in_dates(F.col("load_date"), load_dates)
    )
    return df.distinct().join(existing_df, list(keys), "left_anti")
