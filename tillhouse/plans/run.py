"""Run context for a resumable batch job."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame

from tillhouse.sources.lake import Lake, Table

log = logging.getLogger(__name__)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run, identified by its timestamp and landing folder.

    Each table's metadata records the run that published it, so restarting the same run skips
    completed tables and needs no state outside the lake.
    """

    lake: Lake
    time: datetime = field(default_factory=now)
    landing: str | None = None

    @property
    def notes(self) -> dict[str, str | None]:
        """The metadata recorded on each table this run publishes."""
        return {"run_time": self.time.isoformat(), "landing": self.landing}

    def has_published(self, table: Table) -> bool:
        """Return whether this run published the table's current data."""
        return self.notes.items() <= table.notes.items()

    def overwrite(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        counts: Mapping[str, Column] | None = None,
    ) -> Table:
        """Overwrite a table with ``df``, unless an earlier attempt of this run already published it."""
        table = self.lake.table(layer, name)
        if self.has_published(table):
            log.info("keeping %s, which this run has already published", table)
            return table
        return table.overwrite(df, counts=counts, notes=self.notes)
