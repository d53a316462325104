"""A merge-on-read table that implements streaming upserts as appends."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.keyed import last_per_key
from tracelake.store.layouts import LiveTableLayout
from tracelake.store.tables import collect_distinct_days
from tracelake.store.trace_store import TraceTables

BATCHES_BETWEEN_COMPACTIONS = 100


class LiveTable:
    """A table that exposes the latest row per key without rewriting files for each micro-batch.

    Upserts are appended to the table ``<prefix>_<name>_versions``. The view ``<prefix>_<name>`` returns
    the latest version of each key, and periodic compaction removes superseded versions. Versions are
    ordered by column values, so upserts are idempotent and independent of arrival order.
    """

    def __init__(
        self,
        tables: TraceTables,
        live_layout: LiveTableLayout,
        compact_every: int = BATCHES_BETWEEN_COMPACTIONS,
    ) -> None:
        self.versions = tables.table(live_layout.versions)
        self._live = live_layout
        self._compact_every = compact_every
        self._compacted_at = datetime.now(UTC)
        self.versions.register()
        tables.publish_view(
            live_layout.layout.name,
            f"""SELECT newest.* FROM (
                    SELECT max_by(struct({", ".join(live_layout.layout.columns)}),
                                  struct({", ".join(live_layout.version)})) AS newest
                    FROM {self.versions.full_name}
                    GROUP BY {", ".join(live_layout.key)})""",
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.versions.read())

    def upsert(self, df: DataFrame, batch_id: int = 0) -> None:
        """Upsert rows by key. A newer stored version takes precedence over an incoming row."""
        self.versions.append(df.select(*self._live.layout.columns))
        if (batch_id + 1) % self._compact_every == 0:
            self.compact(since=self._compacted_at)

    def compact(self, since: datetime | None = None) -> None:
        """Remove superseded versions, optionally only among day partitions written at or after ``since``."""
        self.versions.recover()
        stored = self.versions.read()
        if since:
            stored = stored.filter(F.col("_metadata.file_modification_time") >= since)
        self.versions.rewrite(collect_distinct_days(stored), self._newest)
        self._compacted_at = datetime.now(UTC)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(
            versions.select(*self._live.layout.columns),
            self._live.key,
            self._live.version,
        )
