"""Catalog schemas and tables with idempotent write operations.

Rows are written and deleted with Spark's native table commands. Each table assumes a single writer at a time.
"""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake import folders
from tracelake.operators.keyed import fits_broadcast, join_skewed
from tracelake.session import checkpoint
from tracelake.store.layouts import DAY, TableLayout

SCHEMA_FOLDER_PREFIX = "schema="
TABLE_FOLDER_PREFIX = "table="
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
_WORK_TABLE_MARKER = "__"
_CATALOG_FOLDER = "_catalog"
_DROPPED_MARKER = "_DROPPED"
_SUCCESS_MARKER = "_SUCCESS"
_EMPTIED_MARKER = "_EMPTIED"
_JOURNAL_LAYOUT = TableLayout("journal", "days array<date>")


class Schema:
    """A session catalog schema and the folder under ``root`` that holds its tables.

    Reusing a dropped schema starts a new generation in a new folder.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, key: str) -> None:
        self.spark = spark
        self.name = name
        self.root = root
        self._key = key

    @property
    def generation(self) -> str:
        """The unique ID of the current generation, skipping those dropped by any session."""
        generation, suffixes = self._key, count(1)
        while folders.exists(
            self.spark,
            f"{self.root}/{SCHEMA_FOLDER_PREFIX}{generation}/{_DROPPED_MARKER}",
        ):
            generation = f"{self._key}-{next(suffixes)}"
        return generation

    @property
    def folder(self) -> str:
        """The folder that holds the current generation's tables."""
        return f"{self.root}/{SCHEMA_FOLDER_PREFIX}{self.generation}"

    def create(self) -> None:
        """Create the schema if it does not exist."""
        # Dropping a schema deletes its catalog location, so table data is stored outside that location.
        location = f"{self.folder}/{_CATALOG_FOLDER}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION ?", [location]
        )
        catalog_location = unquote(
            self.spark.catalog.getDatabase(self.name).locationUri
        )
        if catalog_location == location:
            return
        was_dropped = folders.exists(
            self.spark, catalog_location.removesuffix(_CATALOG_FOLDER) + _DROPPED_MARKER
        )
        if not (was_dropped and catalog_location.startswith(f"{self.root}/")):
            raise ValueError(
                f"The schema {self.name} belongs to another folder than {self.folder}."
            )
        self._unlist()
        self.create()

    def drop(self) -> None:
        """Drop the schema, including its tables, views and rows, for all sessions.

        As with any external table, the data files are left for their owner to archive or delete.
        """
        if folders.exists(self.spark, folder := self.folder):
            folders.touch(self.spark, f"{folder}/{_DROPPED_MARKER}")
            self._unlist()

    def table_names(self) -> list[str]:
        """List the schema's tables and views, including tables written by other sessions."""
        catalog_names = {row.tableName for row in self._listed()}
        storage_names = {
            name.removeprefix(TABLE_FOLDER_PREFIX)
            for name in folders.children(self.spark, self.folder)
            if name.startswith(TABLE_FOLDER_PREFIX)
        }
        return sorted(
            name
            for name in catalog_names | storage_names
            if _WORK_TABLE_MARKER not in name
        )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")
        return self.spark.table(f"{self.name}.{name}")

    def _unlist(self) -> None:
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self.name} CASCADE")

    def _listed(self) -> list:
        if not self.spark.catalog.databaseExists(self.name):
            return []
        return (
            self.spark.sql(f"SHOW TABLES IN {self.name}")
            .filter("NOT isTemporary")
            .collect()
        )


class Appendable(ABC):
    """Interface for appending and reading rows with a single table layout."""

    layout: TableLayout

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""

    @abstractmethod
    def append(self, df: DataFrame, by_day: bool = False) -> None:
        """Append rows without deduplication, creating the table if needed.

        Args:
            by_day: skip the shuffle because each input partition already covers only a few days.
        """

    @abstractmethod
    def delete(
        self, keys_df: DataFrame, partitions_df: DataFrame | None = None
    ) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns.

        Args:
            partitions_df: all partitions with matching rows, if already known, identified by ``day`` and
                any columns that ``read`` uses to identify the source table. Skips the partition lookup.
        """

    @abstractmethod
    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace all rows for each key in ``df``, leaving other keys unchanged."""

    @abstractmethod
    def appended_since(self, timestamp_ms: int) -> bool:
        """Return whether rows may have been appended at or after the given file system timestamp."""

    @abstractmethod
    def recover(self) -> None:
        """Complete an interrupted rewrite. Every write does this first."""

    def scan(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return rows from ``start`` (inclusive) to ``end`` (exclusive), pruning other day partitions."""
        df = self.read()
        time_col = F.col(self.layout.time_column)
        if start:
            df = df.filter(
                (time_col >= start) & (F.col(DAY) >= start.astimezone(UTC).date())
            )
        if end:
            df = df.filter(
                (time_col < end) & (F.col(DAY) <= end.astimezone(UTC).date())
            )
        return df

    def near(self, keys_df: DataFrame, known_days: Collection[date] = ()) -> DataFrame:
        """Return all rows in day partitions containing any of the keys. Only key columns are read elsewhere.

        Args:
            known_days: days known to contain matching keys, which are included without a lookup.
        """
        df = self.read()
        return _filter_by_days(df, _find_days_with_keys(df, keys_df, known_days))

    def unseen(
        self, df: DataFrame, key: Sequence[str], within_days: int | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the table yet. ``df`` must be unique on ``key``.

        Args:
            within_days: the maximum number of days between two rows with the same key; 0 if they are
                always exact duplicates. Only partitions in that range are scanned. ``None`` scans all.
        """
        self.recover()
        if not self.exists():
            return df
        df, stored = checkpoint(self.layout.conform(df)), self.read()
        if within_days is not None:
            offsets = [timedelta(days) for days in range(-within_days, within_days + 1)]
            stored = _filter_by_days(
                stored,
                {
                    day + offset
                    for day in collect_distinct_days(df)
                    for offset in offsets
                },
            )
        incoming_keys = df.select(*key)
        if fits_broadcast(incoming_keys):
            incoming_keys = F.broadcast(incoming_keys)
        existing_keys = join_skewed(
            stored.select(*key), incoming_keys, key, "left_semi"
        ).distinct()
        return df.join(existing_keys, list(key), "left_anti")

    def append_new(
        self, df: DataFrame, key: Sequence[str], within_days: int | None = None
    ) -> None:
        """Append only the ``unseen`` rows, so retrying or resuming a load creates no duplicates."""
        self.append(self.unseen(df, key, within_days))


class Table(Appendable):
    """A Parquet table that is created on first write."""

    def __init__(self, schema: Schema, name: str, layout: TableLayout) -> None:
        self.spark = schema.spark
        self.schema = schema
        self.name = name
        self.layout = layout
        self.full_name = f"{schema.name}.{name}"
        self._registered_at: str | None = None

    @property
    def folder(self) -> str:
        """The folder that holds the table's data files."""
        return f"{self.schema.folder}/{TABLE_FOLDER_PREFIX}{self.name}"

    def exists(self) -> bool:
        return folders.exists(self.spark, self.folder)

    def appended_since(self, timestamp_ms: int) -> bool:
        # A write routed to multiple tables commits in the store's root folder.
        paths = (self.folder, self.schema.root)
        commit_times = [
            folders.get_modification_time(self.spark, f"{path}/{_SUCCESS_MARKER}")
            for path in paths
        ]
        return (
            self.exists()
            and max(filter(None, commit_times), default=timestamp_ms) >= timestamp_ms
        )

    def register(self) -> None:
        """Register the table and its existing day partitions in the catalog.

        The files are the source of truth, so this also syncs a catalog that is not persisted between
        sessions or that missed the last write.
        """
        self.schema.create()
        folder = self.folder
        existed = folders.exists(self.spark, folder)
        folders.create(self.spark, folder)
        partition_clause = (
            f"PARTITIONED BY ({DAY} date)" if self.layout.time_column else ""
        )
        definition = (
            f"{self.full_name} ({self.layout.ddl}) USING parquet {partition_clause}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition} LOCATION ?", [folder])
        write_options = f"'partitionOverwriteMode' = 'static', '{ATTEMPT_OPTION}' = '{generate_attempt_id()}'"
        self.spark.sql(
            f"ALTER TABLE {self.full_name} SET SERDEPROPERTIES ({write_options})"
        )
        self.spark.catalog.refreshTable(self.full_name)
        if partition_clause and existed:
            self.spark.catalog.recoverPartitions(self.full_name)
        self._registered_at = folder

    def ensure_registered(self) -> None:
        """Register the table if it is not already registered."""
        if not (
            self._registered_at == self.folder
            and self.spark.catalog.tableExists(self.full_name)
        ):
            self.register()

    def read(self) -> DataFrame:
        if not self.exists():
            return self._no_rows()
        self.ensure_registered()
        self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def append(self, df: DataFrame, by_day: bool = False) -> None:
        df = self.layout.conform(df)
        self.recover()
        self._insert(df if by_day else rebalance_for_write(df, self.layout))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Use only for data that can be recomputed."""
        self._insert(self.layout.conform(df), overwrite=True)

    def delete(
        self, keys_df: DataFrame, partitions_df: DataFrame | None = None
    ) -> None:
        self.recover()
        if not self.exists():
            return
        if partitions_df is None:
            self._replace_keys(keys_df, None)
        elif days := collect_distinct_days(partitions_df):
            self._replace_keys(keys_df, None, days, search=False)

    def upsert(
        self, df: DataFrame, key: Sequence[str], row_days: Collection[date] = ()
    ) -> None:
        """See ``Appendable.upsert``. ``row_days`` lists all days in ``df``, if already known."""
        self.recover()
        if not self.exists():
            self.append(df)
            return
        df = checkpoint(self.layout.conform(df))
        if self.layout.time_column and not row_days:
            row_days = collect_distinct_days(df)
        self._replace_keys(df.select(*key), df, row_days)

    def rewrite(
        self,
        days: Collection[date] | None,
        transform: Callable[[DataFrame], DataFrame],
        by_day: bool = False,
    ) -> None:
        """Rewrite the given day partitions, or an unpartitioned table, by applying ``transform``.

        Overwriting Parquet files is not atomic, so the new rows are first written to a staging table and
        then committed with a journal entry. A failure before that entry leaves the table unchanged; after
        it, ``recover`` moves the staged files into place. The new rows must fall on the given days.
        """
        self.recover()
        if days is not None and not days:
            return
        staging, journal = self._work_tables()
        stored = self.read() if days is None else _filter_by_days(self.read(), days)
        transformed = self.layout.conform(transform(stored))
        if not by_day:
            transformed = rebalance_for_write(transformed, self.layout)
        staging._insert(transformed, overwrite=True)
        days = sorted(days or [])
        entry = F.lit(days).cast("array<date>").alias("days")
        journal.overwrite(self.spark.range(1, numPartitions=1).select(entry))
        self._swap_in(staging, journal, days)

    def recover(self) -> None:
        staging, journal = self._work_tables()
        if journal.exists() and (entry := journal.read().first()):
            self._swap_in(staging, journal, entry.days)

    def _replace_keys(
        self,
        keys_df: DataFrame,
        updates: DataFrame | None,
        known_days: Collection[date] = (),
        search: bool = True,
    ) -> None:
        join_keys, keys_df = keys_df.columns, checkpoint(keys_df.distinct())
        if can_broadcast := fits_broadcast(keys_df):
            keys_df = F.broadcast(keys_df)

        def apply_changes(stored: DataFrame) -> DataFrame:
            unmatched = join_skewed(stored, keys_df, join_keys, "left_anti")
            return unmatched if updates is None else unmatched.unionByName(updates)

        days = None
        if self.layout.time_column:
            days = (
                _find_days_with_keys(self.read(), keys_df, known_days)
                if search
                else known_days
            )
        # A broadcast join preserves the input partitioning of the remaining rows.
        self.rewrite(days, apply_changes, by_day=can_broadcast and updates is None)

    def _swap_in(
        self, staging: "Table", journal: "Table", days: Collection[date]
    ) -> None:
        """Truncate each day partition in turn and move its staged files in without rewriting them."""
        self.ensure_registered()
        if self.layout.time_column:
            source = f"{staging.folder}/{DAY}="
            target = f"{self.folder}/{DAY}="
            for day in days:
                self._swap_files(
                    f"{source}{day}", f"{target}{day}", f"PARTITION ({DAY} = '{day}')"
                )
        else:
            self._swap_files(staging.folder, self.folder)
        self.register()
        for work_table in (journal, staging):
            work_table.overwrite(work_table._no_rows())

    def _swap_files(self, source: str, target: str, partition_spec: str = "") -> None:
        # Truncate the target only once; doing so again on a retry would lose files already moved.
        if not folders.exists(self.spark, marker_path := f"{source}/{_EMPTIED_MARKER}"):
            nulls = ", ".join(["NULL"] * len(self.layout.columns))
            self.spark.sql(
                f"INSERT OVERWRITE {self.full_name} {partition_spec} SELECT {nulls} LIMIT 0"
            )
            folders.touch(self.spark, marker_path)
        pending_files = set(folders.children(self.spark, source)) - set(
            folders.children(self.spark, target)
        )
        if parquet_files := sorted(
            name for name in pending_files if name.endswith(".parquet")
        ):
            folders.create(self.spark, target)
        for name in parquet_files:
            folders.move(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _work_tables(self) -> tuple["Table", "Table"]:
        layouts = (replace(self.layout, name="staged"), _JOURNAL_LAYOUT)
        return tuple(
            Table(self.schema, self.name + _WORK_TABLE_MARKER + layout.name, layout)
            for layout in layouts
        )

    def _no_rows(self) -> DataFrame:
        return self.layout.conform(
            self.spark.createDataFrame([], self.layout.ddl)
        ).limit(0)

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        self.ensure_registered()
        df.write.insertInto(self.full_name, overwrite)
        # The DataFrame may belong to a stream's own session, leaving this session's cached metadata stale.
        self.spark.catalog.refreshTable(self.full_name)


def generate_attempt_id() -> int:
    """Generate a value for ``ATTEMPT_OPTION``, which names the folder for a write's uncommitted files.

    By default all writes share that folder, so the next append would also commit the completed tasks of a
    killed write and duplicate their rows.
    """
    return secrets.randbits(31)


def rebalance_for_write(
    df: DataFrame, layout: TableLayout, *outer_partition_cols: str
) -> DataFrame:
    """Rebalance rows so that each day is written as a few evenly sized files, sorted by time.

    Rebalancing coalesces small day partitions into one task and splits large ones across several.
    """
    if not layout.time_column:
        return df.hint("rebalance")
    partition_cols = [*outer_partition_cols, DAY]
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, layout.time_column
    )


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct days to the driver. The result size is bounded by the date range."""
    return {row[DAY] for row in df.select(DAY).distinct().collect()}


def _find_days_with_keys(
    df: DataFrame, keys_df: DataFrame, known_days: Collection[date]
) -> set[date]:
    """Return ``known_days``, which are not scanned, plus all other days containing any of the keys."""
    if known_days:
        df = df.filter(~F.col(DAY).isin(sorted(known_days)) | F.col(DAY).isNull())
        if df.isEmpty():
            return set(known_days)
    return {
        *known_days,
        *collect_distinct_days(join_skewed(df, keys_df, keys_df.columns, "left_semi")),
    }


def _filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    return df.filter(F.col(DAY).isin(sorted(days)))
