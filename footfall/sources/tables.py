"""Tables that support repeated writes, each committed atomically."""

import json
import time
import uuid
from collections.abc import Collection
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, greatest, least, lit, unix_millis
from pyspark.sql.types import StructType

from footfall.functions.clock import DAY_MS, to_epoch_ms, floor_div
from footfall.functions.frames import create_empty_df
from footfall.schemas import INSTANT
from footfall.sources.storage import Location, Staged, observe_metrics

# How long a running job retains a superseded directory so that in-flight reads can finish.
READER_GRACE_SECONDS = 600

# Timestamps outside this range come from faulty clocks. Clamp them to the first or last partition to avoid extra ones.
_EARLIEST_MS = to_epoch_ms("2000-01-01")
_LATEST_MS = to_epoch_ms("2100-01-01")


class TimePartitioning(NamedTuple):
    """Partitioning by a ``column`` of epoch milliseconds or timestamps. Null values go to the first partition."""

    column: str
    length_ms: int = DAY_MS

    def time_ms(self, schema: StructType) -> Column:
        return (
            unix_millis(self.column)
            if schema[self.column].dataType == INSTANT
            else col(self.column)
        )

    def of_rows(self, schema: StructType) -> Column:
        clamped_ms = least(
            greatest(self.time_ms(schema), lit(_EARLIEST_MS)), lit(_LATEST_MS)
        )
        return floor_div(clamped_ms, self.length_ms)

    def at(self, time_ms: int) -> int:
        return min(max(time_ms, _EARLIEST_MS), _LATEST_MS) // self.length_ms


class Sink(Protocol):
    """A table that supports appends.

    A write can include a *cursor*, a string that records the writer's progress. It is committed with the rows,
    so a rerun can detect work that has already been written.
    """

    def read(self) -> DataFrame:
        """Read the rows as of the latest commit."""

    def cursor(self) -> str:
        """Return the cursor of the latest commit, or an empty string if there is none."""

    def append(self, rows: DataFrame, cursor: str = "") -> int:
        """Append rows and return the number appended."""


class Table(Sink, Protocol):
    """A sink that also supports overwrites."""

    def replace(self, rows: DataFrame, cursor: str = "") -> int:
        """Overwrite the table and return the row count. ``rows`` may be derived from the table itself."""


class _Version(NamedTuple):
    number: int
    cursor: str
    folders: dict[int, str]


class FolderTable:
    """A single-writer, multi-reader Parquet :class:`Table`, optionally partitioned by time using ``periods``.

    Each write rewrites the affected partitions in full to a new directory, then commits a small manifest that records
    the cursor and the current directory of every partition. Reads are a plain scan of those directories, and a failed
    write leaves the table unchanged. A running job deletes only the superseded directories that it wrote itself.
    :meth:`obsolete_folders` lists the rest for a retention policy to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        periods: TimePartitioning | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._markers = self._root / "_versions"
        self._schema = schema
        self._periods = periods
        self._own_writes: dict[str, Location] = {}
        self._replaced_at: dict[str, float] = {}

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the rows as of the latest commit, optionally limited to the partitions in ``periods``."""
        folders = self._version().folders
        selected_periods = sorted(
            folders.keys() if periods is None else folders.keys() & set(periods)
        )
        if not selected_periods:
            return create_empty_df(self._spark, self._schema)
        paths = [
            f"{self._root.uri}/{folders[period]}/period={period}"
            for period in selected_periods
        ]
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def cursor(self) -> str:
        return self._version().cursor

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._version().number

    def periods_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partitions of ``rows``. Timestamps are clamped to a century, which bounds the result."""
        return rows.agg(collect_set(self._period())).first()[0]

    def replace(
        self, rows: DataFrame, cursor: str = "", periods: Collection[int] | None = None
    ) -> int:
        """Overwrite the whole table, or only the partitions in ``periods``, which must cover all of ``rows``."""
        current_version = self._version()
        version_name = f"{current_version.number + 1:012d}"
        folder = f"write-{version_name}-{uuid.uuid4().hex}"
        with_period_df = rows.select(
            *self._schema.names, self._period().alias("period")
        )
        output_df = (
            with_period_df.hint("rebalance", "period")
            if self._periods
            else with_period_df
        )
        observed_df, observation = observe_metrics(
            output_df, periods=collect_set("period")
        )
        observed_df.write.partitionBy("period").parquet((self._root / folder).uri)

        retained_periods = (
            [] if periods is None else current_version.folders.keys() - set(periods)
        )
        folders = {
            period: current_version.folders[period] for period in retained_periods
        } | dict.fromkeys(observation.get["periods"], folder)
        temp_manifest = self._root / f"{folder}/_marker"
        temp_manifest.write_text(
            json.dumps({"cursor": cursor, "folders": sorted(folders.items())})
        )
        temp_manifest.rename(self._markers / version_name)
        self._remove_own_replaced(set(folders.values()))
        self._own_writes[folder] = self._markers / version_name
        return observation.get["rows"]

    def append(self, rows: DataFrame, cursor: str = "") -> int:
        if not self._version().folders:
            return self.replace(rows, cursor)
        with Staged(rows.select(*self._schema.names)) as staged:
            affected_periods = self.periods_of(staged.rows)
            self.replace(
                self.read(affected_periods).unionByName(staged.rows),
                cursor,
                affected_periods,
            )
        return staged.count

    def obsolete_folders(self) -> list[str]:
        """List directories from earlier writes that the current version does not reference."""
        current_version = self._version()
        older_folders = [
            name
            for name in self._root.names_backwards()
            if "write-" < name < f"write-{current_version.number:012d}"
        ]
        return [
            f"{self._root.uri}/{name}"
            for name in sorted(
                set(older_folders) - set(current_version.folders.values())
            )
        ]

    def _period(self) -> Column:
        return self._periods.of_rows(self._schema) if self._periods else lit(0)

    def _version(self) -> _Version:
        version_name = next(self._markers.names_backwards(), None)
        if version_name is None:
            return _Version(0, "", {})
        manifest = json.loads((self._markers / version_name).read_text())
        return _Version(
            int(version_name), manifest["cursor"], dict(manifest["folders"])
        )

    def _remove_own_replaced(self, active_folders: set[str]) -> None:
        now = time.monotonic()
        for folder in self._own_writes.keys() - active_folders:
            if now - self._replaced_at.setdefault(folder, now) >= READER_GRACE_SECONDS:
                (self._root / folder).remove()
                self._own_writes.pop(folder).remove()
                del self._replaced_at[folder]
