"""Base classes for streaming jobs that continuously update a result.

These jobs do not use watermarks, because partition lag and the age of replayed data are unbounded. Each job emits
results early and updates them as late data arrives, so the final result is independent of batch order.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.sources.revisions import RevisableTable, RevisionScope
from footfall.sources.storage import Staged
from footfall.sources.tables import TimePartitioning
from footfall.streaming.runtime import (
    DRAIN,
    batch_writer,
    start_queries,
    supervise_queries,
)


class LiveJob(ABC):
    """A streaming job that stores its checkpoints and output under one directory.

    Another process can open the same directory and call :meth:`result` while the job runs.
    """

    default_every = "5 seconds"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries, or resume them from their checkpoints."""
        every = every or self.default_every
        return start_queries(
            self.spark,
            [
                (writer, self.checkpoint(name), every)
                for name, writer in self._writers(stream)
            ],
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        supervise_queries(self.start(stream, DRAIN), draining=True)
        return self.result()

    def checkpoint(self, output_name: str) -> str:
        """Return the checkpoint location for the given output."""
        return f"{self.folder}/checkpoints/{output_name}"

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        """Yield a ``(name, writer)`` pair for each output."""


class IncrementalMergeJob(LiveJob):
    """A streaming job whose only state is its time-partitioned output table.

    Each micro-batch is reduced to rows matching ``schema`` and merged with the stored rows it can affect: those with
    the same ``keys``, from the start of the lookback window onward. An in-order batch therefore touches only the
    latest partitions, and a late batch reprocesses only as much history as necessary.
    """

    default_every = "1 minute"

    schema: StructType
    keys: Sequence[str]
    periods: TimePartitioning

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = RevisableTable(
            spark, f"{folder}/table", self.schema, self.periods
        )

    def result(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _reduce(self, records: DataFrame) -> DataFrame:
        """Reduce a micro-batch of log records to table rows."""

    @abstractmethod
    def _reach_ms(self) -> Column:
        """Return an expression for the earliest stored timestamp that a new row can affect."""

    @abstractmethod
    def _merge(self, stored_df: DataFrame, new_df: DataFrame, cursor: str) -> DataFrame:
        """Merge stored and new rows, returning the rows that replace ``stored_df``."""

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "table", batch_writer(stream, self._revise, self.checkpoint("table"))

    def _revise(self, records: DataFrame, cursor: str) -> None:
        if self._table.cursor() == cursor:
            return
        with Staged(self._reduce(records)) as staged, RevisionScope(
            staged.rows, self.keys, self._reach_ms()
        ) as scope:
            if scope.count:
                self._table.replace_tails(
                    scope,
                    self._merge(self._table.read_tails(scope), staged.rows, cursor),
                    cursor,
                )
