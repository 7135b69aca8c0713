"""Update a table's recent rows by rewriting only the affected time partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from footfall.operators.skew import skew_join
from footfall.sources.storage import Staged
from footfall.sources.tables import FolderTable


class RevisionScope(Staged):
    """The part of a table that new ``rows`` can affect: for each key, all rows at or after its minimum ``since_ms``."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], since_ms: Column | None = None
    ):
        lower_bound = coalesce(lit(since_ms), lit(-(2**63)))
        super().__init__(
            rows.groupBy(*keys).agg(F.min(lower_bound).alias("since_ms")),
            since_ms=F.min("since_ms"),
        )
        self.keys = list(keys)

    @property
    def since_ms(self) -> int:
        """The earliest lower bound across all keys, or the maximum long value if the scope is empty."""
        return self.measures["since_ms"] if self.count else 2**63 - 1

    def split(
        self, stored_df: DataFrame, time_ms: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into ``(in_scope, out_of_scope)``. A null timestamp is treated as the earliest time."""
        joined_df = skew_join(stored_df, self.rows, self.keys, "left")
        in_scope = coalesce(time_ms, lit(-(2**63))) >= col("since_ms")
        return joined_df.filter(in_scope).drop("since_ms"), joined_df.filter(
            ~in_scope.eqNullSafe(True)
        ).drop("since_ms")


class RevisableTable(FolderTable):
    """A time-partitioned :class:`FolderTable` that can read and replace the rows in a :class:`RevisionScope`."""

    def read_tails(self, scope: RevisionScope) -> DataFrame:
        """Read the rows in ``scope``, pruning partitions before its earliest lower bound."""
        first_period = self._periods.at(scope.since_ms)
        recent_df = self.read(
            [period for period in self._version().folders if period >= first_period]
        )
        return scope.split(recent_df, self._periods.time_ms(self._schema))[0]

    def replace_tails(
        self, scope: RevisionScope, rows: DataFrame, cursor: str = ""
    ) -> None:
        """Replace the rows in ``scope`` with ``rows``, rewriting only the partitions that change."""
        with Staged(rows.select(*self._schema.names)) as staged:
            self._exchange(scope, self.read_tails(scope), staged.rows, cursor)

    def _exchange(
        self, scope: RevisionScope, old_df: DataFrame, new_df: DataFrame, cursor: str
    ) -> None:
        # Identical old and new rows cancel out, so they do not trigger a partition rewrite.
        deltas_df = old_df.withColumn("change", lit(-1)).unionByName(
            new_df.withColumn("change", lit(1))
        )
        changes_df = (
            deltas_df.groupBy(*self._schema.names)
            .agg(F.sum("change").alias("change"))
            .filter(col("change") != 0)
        )
        affected_periods = self.periods_of(changes_df)
        _, out_of_scope_df = scope.split(
            self.read(affected_periods), self._periods.time_ms(self._schema)
        )
        self.replace(
            out_of_scope_df.unionByName(
                new_df.filter(self._period().isin(affected_periods))
            ),
            cursor,
            affected_periods,
        )
