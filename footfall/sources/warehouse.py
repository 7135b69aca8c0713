"""The warehouse session table, backed by a SQL database or a directory of Parquet files."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from footfall.functions.frames import create_empty_df
from footfall.schemas import LONG, SESSION_SCHEMA, TEXT, build_schema
from footfall.sources.revisions import RevisableTable, RevisionScope
from footfall.sources.storage import Staged
from footfall.sources.tables import FolderTable, TimePartitioning, Table

DEFAULT_TABLE = "sessions"

# Wide enough for a session ID or a cursor. Without an explicit length, some databases default to CLOB.
_TEXT_COLUMN = "VARCHAR(1000)"

_SESSION_COUNT_SCHEMA = build_schema(user_id=LONG, sessions=LONG)


class Warehouse(Table, Protocol):
    """A session table that can replace the sessions ending at or after a per-user cutoff."""

    def read_tails(self, scope: RevisionScope) -> DataFrame:
        """Read the sessions in ``scope``."""

    def replace_tails(
        self, scope: RevisionScope, rows: DataFrame, cursor: str = ""
    ) -> None:
        """Replace the sessions in ``scope`` with ``rows``."""

    def session_counts(self) -> DataFrame:
        """Return the number of ``sessions`` per ``user_id``."""


class FolderWarehouse(RevisableTable):
    """A Parquet-backed :class:`Warehouse`, partitioned by session end date.

    Per-user counts are cached in a separate table so new sessions can be numbered without scanning old partitions.
    The cache records the table version it was computed from and is rebuilt when stale.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = SESSION_SCHEMA
    ):
        super().__init__(spark, path, schema, TimePartitioning("session_end"))
        self._counts = FolderTable(
            spark, f"{path}/session_counts", _SESSION_COUNT_SCHEMA
        )

    def session_counts(self) -> DataFrame:
        if self._counts.cursor() != str(self.version()):
            self._store_counts(self.read().select("user_id", lit(1).alias("sessions")))
        return self._counts.read()

    def _exchange(
        self, scope: RevisionScope, old_df: DataFrame, new_df: DataFrame, cursor: str
    ) -> None:
        remaining_counts_df = self.session_counts().unionByName(
            old_df.select("user_id", lit(-1).alias("sessions"))
        )
        super()._exchange(scope, old_df, new_df, cursor)
        self._store_counts(
            remaining_counts_df.unionByName(
                new_df.select("user_id", lit(1).alias("sessions"))
            )
        )

    def _store_counts(self, deltas_df: DataFrame) -> None:
        self._counts.replace(
            deltas_df.groupBy("user_id").agg(F.sum("sessions").alias("sessions")),
            str(self.version()),
        )


class JdbcTable:
    """A :class:`Warehouse` in a SQL database. Rows must be unique, because each load is deduplicated.

    Executors write to a staging table in parallel, then a single transaction commits its rows and the cursor.
    Readers never see a partial load, and tasks retried after executor loss do not introduce duplicates.
    ``options`` are Spark JDBC options, such as ``user``, ``password``, ``batchsize`` and ``numPartitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._name = name
        self._cursor_table = f"{name}_cursor"
        self._schema = schema
        self._options = dict(options or {})

    def create(self) -> "JdbcTable":
        """Create the table and its cursor table if they do not exist."""
        self._save(create_empty_df(self._spark, self._schema), self._name, "ignore")
        self._save(
            self._spark.range(0).select(lit("").alias("reached")),
            self._cursor_table,
            "ignore",
        )
        return self

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by ``user_id`` modulo ``numPartitions``."""
        num_partitions = int(self._options.get("numPartitions", 8))
        partition_key = self._quote("user_id")
        predicates = [
            f"ABS(MOD(COALESCE({partition_key}, 0), {num_partitions})) = {partition}"
            for partition in range(num_partitions)
        ]
        rows = self._spark.read.jdbc(
            self._url, self._name, predicates=predicates, properties=self._options
        )
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )

    def select(
        self, query_template: str, schema: StructType, limit: int | None = None
    ) -> DataFrame:
        """Push a query down to the database, substituting ``{table}`` and column name placeholders."""
        query = query_template.format(
            table=self._name, **{name: self._quote(name) for name in self._schema.names}
        )
        if limit is not None:
            query += " " + (
                self._dialect().getLimitClause(limit)
                or f"FETCH FIRST {limit} ROWS ONLY"
            )
        rows = self._spark.read.jdbc(
            self._url, f"({query}) answer", properties=self._options
        ).toDF(*schema.names)
        return rows.select(*[col(field.name).cast(field.dataType) for field in schema])

    def session_counts(self) -> DataFrame:
        query_template = "SELECT {user_id}, COUNT(*) AS session_count FROM {table} GROUP BY {user_id}"
        return self.select(query_template, _SESSION_COUNT_SCHEMA)

    def cursor(self) -> str:
        cursor_row = self._spark.read.jdbc(
            self._url, self._cursor_table, properties=self._options
        ).first()
        return cursor_row[0] if cursor_row else ""

    def append(self, rows: DataFrame, cursor: str = "") -> int:
        return self._load(rows, cursor)

    def replace(self, rows: DataFrame, cursor: str = "") -> int:
        return self._load(rows, cursor, f"DELETE FROM {self._name}")

    def read_tails(self, scope: RevisionScope) -> DataFrame:
        return scope.split(
            self.read().filter(col("session_end") >= scope.since_ms), col("session_end")
        )[0]

    def replace_tails(
        self, scope: RevisionScope, rows: DataFrame, cursor: str = ""
    ) -> None:
        user_col, end_col, since_col = map(
            self._quote, ("user_id", "session_end", "since_ms")
        )
        with self._staging(scope.rows, scope.rows.schema) as scope_table:
            in_scope = f"tail.{user_col} = {self._name}.{user_col} AND tail.{since_col} <= COALESCE({self._name}.{end_col}, {-(2**63)})"
            delete_sql = f"DELETE FROM {self._name} WHERE EXISTS (SELECT 1 FROM {scope_table} tail WHERE {in_scope})"
            self._load(rows, cursor, delete_sql)

    def _dialect(self):
        return self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)

    def _quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def _save(self, rows: DataFrame, table: str, mode: str) -> None:
        column_types = ", ".join(
            f"{field.name} {_TEXT_COLUMN}"
            for field in rows.schema
            if field.dataType == TEXT
        )
        writer = (
            rows.write.option("createTableColumnTypes", column_types)
            if column_types
            else rows.write
        )
        writer.jdbc(self._url, table, mode, self._options)

    @contextmanager
    def _staging(self, rows: DataFrame, schema: StructType) -> Iterator[str]:
        staging_table = f"{self._name}_load_{uuid.uuid4().hex[:12]}"
        self._save(create_empty_df(self._spark, schema), staging_table, "error")
        try:
            self._save(rows, staging_table, "append")
            yield staging_table
        finally:
            self._transaction([f"DROP TABLE {staging_table}"])

    def _load(self, rows: DataFrame, cursor: str, *pre_statements: str) -> int:
        columns = ", ".join(self._quote(name) for name in self._schema.names)
        escaped_cursor = cursor.replace("'", "''")
        with Staged(rows.select(*self._schema.names)) as staged, self._staging(
            staged.rows, self._schema
        ) as staging_table:
            self._transaction(
                [
                    *pre_statements,
                    f"INSERT INTO {self._name} ({columns}) SELECT DISTINCT {columns} FROM {staging_table}",
                    f"DELETE FROM {self._cursor_table}",
                    f"INSERT INTO {self._cursor_table} VALUES ('{escaped_cursor}')",
                ]
            )
        return staged.count

    def _transaction(self, statements: Sequence[str]) -> None:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def open_warehouse(
    spark: SparkSession,
    location: str,
    table: str = DEFAULT_TABLE,
    schema: StructType = SESSION_SCHEMA,
    options: Mapping[str, str] | None = None,
) -> Warehouse:
    """Open a session table at a ``jdbc:`` URL or under a directory."""
    if location.startswith("jdbc:"):
        return JdbcTable(spark, location, table, schema, options).create()
    return FolderWarehouse(spark, f"{location}/{table}", schema)
