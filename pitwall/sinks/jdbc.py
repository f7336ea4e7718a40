"""A JDBC table with the same read and write interface as a Parquet table.

Spark's JDBC writer cannot upsert, so the executors load a staging table and a single
transaction applies it and records the idempotency token. Options such as ``user``,
``password``, ``batchsize`` and ``numPartitions`` come from the Spark settings
``spark.pitwall.jdbc.<option>``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from pitwall.operators.joins import semi_join, union_by_name
from pitwall.schemas import TIMESTAMP_NTZ
from pitwall.session import connector_options
from pitwall.sinks.constraints import Constraint
from pitwall.sinks.table import (
    conform_to_schema,
    is_above_cursor,
    new_write_token,
    empty_dataframe,
)

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "1000", "fetchsize": "10000"}
# Derby measures string length in UTF-16 code units, and one character can take two.
_UNITS_PER_CHARACTER = {"derby": 2}


class JdbcTable:
    """The table ``name`` at ``url``, with a unique ``id`` column and, for upserts, a unique non-null ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        constraints: Sequence[Constraint] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._url = url
        self._name = name
        self._constraints = constraints
        self._tokens = f"{name}_writes"
        timestamp_options = {
            "preferTimestampNTZ": str(
                any(field.dataType == TIMESTAMP_NTZ for field in schema)
            )
        }
        self._options = (
            _DEFAULT_OPTIONS | timestamp_options | connector_options(spark, "jdbc")
        )

    def read(self) -> DataFrame:
        """Read the table, partitioned by ``id`` with predicate pushdown. A missing table reads as empty."""
        return self.read_above(None)

    def read_above(self, cursor: int | None) -> DataFrame:
        """Read rows with ``id`` greater than ``cursor``. Partition bounds are computed from those rows only."""
        with self._transaction() as conn:
            if not conn.has_table(self._name):
                return empty_dataframe(self.spark, self.schema)
            source_sql = (
                f'"{self._name}"'
                if cursor is None
                else f'"{self._name}" WHERE "id" > {cursor:d}'
            )
            min_id, max_id = (
                conn.number(f'SELECT {agg}("id") FROM {source_sql}')
                for agg in ("MIN", "MAX")
            )
        reader = self.spark.read.format("jdbc").options(
            url=self._url, dbtable=f'"{self._name}"', **self._options
        )
        df = reader.options(
            partitionColumn="id", lowerBound=min_id, upperBound=max_id
        ).load()
        return df.filter(is_above_cursor(cursor)).select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys_df`` on all columns of ``keys_df``."""
        return semi_join(self.read(), keys_df)

    def greatest(self, column: str) -> int:
        """Return the maximum value of a column, or 0 if it has no values."""
        with self._transaction() as conn:
            if not conn.has_table(self._name):
                return 0
            return conn.number(f'SELECT MAX("{column}") FROM "{self._name}"')

    def write(
        self, df: DataFrame, token: str | None = None, remove: DataFrame | None = None
    ) -> None:
        """Append or upsert ``df`` and delete the keys in ``remove``, unless ``token`` is already committed."""
        changes_df = conform_to_schema(df, self.schema).withColumn("removed", lit(0))
        if remove is not None:
            changes_df = union_by_name(
                [
                    changes_df,
                    conform_to_schema(remove, self.schema).withColumn(
                        "removed", lit(1)
                    ),
                ]
            )
        self._commit(changes_df, token or new_write_token(), replaces=False)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``df`` in one transaction, creating the table first if needed."""
        self._commit(
            conform_to_schema(df, self.schema).withColumn("removed", lit(0)),
            token or new_write_token(),
            replaces=True,
        )

    def purge(self, df: DataFrame) -> None:
        """Delete the rows whose ``id`` appears in ``df``, in one transaction."""
        with self._staged(df.select("id")) as staging, self._transaction() as conn:
            conn.run(
                f'DELETE FROM "{self._name}" WHERE "id" IN (SELECT "id" FROM "{staging}")'
            )

    def create(self) -> None:
        """Create the table, with its keys and constraints, and its token table, if they do not exist."""
        with self._transaction() as conn:
            if not conn.has_table(self._name):
                key_clauses = [
                    'PRIMARY KEY ("id")',
                    *([f"UNIQUE ({_quote_columns(self.key)})"] if self.key else []),
                ]
                definitions = ", ".join(
                    [*map(self._declaration, self.schema), *key_clauses]
                )
                conn.run(f'CREATE TABLE "{self._name}" ({definitions})')
            if not conn.has_table(self._tokens):
                conn.run(
                    f'CREATE TABLE "{self._tokens}" ("token" VARCHAR(100) PRIMARY KEY)'
                )

    def _declaration(self, field: StructField) -> str:
        max_lengths = [
            constraint.max_length
            for constraint in self._constraints
            if constraint.column == field.name
        ]
        if any(max_lengths):
            return f'"{field.name}" VARCHAR({max_lengths[0] * _UNITS_PER_CHARACTER.get(self._url.split(":")[1], 1)})'
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        data_type = jvm_sql.types.DataType.fromJson(field.dataType.json())
        dialect = jvm_sql.jdbc.JdbcDialects.get(self._url)
        db_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            data_type, dialect
        ).databaseTypeDefinition()
        return f'"{field.name}" {db_type}{" NOT NULL" if max_lengths or not field.nullable else ""}'

    def _commit(self, changes_df: DataFrame, token: str, replaces: bool) -> None:
        """Stage and apply the changes. A row staged twice by a task retry violates the primary key and fails the write."""
        self.create()
        with self._transaction() as conn:
            if conn.number(
                f'SELECT COUNT(*) FROM "{self._tokens}" WHERE "token" = ?', token
            ):
                return
        columns = _quote_columns(self.schema.names)
        with self._staged(changes_df) as staging, self._transaction() as conn:
            if replaces:
                conn.run(f'DELETE FROM "{self._name}"')
            elif self.key:
                keys_match = " AND ".join(
                    f'"{staging}"."{column}" = "{self._name}"."{column}"'
                    for column in self.key
                )
                conn.run(
                    f'DELETE FROM "{self._name}" WHERE EXISTS (SELECT 1 FROM "{staging}" WHERE {keys_match})'
                )
            select_sql = f'SELECT {columns} FROM "{staging}" WHERE "removed" = 0'
            conn.run(f'INSERT INTO "{self._name}" ({columns}) {select_sql}')
            conn.run(f'INSERT INTO "{self._tokens}" VALUES (?)', token)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table and yield its name. The table is dropped on exit, even if the load fails."""
        staging = f"{self._name}_{new_write_token()}"
        try:
            df.write.format("jdbc").options(
                url=self._url, dbtable=f'"{staging}"', **self._options
            ).save()
            yield staging
        finally:
            with self._transaction() as conn:
                if conn.has_table(staging):
                    conn.run(f'DROP TABLE "{staging}"')

    @contextmanager
    def _transaction(self) -> Iterator[_JdbcConnection]:
        conn = _JdbcConnection(self.spark, self._url, self._options)
        try:
            yield conn
            conn.connection.commit()
        finally:
            conn.connection.rollback()
            conn.connection.close()


class _JdbcConnection:
    """A driver-side JDBC connection for statements that do not transfer rows through Spark."""

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        properties = spark._jvm.java.util.Properties()
        for option, value in options.items():
            properties.setProperty(option, value)
        self.connection = spark._jvm.java.sql.DriverManager.getConnection(
            url, properties
        )
        self.connection.setAutoCommit(False)

    def has_table(self, name: str) -> bool:
        return (
            self.connection.getMetaData()
            .getTables(None, self.connection.getSchema(), name, None)
            .next()
        )

    def run(self, sql: str, *parameters: str) -> None:
        self._prepare(sql, parameters).executeUpdate()

    def number(self, sql: str, *parameters: str) -> int:
        result_set = self._prepare(sql, parameters).executeQuery()
        result_set.next()
        return result_set.getLong(1)

    def _prepare(self, sql: str, parameters: Sequence[str]):
        statement = self.connection.prepareStatement(sql)
        for index, value in enumerate(parameters, start=1):
            statement.setString(index, value)
        return statement


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)
