"""JDBC upsert sink. The database's JDBC driver jar must be on Spark's classpath."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


class JdbcSink:
    """A sink that upserts into an existing table. Each batch must have at most one row per key.

    Tasks load the batch into a staging table in parallel. One transaction then updates matching
    rows and inserts the rest, so writes are idempotent. Keys are compared using the database's
    rules for the key column, such as its collation.

    To read a large table in parallel, pass ``read_predicates``: one condition per partition, in
    the database's SQL dialect. Every row must match exactly one of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        key: str,
        properties: Mapping[str, str] | None = None,
        read_predicates: Sequence[str] = ("1 = 1",),
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._key = key
        self._properties = dict(properties or {})
        self._read_predicates = list(read_predicates)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows into the target table by key."""
        staging = f"{self._table}_{uuid.uuid4().hex[:8]}"
        column_list = ", ".join(rows.columns)
        no_data_clause = (
            "WITH NO DATA" if self._url.startswith("jdbc:derby:") else "WHERE 1 = 0"
        )
        self.execute(
            f"CREATE TABLE {staging} AS SELECT {column_list} FROM {self._table} {no_data_clause}"
        )
        try:
            rows.write.jdbc(self._url, staging, "append", self._properties)
            self.execute(
                f"CREATE INDEX key_of_{staging[-8:]} ON {staging} ({self._key})"
            )
            self.execute(*self._upsert_statements(staging, rows.columns))
        finally:
            self.execute(f"DROP TABLE {staging}")

    def read(self) -> DataFrame:
        """Read the table and lowercase its column names."""
        df = self._spark.read.jdbc(
            self._url,
            self._table,
            predicates=self._read_predicates,
            properties=self._properties,
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single database transaction."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _upsert_statements(self, staging: str, columns: list[str]) -> tuple[str, str]:
        """Build the UPDATE and INSERT. ``DISTINCT`` drops duplicates staged by task retries."""
        table = self._table
        key = self._key
        column_list = ", ".join(columns)
        join_condition = f"{staging}.{key} = {table}.{key}"
        assignments = ", ".join(
            f"{name} = (SELECT DISTINCT {name} FROM {staging} WHERE {join_condition})"
            for name in columns
            if name != key
        )
        return (
            f"UPDATE {table} SET {assignments} WHERE {key} IN (SELECT {key} FROM {staging})",
            f"INSERT INTO {table} ({column_list}) SELECT DISTINCT {column_list} FROM {staging} "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {join_condition})",
        )
