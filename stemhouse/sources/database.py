"""JDBC connector for relational databases, with parallel reads and atomic loads."""

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    isnull,
    lit,
    octet_length,
)
from pyspark.sql.types import StructType

from stemhouse.operators.shape import conform_to_schema, empty_dataframe, quoted
from stemhouse.storage.scratch import Materialized, Scratch

INSERT_BATCH_ROWS = 10_000
# By default, some JDBC drivers fetch ten rows at a time and others fetch the entire result set.
READ_OPTIONS = {"fetchsize": "10000"}
MAX_TEXT_KEY_LENGTH = 4000
STAGING_ATTEMPTS = 3
# Disable the log file in the working directory. Large pages and infrequent checkpoints speed up
# bulk inserts.
EMBEDDED_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageSize": "32768",
    "derby.storage.logSwitchInterval": "134217728",
    "derby.storage.checkpointInterval": "134217728",
}


@dataclass(frozen=True)
class Database:
    """A database client. `options` are Spark's JDBC options, such as `user` and `password`.

    The URL and options are excluded from `repr` to keep them out of logs. `connections` limits the
    number of tasks that access the database concurrently.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create a client from env vars `<prefix>_URL`, `<prefix>_USER` and `<prefix>_PASSWORD`."""
        auth = {
            key: os.environ.get(f"{prefix}_{key.upper()}")
            for key in ("user", "password")
        }
        options = {key: value for key, value in auth.items() if value is not None}
        return cls(spark, os.environ[f"{prefix}_URL"], options)

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database's SQL dialect and read the result over a single connection.

        For a large result, `scan` the query as `(<sql>) alias` with a `split_on` column instead.
        """
        return self._reader().option("query", sql).load()

    def scan(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        where: Sequence[Column | str] = (),
        group_by: Sequence[str] = (),
        split_on: str | None = None,
    ) -> DataFrame:
        """Read the rows matching all predicates, or their distinct `group_by` values if given.

        Spark pushes column selection and predicates down to the database. `split_on` is a numeric
        or date partition column for parallel reads; rows where it is null are included.
        """
        reader = self._reader().option("dbtable", table)
        if split_on:
            key = self._identifier(split_on)
            bounds = self.query(
                f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}"
            )
            lower, upper = bounds.select(
                *(col(c).cast("string") for c in bounds.columns)
            ).first()
            if lower is not None:
                reader.options(
                    partitionColumn=split_on, lowerBound=lower, upperBound=upper
                )
        df = reader.option("numPartitions", self.connections).load()
        for predicate in where:
            df = df.filter(predicate)
        if group_by:
            df = df.select(*map(quoted, group_by)).distinct()
        return df.select(*map(quoted, columns)) if columns else df

    def create(self, table: str, schema: StructType | str) -> None:
        """Create the table if it does not exist."""
        self.bulk_insert(table, empty_dataframe(self.spark, schema), mode="ignore")

    def append(self, table: str, batch: DataFrame) -> int:
        """Append the batch to the table."""
        return self._load(table, batch, [])

    def reload(self, table: str, batch: DataFrame) -> int:
        """Replace all rows in the table with the batch."""
        return self._load(table, batch, [f"DELETE FROM {table}"])

    def replace_where(
        self, table: str, batch: DataFrame, predicates: Sequence[str]
    ) -> int:
        """Replace the rows matching all predicates, which use the database's SQL dialect."""
        return self._load(table, batch, [_delete_statement(table, predicates)])

    def replace_by_key(self, table: str, batch: DataFrame, keys: Sequence[str]) -> int:
        """Upsert the batch by deleting rows with matching keys and inserting the new rows.

        Key comparison is null-safe, and trailing spaces are significant. The distinct keys are
        staged and matched by plain equality so the database can use a hash join or an index. This
        requires one DELETE for each combination of null key columns.
        """
        with Scratch(self.spark) as scratch, self._staging_table(table) as staging:
            materialized = scratch.hold(batch)
            if not materialized.count:
                return 0
            self.create(table, batch.schema)
            keys_df = conform_to_schema(
                materialized.rows, self.scan(table, keys).schema
            ).distinct()
            deletes = [
                self._delete_matches(table, staging, keys_df.dtypes, null_mask)
                for null_mask in self._stage_keys(staging, keys_df, scratch)
            ]
            return self._swap_in(table, materialized, deletes)

    def delete_where(self, table: str, predicates: Sequence[str]) -> int:
        """Delete the rows matching all predicates and return the number deleted."""
        return self.execute(_delete_statement(table, predicates))[0]

    def equals(self, column: str, value: int | datetime) -> str:
        """Build the predicate `column = value` in the database's dialect."""
        return f"{self._identifier(column)} = {_sql_literal(value)}"

    def at_least(self, column: str, value: int | datetime) -> str:
        """Build the predicate `column >= value` in the database's dialect."""
        return f"{self._identifier(column)} >= {_sql_literal(value)}"

    def at_most(self, column: str, value: int | datetime) -> str:
        """Build the predicate `column <= value` in the database's dialect."""
        return f"{self._identifier(column)} <= {_sql_literal(value)}"

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self.query(f"SELECT COUNT(*) AS figure FROM {table}").first()[0])

    def highest(
        self, table: str, column: str, predicates: Sequence[str] = ()
    ) -> int | None:
        """Query the database for a column's maximum over the rows matching all predicates."""
        source = f"{table} WHERE {_and_predicates(predicates)}" if predicates else table
        max_df = self.query(
            f"SELECT MAX({self._identifier(column)}) AS figure FROM {source}"
        )
        return max_df.first()[0]

    def execute(self, *statements: str) -> list[int]:
        """Run the statements in one transaction and return the affected row count for each."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeUpdate(sql)
                    for sql in statements
                ]
            except BaseException:
                connection.rollback()
                raise
            connection.commit()
            return row_counts

    def bulk_insert(self, table: str, df: DataFrame, mode: str = "append") -> None:
        """Insert rows in parallel, matching columns by name. Each task commits independently."""
        default_options = {
            "batchsize": INSERT_BATCH_ROWS,
            "numPartitions": self.connections,
        }
        writer = df.write.format("jdbc").options(**default_options | self.options)
        writer.options(url=self.url, dbtable=table).mode(mode).save()

    def _load(self, table: str, batch: DataFrame, deletes: Sequence[str]) -> int:
        """Load the batch atomically, creating the table if needed. An empty batch is a no-op."""
        with Scratch(self.spark) as scratch:
            materialized = scratch.hold(batch)
            if not materialized.count:
                return 0
            self.create(table, batch.schema)
            return self._swap_in(table, materialized, deletes)

    def _swap_in(self, table: str, batch: Materialized, deletes: Sequence[str]) -> int:
        """Stage the batch, then run the deletes and the insert in one transaction.

        A failure at any point leaves the existing rows unchanged. Columns missing from the batch
        get the table's default values.
        """
        df = conform_to_schema(batch.rows, self.scan(table).schema)
        batch_cols = {name.lower() for name in batch.rows.columns}
        columns = ", ".join(
            self._identifier(c) for c in df.columns if c.lower() in batch_cols
        )
        with self._staging_table(table) as staging:
            self._stage(staging, Materialized(df, batch.count))
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
            )
            self.execute(*deletes, insert_sql)
        return batch.count

    def _stage_keys(self, staging: str, keys: DataFrame, scratch: Scratch) -> list[int]:
        """Stage keys as `key_<n>` columns with a `nulls` bitmask and return the distinct masks."""
        keys = keys.toDF(*(f"key_{i}" for i in range(len(keys.columns))))
        string_cols = [name for name, dtype in keys.dtypes if dtype == "string"]
        null_mask = sum(
            isnull(name).cast("int") * 2**i for i, name in enumerate(keys.columns)
        )
        materialized = scratch.hold(
            keys.withColumn("nulls", null_mask).fillna(""),
            longest=F.max(array_max(array(lit(0), *map(octet_length, string_cols)))),
            masks=collect_set("nulls"),
        )
        if materialized.metrics["longest"] >= MAX_TEXT_KEY_LENGTH:
            raise ValueError(
                f"text in a key must be shorter than {MAX_TEXT_KEY_LENGTH} bytes"
            )
        column_types = ", ".join(
            f"{name} VARCHAR({MAX_TEXT_KEY_LENGTH})" for name in string_cols
        )
        type_options = {"createTableColumnTypes": column_types} if string_cols else {}
        replace(self, options={**self.options, **type_options})._stage(
            staging, materialized
        )
        return materialized.metrics["masks"]

    def _delete_matches(
        self, table: str, staging: str, keys: Sequence[tuple[str, str]], null_mask: int
    ) -> str:
        """Build the DELETE statement for rows matching the staged keys with the given null mask."""
        null_checks = []
        conditions = [f"incoming.{self.equals('nulls', null_mask)}"]
        for i, (key, dtype) in enumerate(keys):
            target = f"{table}.{self._identifier(key)}"
            source = f"incoming.{self._identifier(f'key_{i}')}"
            if null_mask >> i & 1:
                null_checks.append(f"{target} IS NULL")
            elif dtype != "string":
                conditions.append(f"{target} = {source}")
            elif self.url.startswith("jdbc:derby:"):
                # Spark stores strings as CLOB in Derby, and Derby cannot compare CLOB values.
                conditions.append(
                    f"CAST({target} AS VARCHAR({MAX_TEXT_KEY_LENGTH})) = {source}"
                )
                conditions.append(f"LENGTH({target}) = LENGTH({source})")
            else:
                conditions.append(f"{target} = {source}")
                conditions.append(
                    f"{{fn CONCAT({target}, '.')}} = {{fn CONCAT({source}, '.')}}"
                )
        exists = f"EXISTS (SELECT 1 FROM {staging} incoming WHERE {_and_predicates(conditions)})"
        return _delete_statement(table, [*null_checks, exists])

    @contextmanager
    def _staging_table(self, target_table: str) -> Iterator[str]:
        """Yield a unique staging table name in the target's schema, and drop that table on exit."""
        schema, dot, _ = target_table.rpartition(".")
        staging = f"{schema}{dot}staging_{uuid4().hex[:16]}"
        try:
            yield staging
        finally:
            with suppress(Py4JJavaError):
                self.execute(f"DROP TABLE {staging}")

    def _stage(self, staging: str, batch: Materialized) -> None:
        """Write the batch to the staging table, retrying on a row count mismatch.

        A task that is rerun after it has committed inserts duplicate rows.
        """
        for _ in range(STAGING_ATTEMPTS):
            self.bulk_insert(staging, batch.rows, mode="overwrite")
            if self.count(staging) == batch.count:
                return
        raise RuntimeError(f"could not stage exactly {batch.count} rows")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **READ_OPTIONS | self.options, url=self.url
        )

    def _identifier(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _sql_literal(value: int | datetime) -> str:
    return f"{{ts '{value}'}}" if isinstance(value, datetime) else str(int(value))


def _and_predicates(predicates: Sequence[str]) -> str:
    if not predicates:
        raise ValueError("at least one predicate is needed")
    return " AND ".join(f"({sql})" for sql in predicates)


def _delete_statement(table: str, predicates: Sequence[str]) -> str:
    return f"DELETE FROM {table} WHERE {_and_predicates(predicates)}"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the same load interface as the warehouse's Parquet tables."""

    database: Database
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table, creating an empty one first if it does not exist."""
        self.database.create(self.name, self.schema)
        return conform_to_schema(self.database.scan(self.name), self.schema)

    def count(self) -> int:
        self.database.create(self.name, self.schema)
        return self.database.count(self.name)

    def highest(self, column: str, before_load: int | None = None) -> int:
        """Return a column's maximum (0 if none), across all loads or those before `before_load`."""
        self.database.create(self.name, self.schema)
        predicates = (
            [self.database.at_most("load_no", before_load - 1)] if before_load else []
        )
        return int(self.database.highest(self.name, column, predicates) or 0)

    def reload(self, batch: DataFrame) -> int:
        return self.database.reload(self.name, conform_to_schema(batch, self.schema))

    def replace_by_key(self, batch: DataFrame, keys: Sequence[str]) -> int:
        return self.database.replace_by_key(
            self.name, conform_to_schema(batch, self.schema), keys
        )

    def put(self, batch: DataFrame, load_no: int) -> None:
        """Overwrite the given load with the batch, even if empty. Requires a `load_no` column."""
        df = conform_to_schema(batch.withColumn("load_no", lit(load_no)), self.schema)
        predicates = [self.database.equals("load_no", load_no)]
        if not self.database.replace_where(self.name, df, predicates):
            self.database.create(self.name, self.schema)
            self.database.delete_where(self.name, predicates)


@contextmanager
def database_or_stand_in(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield the given database, or an empty in-memory Derby database that is dropped on exit.

    Derby is embedded in the driver JVM and opens no port, so it only works in local mode.
    """
    if database:
        yield database
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "executors in other processes cannot see the stand-in: pass a Database"
        )
    java = spark._jvm.java
    for setting, value in EMBEDDED_DERBY_SETTINGS.items():
        java.lang.System.setProperty(setting, value)
    url = f"jdbc:derby:memory:{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=4)
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
