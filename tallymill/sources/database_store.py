"""JDBC backend for the traffic store.

Executors load a staging table in parallel, then a single transaction moves its rows into the target table. Writes are
atomic for readers, and failed or retried tasks do not create duplicates.
"""

import datetime
import functools
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampType
from pyspark.taskcontext import TaskContext

from tallymill.functions.dates import truncate_to_utc_hour
from tallymill.operators.columns import conform_to_schema
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable
from tallymill.sources.tables import STANDARD_TABLES

READ_CONNECTIONS = 8


class JdbcStore:
    def __init__(self, spark: SparkSession, url: str, connection: dict[str, str]):
        self.spark = spark
        self._url = url
        self._connection = connection

    def table(self, name: str, schema: str | None = None) -> "JdbcTable":
        return JdbcTable(self, name, schema or STANDARD_TABLES[name])

    def load(self, name: str, split_on: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the numeric or timestamp column ``split_on``.

        The ``numPartitions`` connection property sets the read parallelism. The first and last ranges are unbounded,
        and one partition also includes the nulls.
        """
        partition_options = {}
        if split_on:
            column = self._quoted(f'"{split_on}"')
            bounds_df = self.load(
                f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {name}) bounds"
            )
            lower_bound, upper_bound = bounds_df.select(
                *[F.col(bound).cast("string") for bound in bounds_df.columns]
            ).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": split_on,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                }
        properties = {
            "numPartitions": str(READ_CONNECTIONS),
            **self._connection,
            **partition_options,
        }
        return self.spark.read.jdbc(self._url, name, properties=properties)

    def save(self, rows: DataFrame, name: str, mode: str) -> None:
        rows.write.jdbc(self._url, name, mode=mode, properties=self._connection)

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[str]:
        """Load ``rows`` into a staging table, dropped on exit, and yield the SQL fragment that reads them after FROM.

        A task that fails after committing but before reporting success is retried and inserts its rows twice. Each
        attempt commits atomically, so selecting one attempt per task deduplicates the retries.
        """
        staging_table = f"staged_{uuid.uuid4().hex[:20]}"
        rows = _with_task_attempt(durable(rows))
        latest_attempts_sql = f'SELECT MAX("staging_attempt") FROM {staging_table} GROUP BY "staging_task"'
        self.save(rows.limit(0), staging_table, "errorifexists")
        try:
            self.save(rows, staging_table, "append")
            yield f'{staging_table} WHERE "staging_attempt" IN ({latest_attempts_sql})'
        finally:
            self.transaction(f"DROP TABLE {staging_table}")

    def transaction(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction. Use double quotes for quoted identifiers."""
        statements = [self._quoted(statement) for statement in statements]
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _quoted(self, sql: str) -> str:
        return sql.replace('"', self._quote)

    @functools.cached_property
    def _quote(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _connect(self) -> closing:
        """Open a connection in the driver JVM. Spark's JDBC source can read and append, but cannot run transactions."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._connection.items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))


class JdbcTable:
    """A database table whose writes are staged in parallel and then applied in a single transaction."""

    def __init__(self, store: JdbcStore, name: str, schema: str):
        self._store = store
        self._name = name
        self._schema = schema

    def create_if_absent(self) -> None:
        self._store.save(
            create_inline_dataframe(self._store.spark, [], self._schema),
            self._name,
            "ignore",
        )

    def read(self) -> DataFrame:
        fields = StructType.fromDDL(self._schema)
        partition_candidates = (
            field.name
            for field in fields
            if isinstance(field.dataType, (IntegralType, TimestampType))
        )
        return conform_to_schema(
            self._store.load(self._name, split_on=next(partition_candidates, None)),
            self._schema,
        )

    def append(self, rows: DataFrame) -> None:
        with self._staged(rows) as staged_rows:
            self._store.transaction(self._insert(staged_rows))

    def replace(self, rows: DataFrame) -> None:
        with self._staged(rows) as staged_rows:
            self._store.transaction(
                f"DELETE FROM {self._name}", self._insert(staged_rows)
            )

    def append_windows(self, rows: DataFrame) -> None:
        with self._staged(rows) as staged_rows:
            self._store.transaction(
                self._delete_periods(staged_rows), self._insert(staged_rows)
            )

    def replace_hours(
        self, rows: DataFrame, hours: Sequence[datetime.datetime] = ()
    ) -> None:
        lineage_table = self._misfiled()
        with (
            self._staged(rows) as staged_rows,
            self._store.staged(self._stamps(hours)) as staged_hours,
        ):
            delete_statements = [
                table._delete_periods(periods)
                for table in (self, lineage_table)
                for periods in (staged_hours, staged_rows)
            ]
            self._store.transaction(*delete_statements, self._insert(staged_rows))

    def replace_report(self, rows: DataFrame, hour: datetime.datetime) -> None:
        rows = conform_to_schema(rows, self._schema)
        lineage_table = self._misfiled()
        report_hour = F.lit(truncate_to_utc_hour(hour))
        lineage_df = lineage_table.read()
        event_hour = F.col("timestamp")
        old_outgoing_df = lineage_df.filter(F.col("folder") == report_hour).drop(
            "folder"
        )
        new_outgoing_df = rows.filter(event_hour != report_hour)
        # SQL cannot delete just one of two identical rows, so rewrite every affected hour in full.
        other_hours_df = (
            old_outgoing_df.union(new_outgoing_df).select("timestamp").distinct()
        )
        retained_df = (
            self.read()
            .join(other_hours_df, "timestamp", "semi")
            .select(*rows.columns)
            .exceptAll(old_outgoing_df)
        )
        incoming_df = lineage_df.filter(event_hour == report_hour).drop("folder")
        with (
            self._staged(rows.union(retained_df).union(incoming_df)) as staged_rows,
            lineage_table._staged(
                new_outgoing_df.withColumn("folder", report_hour)
            ) as staged_lineage,
            self._store.staged(self._stamps([hour])) as staged_report_hour,
            self._store.staged(other_hours_df) as staged_other_hours,
        ):
            self._store.transaction(
                self._delete_periods(staged_report_hour),
                self._delete_periods(staged_other_hours),
                self._insert(staged_rows),
                lineage_table._delete_periods(staged_report_hour, "folder"),
                lineage_table._insert(staged_lineage),
            )

    def _misfiled(self) -> "JdbcTable":
        """Return the lineage table, which holds copies of rows that came from another hour's archive partition.

        It records that partition in ``folder``, a column the main table does not have.
        """
        lineage_table = JdbcTable(
            self._store, f"{self._name}_misfiled", f"{self._schema}, folder timestamp"
        )
        self.create_if_absent()
        lineage_table.create_if_absent()
        return lineage_table

    def _stamps(self, hours: Sequence[datetime.datetime]) -> DataFrame:
        return create_inline_dataframe(
            self._store.spark,
            [(truncate_to_utc_hour(hour),) for hour in hours],
            "timestamp timestamp",
        )

    def _staged(self, rows: DataFrame) -> AbstractContextManager[str]:
        self.create_if_absent()
        return self._store.staged(conform_to_schema(rows, self._schema))

    def _delete_periods(self, source_sql: str, column: str = "timestamp") -> str:
        return f'DELETE FROM {self._name} WHERE "{column}" IN (SELECT "timestamp" FROM {source_sql})'

    def _insert(self, source_sql: str) -> str:
        columns = ", ".join(
            f'"{name}"' for name in StructType.fromDDL(self._schema).names
        )
        return (
            f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {source_sql}"
        )


def _with_task_attempt(rows: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def get_task_attempt_id(partition_ids: pa.Array) -> pa.Array:
        return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

    tagged_df = rows.withColumn("staging_task", F.spark_partition_id())
    return tagged_df.withColumn("staging_attempt", get_task_attempt_id("staging_task"))
