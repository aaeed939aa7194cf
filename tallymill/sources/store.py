"""The traffic store: the user table and four result tables, backed by Parquet or a relational database.

All writes except ``append`` are idempotent, so jobs can be rerun and streams restarted safely.
"""

import datetime
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.database_store import JdbcStore
from tallymill.sources.folder_store import FolderStore
from tallymill.sources.tables import RESULT_TABLES, USER_TABLE


class Table(Protocol):
    """A table in the store. Input columns are matched by name and cast to the table's schema."""

    def create_if_absent(self) -> None: ...

    def read(self) -> DataFrame: ...

    def append(self, rows: DataFrame) -> None: ...

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Only use this on tables that are never written any other way."""

    def append_windows(self, rows: DataFrame) -> None:
        """Append the rows of newly closed windows. Replaying the same windows does not create duplicates."""

    def replace_hours(
        self, rows: DataFrame, hours: Sequence[datetime.datetime] = ()
    ) -> None:
        """Overwrite the event hours present in ``rows`` and clear any additional ``hours``."""

    def replace_report(self, rows: DataFrame, hour: datetime.datetime) -> None:
        """Replace only the rows derived from the archive partition for ``hour``.

        A message archived in the wrong partition produces rows with a different event hour. They coexist with that
        hour's other rows until their source partition is reprocessed or the whole event hour is overwritten.
        """


class Store(Protocol):
    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the named table. ``schema`` is optional for the standard tables."""


def open_store(spark: SparkSession, location: str, **connection: str) -> Store:
    """Open a store at a ``jdbc:`` URL with connection properties (``user``, ``password``, ...), or in a directory."""
    return (
        JdbcStore(spark, location, connection)
        if location.startswith("jdbc:")
        else FolderStore(spark, location)
    )


def provision(store: Store, users_df: DataFrame) -> None:
    """Create any missing result tables and reload the user table, preserving existing results."""
    for name in RESULT_TABLES:
        store.table(name).create_if_absent()
    store.table(USER_TABLE).replace(users_df)
