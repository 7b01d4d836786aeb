"""A database of versioned Parquet tables with atomic writes.

Table data is stored in ``<location>/<table>/<version>/<batch>/``, and the highest version is current. Spark writes
to a hidden staging folder that is then renamed into place, so the file system must support atomic folder renames,
as it must for streaming checkpoints. Each table assumes a single writer. Earlier versions are never deleted:
active readers may still use them, and they allow a bad load to be rolled back.

Tables with ``dated_by`` set are partitioned by month within each batch. A version may overwrite only some months;
it then references the remaining partitions in a manifest, without moving them.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import StorageError
from tillhouse.functions.dates import month_label
from tillhouse.functions.sql import quoted
from tillhouse.schemas import Table, to_ddl
from tillhouse.sources.folders import HadoopFileSystem

BASE_BATCH = "base"

# Month partition values as YYYY-MM, with None for rows with a null date.
Months = Collection[str | None]

_INHERITED = "_inherited"


def generate_batch_name() -> str:
    """Return a unique batch name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a valid, non-hidden folder name; otherwise raise ``StorageError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise StorageError(
            f"{name!r} must start with a letter or digit, and hold only those, '_' and '-'"
        )
    return name


def cluster_by_month(table: Table, df: DataFrame) -> DataFrame:
    """Add a ``month`` column, then range-partition and sort by month, the other indexed columns and the key.

    Clustering serves the purpose of a database index: readers prune month partitions and skip files and pages using
    Parquet statistics. The key is the last sort column, so even a single month, region and product can span many tasks.
    """
    sort_columns = (
        "month",
        *(name for name in table.indexed if name != table.dated_by),
        *table.key,
    )
    return (
        df.withColumn("month", month_label(table.dated_by))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )


class Warehouse:
    """Parquet tables under ``location``, registered in the Spark catalog as ``<database>.<table>`` on creation."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self._folders = HadoopFileSystem(spark, location)
        self.location = self._folders.qualified(location)
        self.database = (
            database
            or f"sales_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def create(self, *tables: Table) -> None:
        """Create the database, tables and columns if they are missing, preserving existing data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {quoted(self.location)}"
        )
        for table in tables:
            self._folders.make(self.folder_of(table))
            if self.spark.catalog.tableExists(self.sql_name(table)):
                self._update_catalog(table)
                existing_columns = self.spark.table(self.sql_name(table)).columns
                if missing_columns := {
                    name: dtype
                    for name, dtype in table.columns.items()
                    if name not in existing_columns
                }:
                    self.spark.sql(
                        f"ALTER TABLE {self.sql_name(table)} ADD COLUMNS ({to_ddl(missing_columns)})"
                    )
            else:
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({to_ddl(table.columns)}) "
                    f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {quoted(self._contents(table))}"
                )

    def read(self, table: Table, batch: str = "") -> DataFrame:
        """Read a snapshot of the table or one of its batches. Later writes do not affect the returned DataFrame."""
        folder = f"{self.folder_of(table)}/{batch}"
        reader = self.spark.read.option("recursiveFileLookup", True)
        if not self._folders.is_empty(folder) or (not batch and self._inherited(table)):
            reader = (
                reader.schema(to_ddl(table.columns))
                if table.columns
                else reader.option("mergeSchema", True)
            )
            return reader.parquet(folder if batch else self._contents(table))
        if not table.columns:
            raise StorageError(
                f"nothing has been written to {table.name} in {self.location}"
            )
        return table.without_rows(self.spark)

    def read_months(self, table: Table, months: Months) -> DataFrame:
        """Read the given month partitions without listing or opening files in any other partition."""
        root = self._table_folder(table)
        partition_paths = [
            f"{root}/{folder}"
            for folder, month in self._month_folders(table).items()
            if month in months
        ]
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*partition_paths)
            if partition_paths
            else table.without_rows(self.spark)
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        batch_size: int | None = None,
        batch: str | None = None,
    ) -> None:
        """Append ``df`` as one batch, with at most ``batch_size`` rows per file.

        Appends are idempotent per batch name, so retries are safe. ``df`` is evaluated even if the batch already
        exists, because a streaming micro-batch only commits its state when it is consumed.
        """
        with self.appending(table, df, batch_size=batch_size, batch=batch):
            pass

    def replace(
        self, table: Table, df: DataFrame, *, batch_size: int | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        with self.replacing(table, df, batch_size=batch_size):
            pass

    @contextmanager
    def appending(
        self,
        table: Table,
        df: DataFrame,
        *,
        batch_size: int | None = None,
        batch: str | None = None,
    ) -> Iterator[None]:
        """Stage an ``append`` on entry and commit it only if the ``with`` block succeeds."""
        folder = self.folder_of(table)
        target_dir = f"{folder}/{validate_folder_name(batch or generate_batch_name())}"
        with self._folders.temporary_folder(folder, "_pending") as staging_dir:
            self._write(table, df, f"{staging_dir}/{table.name}", batch_size)
            yield
            if not self._folders.exists(target_dir):
                self._folders.rename(f"{staging_dir}/{table.name}", target_dir)
        if self.spark.catalog.tableExists(self.sql_name(table)):
            self.spark.catalog.refreshTable(self.sql_name(table))

    @contextmanager
    def replacing(
        self,
        table: Table,
        df: DataFrame,
        *,
        batch_size: int | None = None,
        months: Months | None = None,
    ) -> Iterator[None]:
        """Stage a ``replace`` on entry and commit it only if the ``with`` block succeeds.

        If ``months`` is given, only those partitions are overwritten, and rows for other months are appended.
        """
        target_dir = self._version_folder(table, self._version(table) + 1)
        existing_partitions = {} if months is None else self._month_folders(table)
        with self._folders.temporary_folder(
            self._table_folder(table), "_pending"
        ) as staging_dir:
            self._write(
                table, df, f"{staging_dir}/{table.name}/{BASE_BATCH}", batch_size
            )
            if retained_partitions := [
                folder
                for folder, month in existing_partitions.items()
                if month not in months
            ]:
                self._folders.write_file(
                    f"{staging_dir}/{table.name}/{_INHERITED}",
                    "\n".join(retained_partitions).encode(),
                )
            yield
            self._folders.rename(f"{staging_dir}/{table.name}", target_dir)
        if self.spark.catalog.tableExists(self.sql_name(table)):
            self._update_catalog(table)

    def batches(self, table: Table) -> list[str]:
        """List the batch names in the table's current version."""
        return self._folders.names_in(self.folder_of(table))

    def bytes_in(self, table: Table, batch: str = "") -> int:
        """Return the size in bytes of the table or one of its batches."""
        return self._folders.bytes_in(f"{self.folder_of(table)}/{batch}")

    def sql_name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def folder_of(self, table: Table) -> str:
        """Return the folder of the table's current version."""
        return self._version_folder(table, self._version(table))

    def _update_catalog(self, table: Table) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(table)} SET LOCATION {quoted(self._contents(table))}"
        )

    def _contents(self, table: Table) -> str:
        """Return a glob pattern matching the current version and its inherited partitions."""
        root, _, version = self.folder_of(table).rpartition("/")
        inherited_partitions = self._inherited(table)
        return (
            f"{root}/{{{','.join([version, *inherited_partitions])}}}"
            if inherited_partitions
            else f"{root}/{version}"
        )

    def _inherited(self, table: Table) -> list[str]:
        if table.dated_by and self._folders.exists(
            manifest_path := f"{self.folder_of(table)}/{_INHERITED}"
        ):
            return self._folders.read_file(manifest_path).decode().splitlines()
        return []

    def _month_folders(self, table: Table) -> dict[str, str | None]:
        """Map each partition folder, relative to the table root, to its month."""
        root, _, version = self.folder_of(table).rpartition("/")
        batch_paths = (f"{version}/{batch}" for batch in self.batches(table))
        version_partitions = [
            f"{path}/{name}"
            for path in batch_paths
            for name in self._folders.names_in(f"{root}/{path}")
        ]
        month_by_folder = {
            folder: folder.partition("/month=")[2]
            for folder in (*self._inherited(table), *version_partitions)
        }
        if not all(month_by_folder.values()):
            raise StorageError(
                f"{table.name} is not divided by month; replace it once with its own rows"
            )
        return {
            folder: None if month == "__HIVE_DEFAULT_PARTITION__" else month
            for folder, month in month_by_folder.items()
        }

    def _version(self, table: Table) -> int:
        names = self._folders.names_in(self._table_folder(table))
        return max(
            (int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()),
            default=0,
        )

    def _version_folder(self, table: Table, version: int) -> str:
        return f"{self._table_folder(table)}/v{version:06d}"

    def _table_folder(self, table: Table) -> str:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", table.name):
            raise StorageError(
                f"the table name {table.name!r} must be a letter followed by letters, digits or '_'"
            )
        return f"{self.location}/{table.name}"

    @staticmethod
    def _write(table: Table, df: DataFrame, path: str, batch_size: int | None) -> None:
        df = table.conform(df)
        writer = (
            cluster_by_month(table, df).write.partitionBy("month")
            if table.dated_by
            else df.write
        )
        writer.option("maxRecordsPerFile", batch_size or 0).parquet(path)
