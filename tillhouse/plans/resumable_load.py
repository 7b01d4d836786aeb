"""A star schema load that commits in batches and can resume after an interruption at any point."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame

from tillhouse.errors import StorageError
from tillhouse.functions.sql import with_sql_columns
from tillhouse.plans.intake import DEFAULT_SETTINGS, LoadSettings
from tillhouse.plans.loads import check_for_star
from tillhouse.schemas import CUSTOMERS, PRODUCTS, STAR_TABLES, TRANSACTIONS, to_ddl
from tillhouse.session import run_together
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.scratch import scratch_space
from tillhouse.sources.warehouse import Warehouse, validate_folder_name

log = logging.getLogger(__name__)

_LARGE_TASK_ROWS = 5_000_000
_MIN_BATCHES_PER_TASK = 4


class ResumableLoad:
    """A warehouse load that can span multiple runs, identified by its ``load_id``.

    All progress is stored in the warehouse. Each batch is committed to the fact table atomically under its own name,
    so the table doubles as the commit log: a batch is listed if and only if its rows are present. No other job may
    write to the star schema until the load has finished.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str,
        settings: LoadSettings = DEFAULT_SETTINGS,
    ):
        self._warehouse = warehouse
        self._load_id = validate_folder_name(load_id)
        self._settings = settings
        self._folders = HadoopFileSystem(warehouse.spark, warehouse.location)
        self._home = f"{warehouse.location}/loads/{load_id}"

    def is_prepared(self) -> bool:
        """Return whether the batches are already staged, in which case the feed is no longer needed."""
        return self._folders.exists(f"{self._home}/batches")

    def prepare(self, raw_df: DataFrame, rows_per_batch: int) -> None:
        """Clean the feed, write the quarantine and dimension tables, and stage the transactions in batches.

        Does nothing if the load is already prepared. Retrying after a failure does not create duplicates.
        """
        if rows_per_batch < 1:
            raise ValueError("rows_per_batch must be at least 1")
        if self.is_prepared():
            return
        warehouse = self._warehouse
        batch_size = self._settings.batch_size
        warehouse.create(*STAR_TABLES)
        with scratch_space(
            warehouse.spark
        ) as scratch_dir, self._folders.temporary_folder(
            self._home, "_new"
        ) as staging_dir:
            validation = check_for_star(
                raw_df, warehouse, self._settings, warehouse, self._load_id, scratch_dir
            )
            report = validation.report
            new_rows = validation.new
            writer = _assign_batches(
                new_rows[TRANSACTIONS], report.accepted, rows_per_batch
            ).write.partitionBy("batch")
            run_together(
                warehouse.spark,
                lambda: warehouse.append(
                    CUSTOMERS, new_rows[CUSTOMERS], batch_size=batch_size
                ),
                lambda: warehouse.append(
                    PRODUCTS, new_rows[PRODUCTS], batch_size=batch_size
                ),
                lambda: writer.parquet(f"{staging_dir}/batches"),
            )
            self._folders.rename(f"{staging_dir}/batches", f"{self._home}/batches")

    def commit(self, max_batches: int | None = None) -> int:
        """Commit pending batches to the fact table one at a time and return the number remaining.

        ``max_batches`` limits the batches committed in this run, for example to stay within a maintenance window.
        """
        if not self.is_prepared():
            raise StorageError(f"the load {self._load_id} has not been prepared")
        # A later merge rewrites the fact table without its batch names, so completion needs a separate marker.
        if self._folders.exists(f"{self._home}/finished"):
            return 0
        partitions = self._folders.names_in(f"{self._home}/batches")
        batch_names = {
            partition: f"{self._load_id}-{partition.replace('=', '-')}"
            for partition in partitions
        }
        committed = set(self._warehouse.batches(TRANSACTIONS))
        pending = [
            partition
            for partition in partitions
            if batch_names[partition] not in committed
        ]
        to_commit = pending[:max_batches]
        for partition in to_commit:
            batch_df = self._warehouse.spark.read.schema(
                to_ddl(TRANSACTIONS.columns)
            ).parquet(f"{self._home}/batches/{partition}")
            self._warehouse.append(
                TRANSACTIONS,
                batch_df,
                batch_size=self._settings.batch_size,
                batch=batch_names[partition],
            )
            log.info("committed %s", batch_names[partition])
        if to_commit == pending:
            self._folders.make(f"{self._home}/finished")
        return len(pending) - len(to_commit)


def _assign_batches(sales: DataFrame, row_count: int, rows_per_batch: int) -> DataFrame:
    """Hash each task's rows across a subset of the batches. Any assignment is valid, and this one avoids a shuffle.

    When batches are much larger than tasks, each task writes to only a few batches to avoid small files.
    """
    num_batches = max(1, math.ceil(row_count / rows_per_batch))
    batches_per_task = min(
        num_batches,
        _MIN_BATCHES_PER_TASK * math.ceil(_LARGE_TASK_ROWS / rows_per_batch),
    )
    batch_sql = f"(bigint(spark_partition_id()) * {batches_per_task} + pmod(xxhash64(transaction_id), {batches_per_task})) % {num_batches}"
    return with_sql_columns(TRANSACTIONS.conform(sales), batch=batch_sql)
