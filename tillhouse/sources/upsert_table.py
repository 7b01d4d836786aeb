"""Warehouse table upserts whose cost scales with the number of changed rows rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.sql import alias_expressions, struct_of
from tillhouse.operators.grouping import last_per_key
from tillhouse.schemas import Table
from tillhouse.sources.warehouse import BASE_BATCH, Warehouse


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Parquet files are immutable, and rewriting a large table for every micro-batch is too expensive. Each upsert
    therefore appends its rows as a numbered revision. Reads deduplicate by key, keeping the row with the highest
    ``precedence`` values and breaking ties by the latest revision. Once enough revisions have accumulated to double
    the table's size, it is compacted into a new version containing only the current rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        precedence: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self._warehouse = warehouse
        self._stored = replace(table, columns={**table.columns, "revision": "bigint"})
        self._precedence = (*precedence, "revision")
        self._compact_after = compact_after

    def read(self, predicate: str = "true") -> DataFrame:
        """Return the current rows. A ``predicate`` on key columns is pushed down to the scan."""
        return self._winners(predicate).drop("revision")

    def as_before(self, revision: int) -> DataFrame:
        """Return the snapshot preceding ``revision``, even if that revision has already been written."""
        return self.read(f"revision < {revision:d}")

    def upsert(self, df: DataFrame, revision: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the rows as written.

        Retrying with the latest revision number is idempotent.
        """
        if revision is None:
            revision = (
                self._warehouse.read(self._stored)
                .selectExpr("coalesce(max(revision) + 1, 0)")
                .first()[0]
            )
        if self._needs_compaction():
            self._warehouse.replace(
                self._stored, self._winners(f"revision < {revision:d}")
            )
        batch = f"r{revision:010d}"
        self._warehouse.append(
            self._stored, df.withColumn("revision", lit(revision)), batch=batch
        )
        return self._warehouse.read(self._stored, batch).drop("revision")

    def _winners(self, predicate: str) -> DataFrame:
        """Return the highest-precedence row for each key.

        The first batch holds most rows and already has unique keys, so only later batches are sorted by key.
        """
        batches = self._warehouse.batches(self._stored)
        stored_df = self._warehouse.read(self._stored).filter(predicate)
        if len(batches) <= 1:
            return stored_df
        base_df = self._warehouse.read(self._stored, batches[0]).filter(predicate)
        updates_df = last_per_key(
            stored_df.filter(f"revision >= {int(batches[1][1:])}"),
            self._stored.key,
            self._precedence,
        )
        key_expr = struct_of(self._stored.key)
        rank_expr = struct_of(self._precedence)

        def drop_superseded(df: DataFrame, other_df: DataFrame) -> DataFrame:
            is_superseded = expr(f"{key_expr} = _key AND {rank_expr} < _rank")
            return df.join(
                other_df.select(*alias_expressions(_key=key_expr, _rank=rank_expr)),
                is_superseded,
                "left_anti",
            )

        matched_base_df = base_df.join(
            updates_df.select(*alias_expressions(_key=key_expr)),
            expr(f"{key_expr} = _key"),
            "left_semi",
        )
        return drop_superseded(base_df, updates_df).unionByName(
            drop_superseded(updates_df, matched_base_df)
        )

    def _needs_compaction(self) -> bool:
        batches = self._warehouse.batches(self._stored)
        if len(batches) < self._compact_after:
            return False
        compacted_bytes = (
            self._warehouse.bytes_in(self._stored, BASE_BATCH)
            if BASE_BATCH in batches
            else 0
        )
        return self._warehouse.bytes_in(self._stored) >= 2 * compacted_bytes
