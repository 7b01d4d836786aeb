"""Read transactions from a stored star schema, combining batch-loaded and streamed records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.errors import InputError
from tillhouse.functions.dates import month_label
from tillhouse.schemas import FEED_ORDER, TRANSACTIONS
from tillhouse.sources.database import Database
from tillhouse.sources.upsert_table import UpsertTable
from tillhouse.sources.warehouse import Warehouse

LIVE_TRANSACTIONS = replace(
    TRANSACTIONS,
    name="live_transactions",
    columns={
        **TRANSACTIONS.columns,
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
    },
    dated_by=None,
)


def live_transactions(warehouse: Warehouse) -> UpsertTable:
    """Return the streaming fact table, which keeps the latest record by arrival regardless of processing order."""
    return UpsertTable(warehouse, LIVE_TRANSACTIONS, precedence=FEED_ORDER)


def read_current_transactions(
    store: Warehouse | Database, month: str | None = None
) -> DataFrame:
    """Read transactions, optionally for one month (YYYY-MM). Streamed versions override batch-loaded ones."""
    is_warehouse = isinstance(store, Warehouse)
    sales_df = (
        store.read_months(TRANSACTIONS, [month])
        if month and is_warehouse
        else store.read(TRANSACTIONS)
    )
    if is_warehouse and store.batches(LIVE_TRANSACTIONS):
        live_df = TRANSACTIONS.conform(live_transactions(store).read())
        sales_df = sales_df.join(live_df, "transaction_id", "left_anti").unionByName(
            live_df
        )
    return sales_df.filter(month_label("date_std") == month) if month else sales_df


def require_transactions(
    store: Warehouse | Database, month: str | None = None
) -> DataFrame:
    """Return the result of ``read_current_transactions``, raising ``InputError`` if it is empty.

    Use this for jobs whose output would be misleading on empty input.
    """
    sales_df = read_current_transactions(store, month)
    if sales_df.isEmpty():
        raise InputError(
            "the star holds no records" + (f" of {month}" if month else "")
        )
    return sales_df
