"""Scheduled star schema loads, with an audit table of row counts per run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.sql import quoted
from tillhouse.operators.star import build_customer_dimension
from tillhouse.plans.intake import DEFAULT_SETTINGS, LoadSettings
from tillhouse.plans.loads import check_for_star
from tillhouse.schemas import CUSTOMERS, PRODUCTS, STAR_TABLES, TRANSACTIONS, Table
from tillhouse.sources.scratch import scratch_space
from tillhouse.sources.warehouse import Warehouse, validate_folder_name

_COUNT_COLUMNS = ("rows_prepared", "rows_written", "rows_after")
LOAD_LEDGER = Table(
    "load_ledger",
    {
        "run": "string",
        "table_name": "string",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
)


def run_scheduled_load(
    raw_df: DataFrame,
    run_id: str,
    warehouse: Warehouse,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> None:
    """Append a run's feed to the star schema and write one row per table to ``LOAD_LEDGER``.

    ``rows_prepared`` counts the feed's rows for a table, including those already stored; ``rows_written`` the rows
    inserted; and ``rows_after`` the table's rows after the load. Rerunning a finished run is a no-op. Every write is
    tagged with ``run_id``, so retrying a failed run completes it, and the ledger counts rows from both attempts.
    """
    batch = f"run-{validate_folder_name(run_id)}"
    if batch in warehouse.batches(LOAD_LEDGER):
        return
    warehouse.create(*STAR_TABLES, LOAD_LEDGER)
    with scratch_space(warehouse.spark) as scratch_dir:
        validation = check_for_star(
            raw_df, warehouse, settings, warehouse, batch, scratch_dir
        )
        for table in STAR_TABLES:
            warehouse.append(
                table,
                validation.new[table],
                batch_size=settings.batch_size,
                batch=batch,
            )
        sales = settings.clean_for_star(validation.judged).filter(
            "reason IS NULL OR reason = 'already_stored'"
        )
        products = sales.select("product_id").dropna().distinct()
        prepared_rows = {
            CUSTOMERS: build_customer_dimension(sales),
            PRODUCTS: products,
            TRANSACTIONS: sales,
        }
        entries = (
            _build_ledger_entry(
                run_id,
                table,
                prepared_rows[table],
                warehouse.read(table, batch),
                warehouse.read(table),
            )
            for table in STAR_TABLES
        )
        warehouse.append(LOAD_LEDGER, reduce(DataFrame.union, entries), batch=batch)


def _build_ledger_entry(run_id: str, table: Table, *dfs: DataFrame) -> DataFrame:
    tagged_dfs = (df.selectExpr(f"{index} AS counted") for index, df in enumerate(dfs))
    count_exprs = (
        f"count_if(counted = {index}) AS {name}"
        for index, name in enumerate(_COUNT_COLUMNS)
    )
    return reduce(DataFrame.union, tagged_dfs).selectExpr(
        f"{quoted(run_id)} AS run", f"'{table.name}' AS table_name", *count_exprs
    )
