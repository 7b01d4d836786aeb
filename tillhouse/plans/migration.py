"""Migrate the wide table to a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import fill_missing_customers
from tillhouse.operators.keys import require_valid_keys
from tillhouse.operators.star import find_missing_dimension_rows, find_product_conflicts
from tillhouse.plans.loads import Target, audit_for, stage_tables
from tillhouse.schemas import BASIC_TRANSACTIONS, CUSTOMERS, PRODUCTS, UNKNOWN, Table
from tillhouse.session import run_together
from tillhouse.sources.scratch import scratch_space
from tillhouse.sources.warehouse import Warehouse

PRODUCT_CONFLICTS = Table(
    "product_conflicts",
    {"product_id": "string", "versions": "bigint", "records": "bigint"},
)

# The wide table has no arrival timestamps, so product attributes come from the latest sale. Null dates sort first.
SALE_ORDER = ("date_std", "transaction_id")


def migrate_to_star(
    wide_df: DataFrame, target: Target, audit: Warehouse | None = None
) -> None:
    """Split the wide table into products, customers and transactions, mapping missing customers to 'Unknown'.

    Product ids with conflicting attributes are written to ``PRODUCT_CONFLICTS``. Only rows missing from the target
    are inserted, so the job is safe to rerun.
    """
    audit = audit_for(target, audit)
    target.create(PRODUCTS, CUSTOMERS, BASIC_TRANSACTIONS)
    existing_dims = {table: target.read(table) for table in BASIC_TRANSACTIONS.parents}
    new_sales = fill_missing_customers(wide_df, UNKNOWN).join(
        target.read(BASIC_TRANSACTIONS), "transaction_id", "left_anti"
    )
    new_rows = {
        **find_missing_dimension_rows(wide_df, existing_dims, SALE_ORDER),
        BASIC_TRANSACTIONS: new_sales,
    }
    with scratch_space(target.spark) as scratch_dir:
        staged_rows, _ = run_together(
            target.spark,
            lambda: stage_tables(new_rows, scratch_dir),
            lambda: audit.replace(PRODUCT_CONFLICTS, find_product_conflicts(wide_df)),
        )
        require_valid_keys(staged_rows, existing_dims)
        for table in (PRODUCTS, CUSTOMERS, BASIC_TRANSACTIONS):
            target.append(table, staged_rows[table])
