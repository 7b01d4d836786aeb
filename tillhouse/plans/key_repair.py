"""Restore referential integrity in a star schema whose foreign keys were never enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.keys import (
    resolve_orphan_keys,
    require_valid_keys,
    find_spelling_collisions,
)
from tillhouse.operators.lookups import join_lookups
from tillhouse.operators.merging import months_of
from tillhouse.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS, Table
from tillhouse.session import run_together
from tillhouse.sources.scratch import scratch_space, stage
from tillhouse.sources.warehouse import Warehouse

# Audit table of each repaired transaction's original values and the action taken on its two foreign keys.
KEY_REPAIRS = Table(
    "key_repairs",
    dict.fromkeys(
        (
            "transaction_id",
            "customer_id",
            "product_id",
            "region",
            "customer_repair",
            "product_repair",
        ),
        "string",
    ),
)
_REPAIR_COLUMNS = ("customer_id", "product_id", "region")


def repair_star(warehouse: Warehouse) -> None:
    """Resolve orphaned foreign keys and normalise region spellings without dropping any transactions.

    An orphaned key is 'matched' to a dimension key that differs only in case, accents or padding, or else 'added' to
    the dimension. Only the affected months are rewritten, and they are swapped in atomically after the new dimension
    rows are appended. The original values are saved in ``KEY_REPAIRS``. The repair is idempotent.
    """
    spark = warehouse.spark
    transactions = warehouse.read(TRANSACTIONS)
    existing_dims = {table: warehouse.read(table) for table in TRANSACTIONS.parents}
    region_variants = find_spelling_collisions(transactions, ["region"]).filter(
        "spelling != usual_spelling"
    )
    with scratch_space(spark) as scratch_dir:
        customer_repairs, product_repairs, region_repairs = run_together(
            spark,
            lambda: stage(
                resolve_orphan_keys(
                    transactions, existing_dims[CUSTOMERS], "customer_id"
                ),
                scratch_dir,
            ),
            lambda: stage(
                resolve_orphan_keys(
                    transactions, existing_dims[PRODUCTS], "product_id"
                ),
                scratch_dir,
            ),
            lambda: stage(
                region_variants.select(
                    *alias_expressions(region="spelling", new_region="usual_spelling")
                ),
                scratch_dir,
            ),
        )
        lookups = (
            (
                customer_repairs.toDF(
                    "customer_id", "new_customer_id", "customer_repair"
                ),
                ["customer_id"],
            ),
            (
                product_repairs.toDF("product_id", "new_product_id", "product_repair"),
                ["product_id"],
            ),
            (region_repairs, ["region"]),
        )
        joined_df = join_lookups(transactions, *lookups, spread_by=TRANSACTIONS.key)
        invalid_df = stage(
            joined_df.dropna("all", subset=[f"new_{name}" for name in _REPAIR_COLUMNS]),
            scratch_dir,
        )
        if invalid_df.isEmpty():
            return
        repaired_df = with_sql_columns(
            invalid_df,
            **{name: f"coalesce(new_{name}, {name})" for name in _REPAIR_COLUMNS},
        )
        new_dim_rows = {
            CUSTOMERS: _build_missing_parents(customer_repairs, CUSTOMERS),
            PRODUCTS: _build_missing_parents(product_repairs, PRODUCTS),
        }

        def apply_repairs(sales: DataFrame) -> DataFrame:
            return sales.join(invalid_df, "transaction_id", "left_anti").unionByName(
                TRANSACTIONS.conform(repaired_df)
            )

        require_valid_keys(
            {**new_dim_rows, TRANSACTIONS: apply_repairs(transactions)}, existing_dims
        )
        months = months_of(invalid_df, "date_std")
        with warehouse.replacing(
            TRANSACTIONS,
            apply_repairs(warehouse.read_months(TRANSACTIONS, months)),
            months=months,
        ):
            for table, df in new_dim_rows.items():
                warehouse.append(table, df)
            warehouse.append(
                KEY_REPAIRS,
                invalid_df.fillna("kept", ["customer_repair", "product_repair"]),
            )


def _build_missing_parents(repairs: DataFrame, table: Table) -> DataFrame:
    missing_keys = (
        repairs.filter("repair = 'added'")
        .selectExpr(f"parent AS {table.key[0]}")
        .distinct()
    )
    return table.without_rows(repairs.sparkSession).unionByName(
        missing_keys, allowMissingColumns=True
    )
