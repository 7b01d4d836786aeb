"""Build star schema dimensions from denormalised sales and join them back to transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import alias_expressions
from tillhouse.operators.cleaning import fill_missing_customers
from tillhouse.operators.grouping import last_non_null
from tillhouse.operators.lookups import join_lookups
from tillhouse.schemas import CUSTOMERS, PRODUCT_ATTRIBUTES, PRODUCTS, UNKNOWN, Table


def build_customer_dimension(sales: DataFrame) -> DataFrame:
    """Return the distinct customer ids, including an 'Unknown' member if any sale has no customer."""
    return fill_missing_customers(sales, UNKNOWN).select("customer_id").distinct()


def get_product_versions(sales: DataFrame) -> DataFrame:
    """Count the records for each distinct combination of product id and attributes."""
    product_sales = sales.filter("product_id IS NOT NULL")
    return product_sales.groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(
        *alias_expressions(records="count(*)")
    )


def find_product_conflicts(sales: DataFrame) -> DataFrame:
    """Return product ids with conflicting attributes. The dimension can hold only one version per id."""
    version_counts = (
        get_product_versions(sales)
        .groupBy("product_id")
        .agg(*alias_expressions(versions="count(*)", records="sum(records)"))
    )
    return version_counts.filter("versions > 1")


def build_product_dimension(sales: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row per product id with each attribute's last non-null value, so nulls never overwrite data."""
    latest_attributes = {
        name: last_non_null(name, order_by) for name in PRODUCT_ATTRIBUTES
    }
    return (
        sales.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*alias_expressions(**latest_attributes))
    )


def find_missing_dimension_rows(
    sales: DataFrame, existing_dims: Mapping[Table, DataFrame], order_by: Sequence[str]
) -> dict[Table, DataFrame]:
    """Return the customers and products referenced by the sales but missing from the existing dimensions."""
    required_dims = {
        CUSTOMERS: build_customer_dimension(sales),
        PRODUCTS: build_product_dimension(sales, order_by),
    }
    return {
        table: df.join(existing_dims[table], list(table.key), "left_anti")
        for table, df in required_dims.items()
    }


def with_products(
    transactions: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Join product attributes to the transactions, keeping the transaction columns first."""
    joined_df = join_lookups(
        transactions, (products, PRODUCTS.key), spread_by=["transaction_id"], how=how
    )
    return joined_df.select(*transactions.columns, *PRODUCT_ATTRIBUTES)
