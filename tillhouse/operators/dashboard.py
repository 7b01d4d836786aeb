"""Dashboard tables and data quality metrics for the stored sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_label
from tillhouse.functions.identifiers import IS_KNOWN_CUSTOMER
from tillhouse.functions.sql import with_sql_columns, alias_expressions, sum_sales
from tillhouse.operators.star import with_products
from tillhouse.schemas import FLAGS

CUBE_DIMENSIONS = ("month", "region", "category")


def build_dashboard_extract(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join transactions to the product dimension and add the month of the sale."""
    return with_products(transactions, products, "inner").withColumn(
        "month", month_label("date_std")
    )


def build_sales_cube(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of sales metrics and exact distinct customer counts over month, region and category.

    The ``by_`` columns distinguish a rolled-up dimension from a null dimension value. Sales are pre-aggregated per
    customer and cell before the cube multiplies the row count by eight.
    """
    sales = with_sql_columns(
        with_products(transactions, products),
        month="trunc(date_std, 'month')",
        buyer=f"CASE WHEN {IS_KNOWN_CUSTOMER} THEN customer_id END",
    )
    cells = sales.groupBy(*CUBE_DIMENSIONS, "buyer").agg(
        *alias_expressions(
            cell_rows="count(*)",
            cell_units="sum(quantity)",
            cell_sales="sum(total_value)",
        )
    )
    grouping_flags = {f"by_{name}": f"grouping({name}) = 0" for name in CUBE_DIMENSIONS}
    aggregates = {
        "transactions": "sum(cell_rows)",
        "units": "sum(cell_units)",
        "total_sales": sum_sales("cell_sales"),
        "customers": "count(DISTINCT buyer)",
    }
    cube = cells.cube(*CUBE_DIMENSIONS).agg(
        *alias_expressions(**grouping_flags, **aggregates)
    )
    return cube.withColumn("month", month_label("month")).select(
        *grouping_flags, *CUBE_DIMENSIONS, *aggregates
    )


def summarize_by_region_month(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, distinct product count, date range and total sales per ``month`` and region."""
    return transactions.groupBy("month", "region").agg(
        *alias_expressions(
            transactions="count(*)",
            products="count(DISTINCT product_id)",
            first_day="min(date_std)",
            last_day="max(date_std)",
            total_sales=sum_sales(),
        )
    )


def compute_flagged_sales_impact(transactions: DataFrame) -> DataFrame:
    """Return the count and sales total of flagged rows per month and quality flag, including a combined 'any' flag."""
    conditions = {**{flag: flag for flag in FLAGS}, "any": " OR ".join(FLAGS)}
    impact_structs = ", ".join(
        f"""struct('{flag}' AS flag,
                   count_if({condition}) AS flagged,
                   {sum_sales(where=condition, or_zero=True)} AS flagged_sales)"""
        for flag, condition in conditions.items()
    )
    by_month = transactions.groupBy(
        *alias_expressions(first_day="trunc(date_std, 'month')")
    ).agg(
        *alias_expressions(
            transactions="count(*)",
            monthly_sales=sum_sales(or_zero=True),
            impacts=f"array({impact_structs})",
        )
    )
    return by_month.selectExpr("*", "inline(impacts)").select(
        month_label("first_day").alias("month"),
        "flag",
        "flagged",
        "flagged_sales",
        "monthly_sales",
        *alias_expressions(flagged_share="flagged / transactions"),
    )
