"""Queries that report on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customers, dashboard, prices, reports, trends
from tillhouse.plans import publishing
from tillhouse.queries.workspace import (
    read_sales_and_products,
    read_star_table,
    materialize_table,
)
from tillhouse.schemas import CUSTOMERS, TRANSACTIONS
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.scratch import create_scratch_folder


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per region, including returns, in descending order."""
    return reports.sales_by_region(read_star_table(spark, data_dir, TRANSACTIONS))


def positive_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per region from positive totals only, in descending order."""
    return reports.sales_by_region(
        reports.positive_sales(read_star_table(spark, data_dir, TRANSACTIONS))
    )


def top_five_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the highest total sales."""
    return reports.top_products(*read_sales_and_products(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per calendar month, in chronological order."""
    return reports.monthly_trend(read_star_table(spark, data_dir, TRANSACTIONS))


def star_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three standard reports: positive sales by region, top five products and monthly trend."""
    return reports.standard_reports(*read_sales_and_products(spark, data_dir)).stacked()


def report_layout_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table into a layout optimized for filtered reads and summarize it by month and region."""
    output_path = f"{create_scratch_folder(spark)}/transactions"
    publishing.write_report_layout(
        read_star_table(spark, data_dir, TRANSACTIONS), output_path
    )
    return dashboard.summarize_by_region_month(
        publishing.read_report_layout(spark, output_path)
    )


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized dashboard extract of transactions with their product attributes and month."""
    return publishing.write_dashboard_extract(
        *read_sales_and_products(spark, data_dir),
        f"{create_scratch_folder(spark)}/extract",
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sales cube over month, region and category for dashboard filtering."""
    return materialize_table(
        "sales_cube",
        dashboard.build_sales_cube(*read_sales_and_products(spark, data_dir)),
    )


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products for each region and month."""
    return trends.rank_products_by_region_month(
        *read_sales_and_products(spark, data_dir)
    )


def regional_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each region's monthly sales."""
    return trends.compute_regional_monthly_growth(
        read_star_table(spark, data_dir, TRANSACTIONS)
    )


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per region with trailing 7-day, 28-day and year-to-date totals."""
    return trends.compute_rolling_daily_sales(
        read_star_table(spark, data_dir, TRANSACTIONS)
    )


def product_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales with their cumulative share, to show how concentrated sales are."""
    return trends.compute_sales_concentration(*read_sales_and_products(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each product's prices with their effective date ranges, derived from the wide table."""
    return materialize_table(
        "price_history",
        prices.build_price_history(read_dataset(spark, data_dir, "sales_wide")),
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored customer's sales, distinct products, first and last purchase dates and primary region."""
    return customers.summarize_customer_value(
        read_star_table(spark, data_dir, CUSTOMERS),
        read_star_table(spark, data_dir, TRANSACTIONS),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(
        read_star_table(spark, data_dir, TRANSACTIONS)
    )


def flagged_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's reported sales comes from rows with a data quality flag."""
    return dashboard.compute_flagged_sales_impact(
        read_star_table(spark, data_dir, TRANSACTIONS)
    )
