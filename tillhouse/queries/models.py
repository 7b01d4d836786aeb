"""Queries that fit statistical and machine learning models to the sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import outliers, segments
from tillhouse.plans.models import (
    CATEGORY_PROPOSALS,
    FORECASTS,
    forecast_sales,
    propose_categories,
)
from tillhouse.queries.workspace import (
    create_temp_warehouse,
    read_prepared_feed,
    read_sales_and_products,
    read_star_table,
)
from tillhouse.schemas import PRODUCTS, TRANSACTIONS


def suspicious_total_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal range of sale totals per category by iteratively removing outliers until none remain."""
    return outliers.compute_outlier_limits(*read_sales_and_products(spark, data_dir))


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each incoming sale's price, quantity and region are for its product and customer."""
    return outliers.compute_anomaly_scores(
        read_prepared_feed(spark, data_dir),
        read_star_table(spark, data_dir, TRANSACTIONS),
    )


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product. Holdout accuracy is stored alongside the predictions."""
    warehouse = create_temp_warehouse(spark)
    propose_categories(read_star_table(spark, data_dir, PRODUCTS), warehouse)
    return warehouse.read(CATEGORY_PROPOSALS).select(
        "product_id", "role", "category", "predicted_category"
    )


def forecast_regional_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2022, 11, 30),
) -> DataFrame:
    """Return a four-week forecast of daily transactions and sales per region with actuals. Error metrics are stored."""
    warehouse = create_temp_warehouse(spark)
    forecast_sales(
        read_star_table(spark, data_dir, TRANSACTIONS), first_day, last_day, warehouse
    )
    return warehouse.read(FORECASTS).drop("baseline_transactions", "baseline_sales")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_star_table(spark, data_dir, TRANSACTIONS))
