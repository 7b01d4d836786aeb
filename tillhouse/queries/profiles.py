"""Queries that profile feeds and tables using exact aggregates or approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling, sketches
from tillhouse.operators.cleaning import flatten_product
from tillhouse.queries.workspace import (
    read_prepared_feed,
    read_raw_feed,
    read_sales_and_products,
    read_star_table,
)
from tillhouse.schemas import RECORD_FIELDS, TRANSACTIONS
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.json_lines import drop_replays


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw records and those with a missing customer, a negative quantity or a non-standard date."""
    return profiling.profile_raw_feed(read_raw_feed(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's date formats and how well each parses, to detect new upstream formats."""
    return profiling.profile_date_formats(read_raw_feed(spark, data_dir))


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path and value type in the JSON log, to detect schema drift that a fixed schema would hide."""
    return profiling.profile_json_fields(
        drop_replays(read_dataset(spark, data_dir, "feed_lines"))
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between sale and arrival, which indicates when a reporting period is complete."""
    return profiling.profile_arrival_lags(read_prepared_feed(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, empty count, maximum length and approximate distinct count of each raw field."""
    return sketches.profile_columns(
        flatten_product(read_raw_feed(spark, data_dir)), RECORD_FIELDS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear in at least 1% of the feed's records, with estimated counts."""
    return sketches.find_heavy_hitters(
        flatten_product(read_raw_feed(spark, data_dir)), ("customer_id", "product_id")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region and month, per region, per month and overall."""
    return sketches.estimate_distinct_customers(
        read_star_table(spark, data_dir, TRANSACTIONS)
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale totals per category."""
    return sketches.estimate_sale_quantiles(*read_sales_and_products(spark, data_dir))
