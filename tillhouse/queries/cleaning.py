"""Queries that clean the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, date_repair, prices
from tillhouse.queries.workspace import (
    read_prepared_feed,
    read_raw_feed,
    read_star_table,
)
from tillhouse.schemas import PRODUCTS, SALES


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date string, returning the date, its parse status and whether it was reformatted."""
    parsed_df = cleaning.with_date_status(read_raw_feed(spark, data_dir))
    return parsed_df.select("record_id", "date", "date_std", "status", "reformatted")


def recover_free_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates from the free text, partial dates and two-digit years that standardisation rejects."""
    return date_repair.recover_free_text_dates(read_raw_feed(spark, data_dir))


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse ambiguous dates like 05/03/2023 as day-first when that is the prevailing format in their batch."""
    return date_repair.resolve_ambiguous_dates(read_raw_feed(spark, data_dir))


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's numeric price, absolute quantity, and exact absolute and signed totals."""
    return cleaning.basic_transform(read_prepared_feed(spark, data_dir)).selectExpr(
        "record_id",
        "price",
        "quantity",
        "had_negative_quantity",
        "total_value AS absolute_total",
        "signed_total",
    )


def basic_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed for the wide table: keep null customers, use absolute totals and add three quality flags."""
    return cleaning.basic_transform(read_prepared_feed(spark, data_dir)).select(
        "record_id", *SALES.columns
    )


def advanced_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed for the star schema: fill in guest customers, use signed totals and add four quality flags."""
    cleaned_df = cleaning.advanced_transform(read_prepared_feed(spark, data_dir))
    return cleaned_df.select("record_id", *SALES.columns, "has_suspicious_values")


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice records that have no valid price using the product's last valid price, or else its list price."""
    return prices.fill_invalid_prices(
        read_prepared_feed(spark, data_dir), read_star_table(spark, data_dir, PRODUCTS)
    )
