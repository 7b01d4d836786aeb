"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.workspace import (
    create_landing_folder,
    create_temp_warehouse,
    read_star_table,
)
from tillhouse.schemas import PRODUCTS
from tillhouse.sources.datasets import stream_dataset
from tillhouse.sources.stored_star import live_transactions
from tillhouse.sources.upsert_table import UpsertTable
from tillhouse.streaming import ingest, monitors, reports


def stream_json_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON log into a cleaned wide table, deduplicating replayed lines."""
    warehouse = create_temp_warehouse(spark)
    ingest.clean_lines(
        stream_dataset(spark, data_dir, "feed_lines"), warehouse
    ).awaitTermination()
    return warehouse.read(ingest.CLEANED_LINES)


def stream_files_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON files from a landing folder, cleaning and validating each file independently on arrival."""
    warehouse = create_temp_warehouse(spark)
    ingest.check_files(
        create_landing_folder(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(ingest.CHECKED_RECORDS)


def stream_star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streaming feed into a fact table, keeping the latest version of each sale."""
    warehouse = create_temp_warehouse(spark)
    ingest.upsert_star(
        stream_dataset(spark, data_dir, "sale_feed"), warehouse
    ).awaitTermination()
    return live_transactions(warehouse).read().drop("received_at")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the streaming feed while keeping corrections."""
    warehouse = create_temp_warehouse(spark)
    ingest.drop_resends(
        stream_dataset(spark, data_dir, "sale_feed"), warehouse
    ).awaitTermination()
    return warehouse.read(ingest.DEDUPLICATED_RECORDS)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streaming feed's records and quality check failures per hour of arrival."""
    warehouse = create_temp_warehouse(spark)
    monitors.count_faults_hourly(
        stream_dataset(spark, data_dir, "sale_feed"), warehouse
    ).awaitTermination()
    return UpsertTable(warehouse, monitors.HOURLY_QUALITY).read()


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each pair of conflicting versions of a transaction that arrive within a day of each other."""
    warehouse = create_temp_warehouse(spark)
    monitors.alert_on_conflicts(
        stream_dataset(spark, data_dir, "sale_feed"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.DUPLICATE_ALERTS)


def stream_monthly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming sales by month and region, with corrections superseding earlier versions."""
    warehouse = create_temp_warehouse(spark)
    reports.track_monthly_region_sales(
        stream_dataset(spark, data_dir, "sale_feed"), warehouse
    ).awaitTermination()
    return reports.monthly_region_sales(warehouse)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the five best-selling products in each seven-day sliding window of the streaming feed."""
    warehouse = create_temp_warehouse(spark)
    products = read_star_table(spark, data_dir, PRODUCTS)
    reports.track_top_products(
        stream_dataset(spark, data_dir, "sale_feed"), products, warehouse
    ).awaitTermination()
    return UpsertTable(warehouse, reports.TRAILING_TOP_PRODUCTS).read()
