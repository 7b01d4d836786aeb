"""Queries that run a load or a merge and return the stored result."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import month_label
from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators import star
from tillhouse.operators.lookups import join_lookups
from tillhouse.plans import merges
from tillhouse.plans.intake import Delivery, LoadSettings, ingest_lines
from tillhouse.plans.key_repair import KEY_REPAIRS, repair_star
from tillhouse.plans.loads import (
    append_to_star,
    run_advanced_etl,
    run_basic_etl,
    star_reports,
)
from tillhouse.plans.migration import migrate_to_star
from tillhouse.plans.publishing import publish_star
from tillhouse.plans.resumable_load import ResumableLoad
from tillhouse.plans.scheduled_loads import LOAD_LEDGER, run_scheduled_load
from tillhouse.queries.workspace import (
    copy_star_tables,
    create_landing_folder,
    create_temp_warehouse,
    read_prepared_feed,
    read_raw_feed,
    read_star_table,
    materialize_table,
)
from tillhouse.schemas import (
    BASIC_TRANSACTIONS,
    CUSTOMERS,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    RECOVERED_DATES,
    REPORTS,
    SALES,
    STAR_TABLES,
    TRANSACTIONS,
)
from tillhouse.sources.database import in_memory_database
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.json_lines import drop_replays
from tillhouse.sources.scratch import scratch_space, stage

_RESUMED_BATCHES = 3
# Without this cap, a feed sorted by arrival time would write each month to one file, read by a single task.
_RUN_FILE_RECORDS = 50_000


def basic_etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the wide table with the cleaned records from the landed JSON files and return it."""
    warehouse = create_temp_warehouse(spark)
    run_basic_etl(Delivery(create_landing_folder(spark, data_dir)), warehouse)
    return warehouse.read(SALES)


def advanced_etl_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validated JSON files into a new star schema and return transactions joined with products."""
    warehouse = create_temp_warehouse(spark)
    run_advanced_etl(
        Delivery(create_landing_folder(spark, data_dir)), warehouse, reports=False
    )
    return star.with_products(warehouse.read(TRANSACTIONS), warehouse.read(PRODUCTS))


def advanced_etl_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the JSON files, then return the standard reports produced by the load."""
    warehouse = create_temp_warehouse(spark)
    run_advanced_etl(
        Delivery(create_landing_folder(spark, data_dir)), warehouse, reports=True
    )
    return warehouse.read(REPORTS).orderBy("report", "position")


def json_lines_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON log into a new star schema, skipping replays, and return transactions joined with products."""
    warehouse = create_temp_warehouse(spark)
    lines = ingest_lines(
        drop_replays(read_dataset(spark, data_dir, "feed_lines")), warehouse
    )
    feed = lines.filter("status = 'record'").drop("status")
    append_to_star(feed, warehouse, LoadSettings(order=("received_at", "line_id")))
    return star.with_products(warehouse.read(TRANSACTIONS), warehouse.read(PRODUCTS))


def wide_to_star_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the wide table into a new star schema and return transactions joined with products."""
    warehouse = create_temp_warehouse(spark)
    migrate_to_star(read_dataset(spark, data_dir, "sales_wide"), warehouse)
    return star.with_products(
        warehouse.read(BASIC_TRANSACTIONS), warehouse.read(PRODUCTS)
    )


def wide_to_star_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the wide table to a star schema and return the standard reports. Regional totals include all sales."""
    warehouse = create_temp_warehouse(spark)
    migrate_to_star(read_dataset(spark, data_dir, "sales_wide"), warehouse)
    return star_reports(warehouse, positive_regions=False).stacked()


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the wide table, with an 'Unknown' member for sales without a customer."""
    return materialize_table(
        CUSTOMERS.name,
        star.build_customer_dimension(read_dataset(spark, data_dir, "sales_wide")),
    )


def product_dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct version of each product in the feed, before one is selected for the dimension."""
    return star.get_product_versions(read_prepared_feed(spark, data_dir))


def star_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales, customers and products to a copy of the star schema and return the enriched transactions."""
    warehouse = copy_star_tables(spark, data_dir, *STAR_TABLES)
    existing_batches = warehouse.batches(TRANSACTIONS)
    append_to_star(read_raw_feed(spark, data_dir), warehouse)
    # Derive is_new from each row's batch. Look up unknown customers, as there are far fewer of them than known ones.
    batch_dfs = (
        with_sql_columns(
            warehouse.read(TRANSACTIONS, batch),
            is_new=str(batch not in existing_batches),
        )
        for batch in warehouse.batches(TRANSACTIONS)
    )
    sales = reduce(DataFrame.union, batch_dfs)
    unknown_customers = (
        sales.select("customer_id")
        .distinct()
        .join(warehouse.read(CUSTOMERS), "customer_id", "left_anti")
    )
    lookups = (
        stage(with_sql_columns(unknown_customers, is_unknown="true")),
        CUSTOMERS.key,
    ), (warehouse.read(PRODUCTS), PRODUCTS.key)
    customer_known_exprs = alias_expressions(
        customer_known="customer_id IS NOT NULL AND is_unknown IS NULL"
    )
    joined = join_lookups(sales, *lookups, spread_by=TRANSACTIONS.key)
    return joined.select(
        *TRANSACTIONS.columns, *PRODUCT_ATTRIBUTES, *customer_known_exprs, "is_new"
    )


def star_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a new star schema in batches, stopping after the first commit and resuming in a second run."""
    feed = read_raw_feed(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    rows_per_batch = max(1, math.ceil(feed.count() / _RESUMED_BATCHES))
    for max_batches in (1, None):
        load = ResumableLoad(warehouse, "feed")
        load.prepare(feed, rows_per_batch)
        load.commit(max_batches)
    return star.with_products(warehouse.read(TRANSACTIONS), warehouse.read(PRODUCTS))


def database_batched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema in batches to an embedded database with key constraints and return what was loaded."""
    with in_memory_database(spark) as database:
        tables = {
            table: read_star_table(spark, data_dir, table) for table in STAR_TABLES
        }
        return publish_star(tables, database, create_temp_warehouse(spark))


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected sales into a copy of the fact table and return each row with its merge action."""
    warehouse = copy_star_tables(spark, data_dir, *STAR_TABLES)
    actions = merges.upsert_transactions(read_raw_feed(spark, data_dir), warehouse)
    return (
        warehouse.read(TRANSACTIONS)
        .join(actions, "transaction_id", "left")
        .fillna({"action": "untouched"})
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest attributes into a copy of the product table and return each row with its merge action."""
    warehouse = copy_star_tables(spark, data_dir, PRODUCTS)
    actions = merges.upsert_products(read_raw_feed(spark, data_dir), warehouse)
    return warehouse.read(PRODUCTS).join(actions, "product_id")


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly summary before and after applying the feed's new, late and corrected sales."""
    transactions = read_star_table(spark, data_dir, TRANSACTIONS)
    return merges.restate_monthly_sales(
        read_raw_feed(spark, data_dir), transactions, create_temp_warehouse(spark)
    )


def reissue_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the star schema and return reports for the changed months only."""
    return merges.merge_and_reissue(
        read_raw_feed(spark, data_dir), copy_star_tables(spark, data_dir, *STAR_TABLES)
    )


def scheduled_star_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a copy of the star schema, one arrival month per run, and return the row count ledger."""
    feed = read_raw_feed(spark, data_dir)
    warehouse = copy_star_tables(spark, data_dir, *STAR_TABLES)
    with scratch_space(spark) as scratch_dir:
        feed_with_run = feed.withColumn("run", month_label("received_at"))
        feed_with_run.write.partitionBy("run").option(
            "maxRecordsPerFile", _RUN_FILE_RECORDS
        ).parquet(f"{scratch_dir}/runs")
        for partition in HadoopFileSystem(spark, scratch_dir).names_in(
            f"{scratch_dir}/runs"
        ):
            monthly_feed = spark.read.schema(feed.schema).parquet(
                f"{scratch_dir}/runs/{partition}"
            )
            run_scheduled_load(monthly_feed, partition.removeprefix("run="), warehouse)
    return warehouse.read(LOAD_LEDGER).withColumnRenamed("run", "run_month")


def date_recovery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new star schema with date recovery enabled and return each transaction with its date source."""
    warehouse = create_temp_warehouse(spark)
    append_to_star(
        read_raw_feed(spark, data_dir), warehouse, LoadSettings(recover_dates=True)
    )
    sales = warehouse.read(TRANSACTIONS).join(
        warehouse.read(RECOVERED_DATES), "transaction_id", "left"
    )
    return with_sql_columns(
        sales, date_source="coalesce(date_source, nvl2(date_std, 'standard', 'none'))"
    )


def repair_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair foreign keys and standardize region spellings in a copy of the star schema and return its transactions."""
    warehouse = copy_star_tables(spark, data_dir, *STAR_TABLES)
    repair_columns = ["customer_repair", "product_repair"]
    repair_star(warehouse)
    return (
        star.with_products(warehouse.read(TRANSACTIONS), warehouse.read(PRODUCTS))
        .select(
            "transaction_id",
            "customer_id",
            "product_id",
            "region",
            "total_value",
            "product_name",
        )
        .join(
            warehouse.read(KEY_REPAIRS).select("transaction_id", *repair_columns),
            "transaction_id",
            "left",
        )
        .fillna("kept", repair_columns)
    )
