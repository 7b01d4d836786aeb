"""Shared query helpers for reading inputs and creating isolated output locations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import prepare
from tillhouse.schemas import Table
from tillhouse.session import run_together
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.json_files import land_files
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.warehouse import Warehouse


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed sale records, parsed but not cleaned."""
    return read_dataset(spark, data_dir, "sale_feed")


def read_prepared_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed sale records, flattened and typed."""
    return prepare(read_raw_feed(spark, data_dir))


def read_star_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one star schema table from the data folder."""
    return read_dataset(spark, data_dir, f"star_{table.name}")


def read_sales_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the transactions fact table and the product dimension."""
    return read_dataset(spark, data_dir, "star_transactions"), read_dataset(
        spark, data_dir, "star_products"
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that is deleted when the application exits."""
    return Warehouse(spark, create_scratch_folder(spark))


def copy_star_tables(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Return a new temporary warehouse seeded with copies of the given star schema tables."""
    warehouse = create_temp_warehouse(spark)
    run_together(
        spark,
        *(
            partial(warehouse.append, table, read_star_table(spark, data_dir, table))
            for table in tables
        ),
    )
    return warehouse


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived feed files into a new landing folder and return its path."""
    landing_dir = create_scratch_folder(spark)
    land_files(read_dataset(spark, data_dir, "feed_files"), landing_dir)
    return landing_dir


def materialize_table(name: str, df: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in a new temporary warehouse and read it back."""
    warehouse = create_temp_warehouse(df.sparkSession)
    table = Table(name, dict(df.dtypes))
    warehouse.replace(table, df)
    return warehouse.read(table)
