"""Builders for small synthetic test rows and DataFrames."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    FLAGS,
    PRODUCT_FIELDS,
    PRODUCT_STRUCT,
    PRODUCTS,
    RAW_RECORD,
    TRANSACTIONS,
    to_ddl,
)
from tillhouse.sources.datasets import DATASET_SCHEMAS

START = datetime(2023, 6, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRODUCT_STRUCT: pa.struct(
        {field: pa.string() for field in PRODUCT_FIELDS.values()}
    ),
}


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    def to_arrow_type(dtype: str) -> pa.DataType:
        return (
            _ARROW_TYPES[dtype]
            if dtype in _ARROW_TYPES
            else pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
        )

    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: to_arrow_type(dtype) for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), to_ddl(schema)
    ).coalesce(2)


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, {"text": "string"}, ({"text": text} for text in texts))


def make_product(
    product_id: str | None = "P1", price: str | None = "10", **overrides
) -> dict:
    return {
        "id": product_id,
        "name": f"Article {product_id}",
        "category": "Tools",
        "price": price,
        **overrides,
    }


def record(number: int, **overrides) -> dict:
    """Build a valid feed row received ``number`` minutes after ``START``, then apply the field overrides."""
    return {
        "record_id": number,
        "batch_id": 1,
        "received_at": START + timedelta(minutes=number),
        "transaction_id": f"T{number:03d}",
        "customer_id": "C1",
        "product": make_product(),
        "quantity": 1,
        "date": "2023-05-20",
        "region": "North",
        **overrides,
    }


def make_feed_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, DATASET_SCHEMAS["sale_feed"], records)


def make_transactions_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    """Build a fact table from ``sales``, defaulting to generated IDs, false for flags and null for other columns."""
    default_flags = dict.fromkeys(FLAGS, False)
    rows = (
        {"transaction_id": f"S{i}", **default_flags, **sale}
        for i, sale in enumerate(sales)
    )
    return make_df(spark, TRANSACTIONS.columns, rows)


def make_products_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark, PRODUCTS.columns, (dict(zip(PRODUCTS.columns, row)) for row in rows)
    )


def as_json(records: Iterable[dict]) -> str:
    return json.dumps(
        [{name: row[name] for name in RAW_RECORD} for row in records], indent=2
    )


def write_files(output_dir: Path, contents_by_name: Mapping[str, str]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, content in contents_by_name.items():
        (output_dir / name).write_text(content, encoding="utf-8")
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, as scalars for a single column or tuples for multiple columns."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def to_decimals(*amounts: str | None) -> list[Decimal | None]:
    return [None if amount is None else Decimal(amount) for amount in amounts]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
