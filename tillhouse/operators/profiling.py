"""Profile raw feeds before they are cleaned or loaded."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, pandas_udf

from tillhouse.functions.dates import mask_date_text
from tillhouse.functions.sql import (
    with_sql_columns,
    alias_expressions,
    quoted,
    struct_of,
)
from tillhouse.operators.admission import OUT_OF_RANGE, too_long
from tillhouse.operators.cleaning import prepare, with_date_status
from tillhouse.schemas import PRODUCT_ATTRIBUTES, PRODUCT_FIELDS, RAW_RECORD
from tillhouse.sources.json_records import with_json_value

EXPECTED_PATHS = (
    *RAW_RECORD,
    *(f"product.{field}" for field in PRODUCT_FIELDS.values()),
)

# Spark infers a variant's schema recursively, and about a thousand nesting levels overflow a task's stack.
_MAX_SAFE_BRACKETS = 100
_OPENING_BRACKET = quoted(r"[{\[]")
_OBJECT_START = quoted(r"^\s*\{")

# These metrics treat any date string containing a Z as standard.
RAW_PROFILE_METRICS = {
    "total_records": "count(*)",
    "missing_customers": "count_if(customer_id IS NULL)",
    "negative_quantities": "count_if(quantity < 0)",
    "non_standard_dates": "count_if(date IS NULL OR NOT contains(date, 'Z'))",
}


def profile_raw_feed(raw_df: DataFrame) -> DataFrame:
    """Return one row with the record count and counts of the three most common data quality issues."""
    return raw_df.agg(*alias_expressions(**RAW_PROFILE_METRICS))


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Return the record count, parse status counts, batch count and an example for each date pattern."""
    return (
        with_date_status(raw_df)
        .groupBy(mask_date_text("date").alias("shape"))
        .agg(
            *alias_expressions(
                records="count(*)",
                **{
                    status: f"count_if(status = '{status}')"
                    for status in ("parsed", "repaired", "unparseable")
                },
                batches="count(DISTINCT batch_id)",
                example="min(date)",
            )
        )
    )


def profile_arrival_lags(prepared_df: DataFrame) -> DataFrame:
    """Count prepared records by days between sale and arrival, with the cumulative share at each lag.

    The unpartitioned window runs after aggregation, on one row per lag.
    """
    lag_counts = (
        with_sql_columns(
            prepared_df, lag_days="datediff(cast(received_at AS date), date_std)"
        )
        .groupBy("lag_days")
        .agg(*alias_expressions(records="count(lag_days)"))
        .where("records > 0")
    )
    return with_sql_columns(
        lag_counts,
        cumulative_share="sum(records) OVER (ORDER BY lag_days) / sum(records) OVER ()",
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """List every key path and JSON type in the JSON object lines, and whether the raw schema expects the path.

    Lines are grouped by schema in the JVM. Spark has no expression for traversing arbitrary nesting, so a Python UDF
    traverses one example per schema. A line with enough opening brackets to risk a stack overflow during schema
    inference is grouped only with its exact duplicates.
    """

    @pandas_udf("array<struct<path: string, json_type: string>>")
    def extract_paths_udf(documents: pd.Series) -> pd.Series:
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }

        def extract_paths(document: str) -> list[dict[str, str]]:
            typed_paths = set()
            stack = [("", json.loads(document, parse_int=float))]
            while stack:
                prefix, json_object = stack.pop()
                for key, value in json_object.items():
                    # JSON allows escaped unpaired surrogates, which cannot be encoded as UTF-8.
                    path = prefix + key.encode(errors="replace").decode()
                    typed_paths.add((path, json_types.get(type(value), "number")))
                    if isinstance(value, dict):
                        stack.append((f"{path}.", value))
            return [
                {"path": path, "json_type": json_type}
                for path, json_type in sorted(typed_paths)
            ]

        return documents.map(extract_paths)

    schema_sql = f"""CASE WHEN regexp_count(payload, {_OPENING_BRACKET}) <= {_MAX_SAFE_BRACKETS} THEN schema_of_variant(document)
                         WHEN document IS NOT NULL AND payload RLIKE {_OBJECT_START}
                         THEN concat('OBJECT<', sha2(payload, 256), '>') END"""
    schema_groups = (
        with_json_value(lines, "payload", "document")
        .groupBy(*alias_expressions(structure=schema_sql))
        .agg(
            *alias_expressions(
                lines="count(*)",
                first_line_id="min(line_id)",
                example="min_by(payload, line_id)",
            )
        )
    )
    example = expr("if(structure LIKE 'OBJECT<%', example, '{}')")
    return (
        schema_groups.select(
            "lines", "first_line_id", inline(extract_paths_udf(example))
        )
        .groupBy("path", "json_type")
        .agg(*alias_expressions(lines="sum(lines)", first_line_id="min(first_line_id)"))
        .withColumn("expected", col("path").isin(*EXPECTED_PATHS))
    )


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Check whether each file from ``parse_files`` would load atomically into tables with key constraints.

    Each record is unpivoted into one row for its transaction id and one for its product, so all counts come from a
    single parse of the files and a single chain of aggregations.
    """
    version_sql = struct_of(PRODUCT_ATTRIBUTES)
    unpivoted_df = prepare(parsed_df).selectExpr(
        "file_id",
        "status",
        "position",
        f"{too_long()} OR {OUT_OF_RANGE} AS misfit",
        f"stack(2, true, transaction_id, NULL, false, product_id, {version_sql}) AS (sale, id, version)",
    )
    id_counts = (
        unpivoted_df.groupBy("file_id", "status", "sale", "id", "version")
        .agg(*alias_expressions(copies="count(position)", misfits="count_if(misfit)"))
        .groupBy("file_id", "status", "sale", "id")
        .agg(
            *alias_expressions(
                copies="sum(copies)", misfits="sum(misfits)", versions="count(*)"
            )
        )
    )
    file_counts = id_counts.groupBy("file_id", "status").agg(
        *alias_expressions(
            records="sum(if(sale, copies, 0))",
            missing_ids="sum(if(sale AND id IS NULL, copies, 0))",
            repeated_ids="sum(if(sale AND id IS NOT NULL AND copies > 1, copies, 0))",
            oversized="sum(if(sale, misfits, 0))",
            product_conflicts="count_if(NOT sale AND id IS NOT NULL AND versions > 1)",
        )
    )
    can_load_wide = "status = 'read' AND missing_ids + repeated_ids + oversized = 0"
    return with_sql_columns(
        file_counts,
        wide_loads=can_load_wide,
        star_loads=f"{can_load_wide} AND product_conflicts = 0",
    )
