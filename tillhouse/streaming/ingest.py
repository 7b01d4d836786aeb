"""Streaming ingestion jobs that clean and store sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.identifiers import content_digest
from tillhouse.operators.admission import (
    get_latest_versions,
    with_validation_reason,
    drop_rejected,
)
from tillhouse.operators.checks import build_row_checks
from tillhouse.operators.cleaning import basic_transform, flatten_product
from tillhouse.operators.lookups import join_lookups
from tillhouse.plans.intake import (
    DEFAULT_SETTINGS,
    LoadSettings,
    prepare_for_staging,
    quarantine_rejected_records,
    record_quality_counts,
)
from tillhouse.plans.loads import append_dimensions
from tillhouse.schemas import (
    CUSTOMERS,
    MALFORMED_LINES,
    PRODUCTS,
    RECORD_FIELDS,
    SALES,
    UNREADABLE_FILES,
    Table,
)
from tillhouse.session import run_together
from tillhouse.sources import json_files, json_lines
from tillhouse.sources.scratch import stage
from tillhouse.sources.stored_star import live_transactions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, start
from tillhouse.streaming.state import first_copies

# These tables reject no records, so their numeric columns keep the full range and precision of the cleaning step.
_UNROUNDED_SALE_COLUMNS = {
    **SALES.columns,
    "price": "decimal(18,6)",
    "quantity": "bigint",
    "total_value": "decimal(38,6)",
}
CLEANED_LINES = Table("cleaned_lines", {"line_id": "bigint", **_UNROUNDED_SALE_COLUMNS})
CHECKED_RECORDS = Table(
    "checked_records",
    {
        "file_id": "bigint",
        "position": "int",
        **_UNROUNDED_SALE_COLUMNS,
        "has_suspicious_values": "boolean",
    },
)
DEDUPLICATED_RECORDS = Table(
    "first_copies", {**dict.fromkeys(RECORD_FIELDS, "string"), "quantity": "bigint"}
)


def drop_resends(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate raw records and append them to ``DEDUPLICATED_RECORDS``.

    Corrections differ in at least one field, so they are kept. The state store holds only a digest of each record.
    """
    records_df = flatten_product(feed).select(
        *RECORD_FIELDS, content_digest(RECORD_FIELDS).alias("digest")
    )

    def write_batch(batch: MicroBatch) -> None:
        warehouse.append(DEDUPLICATED_RECORDS, batch.rows, batch=batch.name)

    return start(
        first_copies(records_df, "digest"),
        warehouse,
        "drop_resends",
        write_batch,
        interval=interval,
    )


def clean_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Deduplicate and clean an at-least-once JSON log into ``CLEANED_LINES``.

    Malformed lines are quarantined with their raw text.
    """

    def write_batch(batch: MicroBatch) -> None:
        cleaned_df = basic_transform(
            settings.prepare(batch.rows.filter("status = 'record'"))
        )
        run_together(
            warehouse.spark,
            lambda: warehouse.append(CLEANED_LINES, cleaned_df, batch=batch.name),
            lambda: warehouse.append(
                MALFORMED_LINES,
                json_lines.malformed_lines(batch.rows),
                batch=batch.name,
            ),
        )

    parsed_df = json_lines.parse_lines(first_copies(lines, "line_id"))
    return start(
        parsed_df, warehouse, "clean_lines", write_batch, interval=interval, staged=True
    )


def check_files(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Clean and validate each new JSON array file in ``folder`` independently, appending to ``CHECKED_RECORDS``.

    Data quality counts are recorded per file. Unreadable files are recorded without failing the stream.
    """
    spark = warehouse.spark

    def record_unreadable_files(batch: MicroBatch) -> None:
        empty_files_df = json_files.find_zero_byte_files(spark, folder).join(
            warehouse.read(UNREADABLE_FILES), "file_id", "left_anti"
        )
        unreadable_df = json_files.find_unreadable_files(batch.rows).unionByName(
            empty_files_df
        )
        warehouse.append(
            UNREADABLE_FILES, unreadable_df.hint("rebalance"), batch=batch.name
        )

    def write_batch(batch: MicroBatch) -> None:
        records_df = settings.prepare(json_files.extract_raw_records(batch.rows))
        bad_dates_df = records_df.filter(build_row_checks()["date_issues"]).selectExpr(
            "file_id", "true AS has_bad_date"
        )
        # Stage this small lookup, or the planner estimates it to be as large as the records and shuffles them.
        file_flags_df = stage(bad_dates_df.distinct(), batch.scratch)
        flagged_df = join_lookups(
            records_df, (file_flags_df, ["file_id"]), spread_by=["position"]
        )
        checked_df = settings.clean_for_star(
            flagged_df, only_unreadable_dates=col("has_bad_date")
        )
        run_together(
            spark,
            lambda: warehouse.append(CHECKED_RECORDS, checked_df, batch=batch.name),
            lambda: record_quality_counts(
                settings.check_counts(records_df, per=["file_id"]),
                warehouse,
                batch.name,
            ),
            lambda: record_unreadable_files(batch),
        )

    parsed_df = json_files.parse_files(json_files.stream_files(spark, folder))
    return start(
        parsed_df, warehouse, "check_files", write_batch, interval=interval, staged=True
    )


def upsert_star(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append new customers and products to the star schema, then upsert the latest valid version of each sale.

    A stream cannot inspect its entire input, so ``had_date_format_issue`` always flags unparseable dates here.
    """
    warehouse.create(CUSTOMERS, PRODUCTS)

    def write_batch(batch: MicroBatch) -> None:
        cleaned_df = settings.clean_for_star(
            batch.rows, only_unreadable_dates=lit(True)
        )
        run_together(
            warehouse.spark,
            lambda: append_dimensions(
                drop_rejected(cleaned_df), warehouse, settings, batch.name
            ),
            lambda: quarantine_rejected_records(
                batch.rows, feed.columns, warehouse, batch.name
            ),
        )
        live_transactions(warehouse).upsert(
            get_latest_versions(cleaned_df), batch.number
        )

    validated_df = prepare_for_staging(with_validation_reason(settings.prepare(feed)))
    return start(
        validated_df,
        warehouse,
        "upsert_star",
        write_batch,
        interval=interval,
        staged=True,
    )
