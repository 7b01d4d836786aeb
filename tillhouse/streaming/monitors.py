"""Streaming jobs that monitor the data quality of a live feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sql import alias_expressions
from tillhouse.operators.checks import build_row_checks
from tillhouse.operators.conflicts import (
    find_conflicting_pairs,
    to_microseconds,
    extract_observations,
)
from tillhouse.plans.intake import DEFAULT_SETTINGS, LoadSettings
from tillhouse.schemas import Table
from tillhouse.sources.upsert_table import UpsertTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, start

HOURLY_QUALITY = Table(
    "hourly_quality",
    {
        "hour_start": "timestamp_ntz",
        "records": "bigint",
        **dict.fromkeys(build_row_checks(), "bigint"),
    },
    key=("hour_start",),
)
OBSERVATIONS = Table(
    "sightings",
    {
        "transaction_id": "string",
        "record_id": "bigint",
        "arrival": "bigint",
        "version": "binary",
        "seen_in": "bigint",
    },
)
DUPLICATE_ALERTS = Table(
    "duplicate_alerts",
    {
        "first_record_id": "bigint",
        "second_record_id": "bigint",
        "transaction_id": "string",
        "seconds_apart": "bigint",
    },
)


def count_faults_hourly(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain ``HOURLY_QUALITY`` with the record count and failures per row check for each arrival hour.

    Windows never expire, so state grows by one row per hour.
    """
    failure_exprs = {
        name: f"count_if({condition})"
        for name, condition in build_row_checks(settings.limits).items()
    }
    hourly_df = (
        settings.prepare(feed)
        .groupBy(window("received_at", "1 hour"))
        .agg(*alias_expressions(records="count(*)", **failure_exprs))
        .withColumn("hour_start", col("window.start"))
    )

    def write_batch(batch: MicroBatch) -> None:
        UpsertTable(warehouse, HOURLY_QUALITY).upsert(batch.rows, batch.number)

    return start(
        hourly_df,
        warehouse,
        "count_faults",
        write_batch,
        interval=interval,
        output_mode="update",
    )


def alert_on_conflicts(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_gap: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append pairs of conflicting transaction versions that arrive within ``max_gap`` to ``DUPLICATE_ALERTS``.

    Observations are stored in a table because a stream-stream join without a watermark would keep every record in
    state twice and compare all duplicates of an id with each other. Each micro-batch reads only the observations
    near its own arrival times and skips the rest using file statistics.
    """
    max_gap_micros = to_microseconds(max_gap)

    def write_batch(batch: MicroBatch) -> None:
        warehouse.append(
            OBSERVATIONS,
            batch.rows.withColumn("seen_in", lit(batch.number)),
            batch=batch.name,
        )
        new_df = warehouse.read(OBSERVATIONS, batch.name)
        min_arrival, max_arrival = new_df.selectExpr(
            "min(arrival)", "max(arrival)"
        ).first()
        if min_arrival is None:
            return
        candidates_df = warehouse.read(OBSERVATIONS).filter(
            f"arrival BETWEEN {min_arrival - max_gap_micros} AND {max_arrival + max_gap_micros}"
        )
        conflicts_df = find_conflicting_pairs(
            new_df,
            candidates_df.filter(f"seen_in < {batch.number}"),
            max_gap,
            batch.scratch,
        )
        warehouse.append(DUPLICATE_ALERTS, conflicts_df, batch=batch.name)

    return start(
        extract_observations(feed),
        warehouse,
        "alert_on_conflicts",
        write_batch,
        interval=interval,
    )
