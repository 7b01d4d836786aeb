"""Streaming queries that incrementally update the sales reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.amounts import round_to_cents
from tillhouse.functions.dates import epoch_micros, month_label
from tillhouse.functions.sql import with_sql_columns, alias_expressions, sum_sales
from tillhouse.operators.admission import with_validation_reason, drop_rejected
from tillhouse.operators.grouping import top_per_key
from tillhouse.plans.intake import DEFAULT_SETTINGS, LoadSettings
from tillhouse.schemas import Table
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.upsert_table import UpsertTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, start
from tillhouse.streaming.state import emit_changelog

_EPOCH = "DATE '1970-01-01'"
# Limits memory use: each task holds one total per product and window in memory.
_WINDOW_TOTALS_PER_TASK = 1_000_000

# ``priced`` counts sales with a non-null value, to distinguish a zero total from a null total.
MONTHLY_REGION_SALES = Table(
    "monthly_region_sales",
    {
        "month": "string",
        "region": "string",
        "transactions": "bigint",
        "priced": "bigint",
        "total_sales": "decimal(22,2)",
    },
    key=("month", "region"),
)
DAILY_PRODUCT_SALES = Table(
    "daily_product_sales",
    {"day": "date", "product_id": "string", "sales": "decimal(22,2)"},
    key=("day", "product_id"),
)
TRAILING_TOP_PRODUCTS = Table(
    "trailing_top_products",
    {
        "window_start": "date",
        "position": "int",
        "product_id": "string",
        "product_name": "string",
        "total_sales": "decimal(22,2)",
    },
    key=("window_start", "position"),
)


def _prepare_valid_sales(feed: DataFrame, settings: LoadSettings) -> DataFrame:
    return with_sql_columns(
        drop_rejected(with_validation_reason(settings.prepare(feed))),
        total_value=round_to_cents("signed_total"),
    )


def monthly_region_sales(warehouse: Warehouse) -> DataFrame:
    """Read the report maintained by ``track_monthly_region_sales``, excluding groups left empty by corrections."""
    return (
        UpsertTable(warehouse, MONTHLY_REGION_SALES)
        .read()
        .filter("transactions > 0")
        .drop("priced")
    )


def track_monthly_region_sales(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Incrementally aggregate sales by month and region, counting only the latest valid version of each transaction.

    The state stores each sale's current group and value. Each micro-batch adds new and updated sales, retracts the
    versions they supersede, and upserts only the affected groups. It reads the state and the report as they were
    before its batch ID, so replaying a batch is idempotent.
    """
    report = UpsertTable(warehouse, MONTHLY_REGION_SALES)

    def write_batch(batch: MicroBatch) -> None:
        report.upsert(
            _apply_report_deltas(report.as_before(batch.number), batch.rows),
            batch.number,
        )

    sales = with_sql_columns(
        _prepare_valid_sales(feed, settings),
        month=month_label("date_std"),
        arrival=epoch_micros("received_at"),
    )
    changes = emit_changelog(
        sales,
        "transaction_id",
        ["arrival", "record_id"],
        ["month", "region", "total_value"],
    )
    return start(
        changes, warehouse, "monthly_region_sales", write_batch, interval=interval
    )


def _apply_report_deltas(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changelog to the report and return updated aggregates for the affected groups only."""
    deltas = changes.select(
        "month",
        "region",
        *alias_expressions(
            transactions="sign",
            priced="nvl2(total_value, sign, 0)",
            total_sales="sign * total_value",
        ),
        *alias_expressions(touched="true"),
    )
    aggregations = {
        "transactions": "sum(transactions)",
        "priced": "sum(priced)",
        "total_sales": f"CASE WHEN sum(priced) > 0 THEN {sum_sales('total_sales')} END",
        "touched": "bool_or(touched)",
    }
    combined = deltas.filter("month IS NOT NULL").unionByName(
        with_sql_columns(report, touched="false")
    )
    return (
        combined.groupBy("month", "region")
        .agg(*alias_expressions(**aggregations))
        .filter("touched")
    )


def track_top_products(
    feed: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
    *,
    count: int = 5,
    days: int = 7,
) -> StreamingQuery:
    """Maintain ``TRAILING_TOP_PRODUCTS``: the top products by sales per sliding window of ``days`` arrival days.

    The state stores one total per day and product rather than one per overlapping window. Returns can lower a top
    product's rank, so each window affected by a micro-batch is re-ranked from the daily totals of all its products.
    """
    daily_table = UpsertTable(warehouse, DAILY_PRODUCT_SALES)

    def write_batch(batch: MicroBatch) -> None:
        arrival_days = (
            daily_table.upsert(batch.rows, batch.number)
            .selectExpr("collect_set(unix_date(day))")
            .first()[0]
        )
        window_starts = sorted(
            {day - offset for day in arrival_days for offset in range(days)}
        )
        if not window_starts:
            return
        sales_in_range = daily_table.read(
            f"day BETWEEN {_EPOCH} + {window_starts[0]} AND {_EPOCH} + {window_starts[-1] + days - 1}"
        )
        num_partitions = max(
            get_shuffle_partitions(warehouse.spark),
            math.ceil(sales_in_range.count() * days / _WINDOW_TOTALS_PER_TASK),
        )
        # Each product has one row per day. Repartition by product first to sum overlapping windows without another shuffle.
        window_totals = (
            sales_in_range.repartition(num_partitions, "product_id")
            .join(products, "product_id", "left_semi")
            .selectExpr(
                "*",
                f"explode(array({', '.join(f'day - {offset}' for offset in range(days))})) AS window_start",
            )
            .filter(
                f"unix_date(window_start) IN ({', '.join(map(str, window_starts))})"
            )
            .groupBy("window_start", "product_id")
            .agg(*alias_expressions(total_sales=sum_sales("sales")))
        )
        top_products = top_per_key(
            window_totals,
            ["window_start"],
            ["total_sales DESC", "product_id"],
            count,
            "position",
        )
        UpsertTable(warehouse, TRAILING_TOP_PRODUCTS).upsert(
            top_products.join(products, "product_id"), batch.number
        )

    daily_totals = (
        _prepare_valid_sales(feed, settings)
        .filter("product_id IS NOT NULL AND total_value IS NOT NULL")
        .groupBy(*alias_expressions(day="cast(received_at AS date)"), "product_id")
        .agg(*alias_expressions(sales=sum_sales()))
    )
    return start(
        daily_totals,
        warehouse,
        "top_products",
        write_batch,
        interval=interval,
        output_mode="update",
    )
