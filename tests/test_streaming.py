"""Each streaming query matches its batch result despite incremental, out-of-order input and a failed write."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from tests.builders import (
    as_json,
    configured,
    make_feed_df,
    make_product,
    make_products_df,
    record,
    values,
    write_files,
)
from tests.comparing import assert_tables_equal, connect
from tests.faults import failing_write
from tillhouse.operators.keys import require_valid_keys
from tillhouse.queries.expected import load_expected_sql
from tillhouse.schemas import (
    CUSTOMERS,
    MALFORMED_LINES,
    PRODUCTS,
    QUARANTINE,
    TRANSACTIONS,
)
from tillhouse.sources.datasets import read_dataset, stream_dataset
from tillhouse.sources.json_files import land_files
from tillhouse.sources.stored_star import live_transactions
from tillhouse.sources.upsert_table import UpsertTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import ingest, monitors, reports


@dataclass
class StreamReplay:
    """Replays a dataset in three batches, restarting after each. The second run fails while writing one table."""

    spark: object
    source_dir: str
    folder: object

    def run(self, dataset: str, start_query: Callable, crash_on: str) -> None:
        source_table = pq.read_table(f"{self.source_dir}/{dataset}.parquet")
        (self.folder / f"{dataset}.parquet").mkdir()
        for batch_index in range(3):
            batch = source_table.take(
                list(range(batch_index, source_table.num_rows, 3))
            )
            pq.write_table(
                batch, self.folder / f"{dataset}.parquet/{batch_index}.parquet"
            )
            if batch_index == 1:
                with failing_write(crash_on):
                    start_query(
                        stream_dataset(self.spark, str(self.folder), dataset)
                    ).awaitTermination()
            start_query(
                stream_dataset(self.spark, str(self.folder), dataset)
            ).awaitTermination()

    def expected(self, query_name: str):
        with connect(self.source_dir) as connection:
            return connection.sql(load_expected_sql(query_name)).to_arrow_table()

    def check(self, actual_df, query_name: str) -> None:
        assert_tables_equal(actual_df.toArrow(), self.expected(query_name))


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    return StreamReplay(spark, awkward_dir, tmp_path)


def test_deduplicates_resent_records_across_restarts(replay, warehouse):
    replay.run(
        "sale_feed",
        lambda df: ingest.drop_resends(df, warehouse),
        crash_on="first_copies",
    )
    replay.check(warehouse.read(ingest.DEDUPLICATED_RECORDS), "stream_drop_resends")


def test_replayed_lines_are_stored_and_quarantined_once(replay, warehouse):
    replay.run(
        "feed_lines",
        lambda df: ingest.clean_lines(df, warehouse),
        crash_on="malformed_lines",
    )
    replay.check(warehouse.read(ingest.CLEANED_LINES), "stream_json_to_wide")
    malformed_ids = {
        row["line_id"]
        for row in replay.expected("judged_lines").to_pylist()
        if row["status"] == "malformed"
    }
    raw_lines = [
        (row["line_id"], row["text"])
        for row in replay.expected("line_texts").to_pylist()
    ]
    quarantined_lines = values(warehouse.read(MALFORMED_LINES), "line_id", "payload")
    assert sorted(quarantined_lines) == sorted(
        line for line in raw_lines if line[0] in malformed_ids
    )


def test_star_upsert_keeps_latest_versions_and_valid_keys(replay, warehouse):
    replay.run(
        "sale_feed",
        lambda df: ingest.upsert_star(df, warehouse),
        crash_on="live_transactions",
    )
    transactions_df = live_transactions(warehouse).read().drop("received_at")
    replay.check(transactions_df, "stream_star_upsert")
    dimensions = {table: warehouse.read(table) for table in (CUSTOMERS, PRODUCTS)}
    require_valid_keys({**dimensions, TRANSACTIONS: transactions_df})
    quarantine_rows = replay.expected("load_quarantine").to_pylist()
    rejected_ids = [
        row["record_id"] for row in quarantine_rows if row["reason"] != "duplicate_id"
    ]
    assert sorted(values(warehouse.read(QUARANTINE), "record_id")) == sorted(
        rejected_ids
    )


def test_late_records_are_counted_in_event_time_window(replay, warehouse):
    replay.run(
        "sale_feed",
        lambda df: monitors.count_faults_hourly(df, warehouse),
        crash_on="hourly_quality",
    )
    replay.check(
        UpsertTable(warehouse, monitors.HOURLY_QUALITY).read(), "stream_quality_windows"
    )


def test_each_conflict_raises_one_alert(replay, warehouse):
    replay.run(
        "sale_feed",
        lambda df: monitors.alert_on_conflicts(df, warehouse),
        crash_on="duplicate_alerts",
    )
    replay.check(warehouse.read(monitors.DUPLICATE_ALERTS), "stream_duplicate_alerts")


def test_corrections_retract_superseded_sales(replay, warehouse):
    replay.run(
        "sale_feed",
        lambda df: reports.track_monthly_region_sales(df, warehouse),
        "monthly_region_sales",
    )
    replay.check(reports.monthly_region_sales(warehouse), "stream_monthly_region_sales")


def test_rankings_reflect_late_sales_and_returns(spark, replay, warehouse, awkward_dir):
    products_df = read_dataset(spark, awkward_dir, "star_products")
    replay.run(
        "sale_feed",
        lambda df: reports.track_top_products(df, products_df, warehouse),
        "trailing_top_products",
    )
    replay.check(
        UpsertTable(warehouse, reports.TRAILING_TOP_PRODUCTS).read(),
        "stream_top_products",
    )


def test_file_stream_ingests_new_files_without_leaking_session_config(
    spark, warehouse, tmp_path
):
    landing_dir = write_files(tmp_path / "landing", {})
    query = ingest.check_files(landing_dir, warehouse, interval="100 milliseconds")
    try:
        write_files(tmp_path, {"sales.json": as_json([record(1)])})
        (tmp_path / "sales.json").rename(tmp_path / "landing/sales.json")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(ingest.CHECKED_RECORDS), "transaction_id") == ["T001"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture
def written_plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table."""
    plans, original_write = {}, Warehouse._write

    def explain_then_write(table, df, *args):
        df.explain()
        plans[table.name] = capsys.readouterr().out
        original_write(table, df, *args)

    monkeypatch.setattr(Warehouse, "_write", staticmethod(explain_then_write))
    monkeypatch.setattr(
        ingest, "run_together", lambda _, *actions: [action() for action in actions]
    )
    return plans


def test_file_level_date_issue_is_flagged_without_shuffle(
    spark, warehouse, tmp_path, written_plans
):
    sales = [record(i, date="20/05/2023") for i in range(3000)]
    file_contents = {
        "good.json": as_json(sales),
        "bad.json": as_json([*sales, record(3000, date="never")]),
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        ingest.check_files(
            write_files(tmp_path / "landing", file_contents), warehouse
        ).awaitTermination()
    assert (
        warehouse.read(ingest.CHECKED_RECORDS).filter("had_date_format_issue").count()
        == 3001
    )
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|hashpartitioning",
        written_plans["checked_records"],
    )


def test_ranking_partition_count_scales_with_daily_totals(
    spark, warehouse, tmp_path, written_plans, monkeypatch
):
    monkeypatch.setattr(reports, "_WINDOW_TOTALS_PER_TASK", 70)
    sales = (record(i, product=make_product(f"P{i}"), quantity=i) for i in range(200))
    make_feed_df(spark, sales).write.parquet(str(tmp_path / "sale_feed.parquet"))
    products_df = make_products_df(spark, [(f"P{i}",) for i in range(200)])
    feed_df = stream_dataset(spark, str(tmp_path), "sale_feed")
    reports.track_top_products(feed_df, products_df, warehouse).awaitTermination()
    assert re.search(
        r"hashpartitioning\(product_id#\d+, 20\)",
        written_plans["trailing_top_products"],
    )
    rankings = values(
        UpsertTable(warehouse, reports.TRAILING_TOP_PRODUCTS).read(),
        "position",
        "product_id",
    )
    assert sorted(rankings) == [
        (position, f"P{200 - position}") for position in range(1, 6) for _ in range(7)
    ]
