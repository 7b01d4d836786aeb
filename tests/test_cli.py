"""End-to-end CLI tests, from a sample input file to reports."""

from __future__ import annotations

import pytest

from tests.builders import as_json, record, write_files
from tillhouse.cli import main
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.stored_star import live_transactions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.reports import TRAILING_TOP_PRODUCTS


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def sample(tmp_path):
    return write_files(
        tmp_path / "sample",
        {"sales.json": as_json([record(1), record(2, region="Coast")])},
    )


def test_wide_table_workflow_end_to_end(spark, run, sample, tmp_path):
    run("expand", sample, tmp_path / "grown", "--count", 60)
    run("load-wide", tmp_path / "grown", tmp_path / "wide")
    run("migrate", tmp_path / "wide", tmp_path / "star")
    run("extract", tmp_path / "star", tmp_path / "extract")
    assert "Coast" in run("report", tmp_path / "star")
    assert spark.read.parquet(str(tmp_path / "extract")).count() == 60


def test_load_star_from_json_lines_then_merge(spark, run, sample, tmp_path):
    jsonl_dir = write_files(
        tmp_path / "lines",
        {"log": '{"transaction_id": "T001", "date": "2023-01-15"}\n'},
    )
    assert "2023-01" in run("load-star", jsonl_dir, tmp_path / "star", "--lines")
    output = run("merge", sample, tmp_path / "star")
    assert "updated" in output
    assert Warehouse(spark, str(tmp_path / "star")).read(TRANSACTIONS).count() == 2


def test_batched_load_resumes_without_source_files(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"sales.json": as_json(map(record, range(30)))}
    )
    options = (tmp_path / "star", "--load-id", "june", "--rows-per-batch", 10)
    assert "batches left: 2" in run(
        "load-batches", input_dir, *options, "--max-batches", 1
    )
    assert "batches left: 0" in run("load-batches", tmp_path / "absent", *options)
    assert Warehouse(spark, str(tmp_path / "star")).read(TRANSACTIONS).count() == 30


def test_runs_query_by_name(run, small_dir):
    assert "total_records" in run("query", "raw_feed_profile", small_dir)


def test_runs_stream_by_name(spark, run, small_dir, tmp_path):
    run("stream", "top-products", small_dir, tmp_path)
    assert not Warehouse(spark, str(tmp_path)).read(TRAILING_TOP_PRODUCTS).isEmpty()


def test_streaming_upserts_are_visible_to_downstream_jobs(
    spark, run, small_dir, tmp_path
):
    run("stream", "upsert-star", small_dir, tmp_path / "star")
    run("lay-out", tmp_path / "star", tmp_path / "layout")
    run("extract", tmp_path / "star", tmp_path / "extract")
    sales_df = live_transactions(Warehouse(spark, str(tmp_path / "star"))).read()
    assert spark.read.parquet(str(tmp_path / "layout")).count() == sales_df.count()
    assert (
        spark.read.parquet(str(tmp_path / "extract")).count()
        == sales_df.dropna(subset="product_id").count()
        > 0
    )
    assert "2023-06" in run("report", tmp_path / "star")


def test_report_is_printed_or_written_without_truncation(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"sales.json": as_json(record(n, region=f"R{n}") for n in range(1100))},
    )
    assert "june\ttransactions\t1100\t1100\t1100" in run(
        "load-scheduled", input_dir, tmp_path / "star", "--run", "june"
    )
    run(
        "report",
        tmp_path / "star",
        "--month",
        "2023-05",
        "--output",
        tmp_path / "report",
    )
    report_df = spark.read.parquet(str(tmp_path / "report")).filter("report = 'region'")
    assert (
        run("report", tmp_path / "star").count("\nregion\t")
        == report_df.count()
        == 1100
    )
    assert "no records of 2023-04" in run(
        "report", tmp_path / "star", "--month", "2023-04", status=1
    )


def test_invalid_arguments_exit_with_error_message(run, sample, tmp_path):
    assert "no input" in run("expand", tmp_path / "absent", tmp_path / "out", status=1)
    assert "holds no records" in run("report", tmp_path / "absent", status=1)
    assert "--audit" in run("load-star", sample, "jdbc:mysql://unused/sales", status=1)
    assert "inside" in run("expand", sample, tmp_path, status=1)
    assert (tmp_path / "sample/sales.json").exists()
