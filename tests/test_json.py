"""Tests for reading and writing JSON. The malformed files and lines are synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime
from decimal import Decimal

import pytest

from tests.awkward_data import generate_file_rows
from tests.builders import (
    as_json,
    configured,
    make_df,
    make_product,
    record,
    values,
    write_files,
)
from tillhouse.errors import InputError
from tillhouse.operators.cleaning import prepare
from tillhouse.operators.profiling import profile_json_fields
from tillhouse.plans.intake import Delivery
from tillhouse.schemas import MALFORMED_LINES, UNREADABLE_FILES
from tillhouse.sources import json_files
from tillhouse.sources.datasets import DATASET_SCHEMAS
from tillhouse.sources.folders import HadoopFileSystem


def test_land_files_preserves_content_byte_for_byte(spark, tmp_path):
    rows = generate_file_rows()
    landing_dir = tmp_path / "landing zone 100%"
    json_files.land_files(
        make_df(spark, DATASET_SCHEMAS["feed_files"], rows), str(landing_dir)
    )

    on_disk = {
        int(path.stem.split("_")[1]): path.read_bytes()
        for path in landing_dir.iterdir()
    }
    assert on_disk == {row["file_id"]: (row["body"] or "").encode() for row in rows}
    actual = values(
        json_files.read_files(spark, str(landing_dir)), "file_id", "received_at", "body"
    )
    assert sorted(actual) == [
        (row["file_id"], row["received_at"], row["body"]) for row in rows if row["body"]
    ]


def test_unreadable_files_are_recorded_and_skipped(warehouse, tmp_path, caplog):
    valid = as_json([record(1)])
    malformed = {
        "cut+off 5%.json": valid[:-5],
        "zero bytes+.json": "",
        "twice.json": valid + valid,
        "object.json": "{}",
    }
    input_dir = write_files(
        tmp_path / "in", {"good.json": valid, "none.json": "[]", **malformed}
    )
    (tmp_path / "in/latin1.json").write_bytes('[{"region": "Côte"}]'.encode("latin-1"))
    os.utime(tmp_path / "in/good.json", (0, 1_688_212_800))

    feed_df = Delivery(input_dir).ingest(warehouse)

    assert values(feed_df, "received_at", "position", "transaction_id") == [
        (datetime(2023, 7, 1, 12), 1, "T001")
    ]
    unreadable_paths = sorted(values(warehouse.read(UNREADABLE_FILES), "file_path"))
    assert unreadable_paths == sorted(
        f"{input_dir}/{name}" for name in (*malformed, "latin1.json")
    )
    assert "skipped 5 unreadable files" in caplog.text


def test_same_named_files_in_different_subdirectories_are_distinct(warehouse, tmp_path):
    input_dir = write_files(tmp_path / "in", {"sales.json": as_json([record(1)])})
    write_files(tmp_path / "in/monday", {"sales.json": as_json([record(2)])})
    write_files(tmp_path / "in/tuesday", {"sales.json": ""})
    assert len(set(values(Delivery(input_dir).ingest(warehouse), "file_id"))) == 2
    assert values(warehouse.read(UNREADABLE_FILES), "file_path") == [
        f"{input_dir}/tuesday/sales.json"
    ]


def test_ingest_preserves_numeric_precision_and_keeps_last_duplicate_key(
    warehouse, tmp_path
):
    body = """[{"region": "A", "region": "B",
                "quantity": 9007199254740993.0, "product": {"price": 123456789012.1234565}}]"""
    write_files(tmp_path, {"one.json": body})
    feed_df = Delivery(str(tmp_path / "one.json")).ingest(warehouse)
    assert values(feed_df, "region", "quantity", "product.price") == [
        ("B", 9007199254740993, "123456789012.1234565")
    ]


def ingest_records(warehouse, tmp_path, records, json_lines):
    body = "\n".join(records) if json_lines else f"[{','.join(records)}]"
    source = Delivery(write_files(tmp_path / "in", {"sales.json": body}), json_lines)
    return source.ingest(warehouse).orderBy(*source.order)


@pytest.mark.parametrize("lines", [False, True])
def test_long_numbers_and_exponents_are_parsed_exactly(warehouse, tmp_path, lines):
    records = [
        f'{{"transaction_id": {"1" * 39}, "quantity": 9007199254740993e0, "region": "\\"2e5, \\\\"}}',
        f'{{"transaction_id": {"1" * 38}2, "quantity": 2.0000000000000000001e0}}',
        '{"transaction_id": -7, "quantity": 1e-400 , "product": {"price": 123456789012.123456e0}}',
    ]
    prepared_df = prepare(ingest_records(warehouse, tmp_path, records, lines))
    assert values(prepared_df, "transaction_id", "quantity", "price", "region") == [
        ("1" * 39, 9007199254740993, None, '"2e5, \\'),
        ("1" * 38 + "2", None, None, None),
        ("-7", None, Decimal("123456789012.123456"), None),
    ]


@pytest.mark.parametrize("lines", [False, True])
@pytest.mark.parametrize("kind", ["text", "number", "nesting"])
def test_ingest_reads_records_with_oversized_values(warehouse, tmp_path, kind, lines):
    note = {
        "text": f'"{"x" * 20_000_001}"',
        "number": "9" * 5000,
        "nesting": "[" * 50_000 + "]" * 50_000,
    }[kind]
    oversized_record = (
        f'{{"note": {note}, "transaction_id": "T2", "quantity": 9007199254740993.0}}'
    )
    feed_df = ingest_records(
        warehouse, tmp_path, ['{"transaction_id": "T1"}', oversized_record], lines
    )
    assert values(feed_df, "transaction_id", "quantity") == [
        ("T1", None),
        ("T2", 9007199254740993),
    ]


@pytest.mark.parametrize("known_to_arrow", [True, False])
def test_find_zero_byte_files_recurses_and_skips_hidden_paths(
    spark, tmp_path, monkeypatch, known_to_arrow
):
    if not known_to_arrow:
        monkeypatch.setattr(
            HadoopFileSystem, "arrow_uri", lambda _, path: f"other://{path}"
        )
    names = [
        "top.json",
        "a/b/deep.json",
        "_SUCCESS",
        "a/.partial",
        "_temporary/part.json",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "a/full.json").write_text("[]")
    for path, expected in (
        (tmp_path, names[:2]),
        (tmp_path / "top.json", names[:1]),
        (tmp_path / "a/full.json", []),
    ):
        actual = values(json_files.find_zero_byte_files(spark, str(path)), "file_path")
        assert sorted(actual) == sorted(str(tmp_path / name) for name in expected)


@pytest.mark.parametrize("lines", [False, True])
def test_missing_input_raises_input_error(warehouse, tmp_path, lines):
    with pytest.raises(InputError, match="no input"):
        Delivery(str(tmp_path / "absent"), lines).ingest(warehouse)


def test_json_lines_file_is_split_across_tasks_and_preserves_order(
    spark, warehouse, tmp_path
):
    ids = [f"T{number}" for number in range(500)]
    lines = [json.dumps({"transaction_id": transaction_id}) for transaction_id in ids]
    source = Delivery(
        write_files(
            tmp_path / "in", {"log": "\n".join([*lines[:9], '{"cut', "", *lines[9:]])}
        ),
        True,
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        feed_df = source.ingest(warehouse)

    assert feed_df.select("block").distinct().count() > 3
    assert values(feed_df.orderBy(*source.order), "transaction_id") == ids
    assert values(warehouse.read(MALFORMED_LINES), "file_path", "payload") == [
        (f"{source.path}/log", '{"cut')
    ]


def test_profile_json_fields_handles_deep_nesting_and_unpaired_surrogates(spark):
    payloads = [
        '{"k": ' * 1200 + "1" * 5000 + "}" * 1200,
        r'{"half \ud83d": [{"a": 1}, {"A": "x"}]}',
    ]
    df = make_df(
        spark,
        DATASET_SCHEMAS["feed_lines"],
        ({"line_id": n, "payload": text} for n, text in enumerate(payloads)),
    )
    leaf_fields = values(
        profile_json_fields(df).filter("json_type != 'object'"), "path", "json_type"
    )
    assert sorted(leaf_fields) == [
        ("half ?", "array"),
        (".".join("k" * 1200), "number"),
    ]


def test_profile_json_fields_counts_deeply_nested_lines_only_if_valid_objects(spark):
    objects = '{"k": ' * 1490 + "null" + "}" * 1490
    arrays = "[" * 1490 + "]" * 1490
    payloads = [
        objects[:-1],
        arrays,
        f"[{objects}]",
        objects,
        objects,
        f"\n {objects}",
        f'{{"k": {arrays}}}',
    ]
    payloads += ['{"k": []}', json.dumps({"k": "{" * 1490})]
    df = make_df(
        spark,
        DATASET_SCHEMAS["feed_lines"],
        ({"line_id": n, "payload": text} for n, text in enumerate(payloads)),
    )
    nested_fields = [
        (".".join("k" * depth), "object" if depth < 1490 else "null", 3, 3)
        for depth in range(1, 1491)
    ]
    profile = values(
        profile_json_fields(df), "path", "json_type", "lines", "first_line_id"
    )
    assert sorted(profile) == sorted(
        [*nested_fields, ("k", "array", 2, 6), ("k", "string", 1, 8)]
    )
