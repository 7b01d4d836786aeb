"""Tests for warehouse state after batch jobs succeed, fail or are rerun."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    as_json,
    make_feed_df,
    make_product,
    make_products_df,
    record,
    make_transactions_df,
    values,
    write_files,
)
from tests.comparing import assert_tables_equal, connect
from tests.faults import failing_write
from tillhouse.errors import KeyViolationError, StorageError
from tillhouse.operators.cleaning import basic_transform, prepare
from tillhouse.plans.intake import Delivery
from tillhouse.plans.key_repair import KEY_REPAIRS, repair_star
from tillhouse.plans.migration import PRODUCT_CONFLICTS, migrate_to_star
from tillhouse.plans.scheduled_loads import LOAD_LEDGER, run_scheduled_load
from tillhouse.queries.cleaning import recover_free_text_dates
from tillhouse.queries.expected import load_expected_sql
from tillhouse.queries.loads import date_recovery_load
from tillhouse.schemas import (
    CUSTOMERS,
    PRODUCTS,
    QUARANTINE,
    SALES,
    STAR_TABLES,
    TRANSACTIONS,
)

RECORDS = [
    record(1, product=make_product("P1", "2.675")),
    record(
        2, customer_id=None, quantity=-2, product=make_product("P1", "3", category=None)
    ),
    record(3, transaction_id="T001", product=make_product("P9", "on request")),
    record(4, product=None),
]


def collect_star_schema_rows(warehouse):
    return [sorted(values(warehouse.read(table)), key=str) for table in STAR_TABLES]


def test_migration_reports_conflicts_and_is_idempotent(spark, warehouse):
    wide_df = SALES.conform(basic_transform(prepare(make_feed_df(spark, RECORDS))))
    with pytest.raises(KeyViolationError, match="T001"):
        migrate_to_star(wide_df, warehouse)
    assert collect_star_schema_rows(warehouse) == [[], [], []]

    for _ in range(2):
        migrate_to_star(wide_df.filter("NOT product_id <=> 'P9'"), warehouse)
    customers, products, transactions = collect_star_schema_rows(warehouse)
    assert (customers, len(products), len(transactions)) == (["C1", "Unknown"], 1, 3)
    assert values(warehouse.read(PRODUCT_CONFLICTS)) == [("P1", 2, 2)]


def test_read_months_raises_on_unpartitioned_table(spark, warehouse):
    warehouse.append(
        replace(TRANSACTIONS, dated_by=None), make_transactions_df(spark, [{}])
    )
    with pytest.raises(StorageError, match="not divided by month"):
        warehouse.read_months(TRANSACTIONS, [None])
    warehouse.replace(TRANSACTIONS, warehouse.read(TRANSACTIONS))
    assert warehouse.read_months(TRANSACTIONS, [None]).count() == 1


def test_ledger_records_run_once_with_row_counts_from_all_attempts(spark, warehouse):
    feed_df = make_feed_df(spark, RECORDS)
    with failing_write("transactions"):
        run_scheduled_load(feed_df, "june", warehouse)
    assert warehouse.read(LOAD_LEDGER).isEmpty()
    for batch_df in (feed_df, make_feed_df(spark, [record(9)])):
        run_scheduled_load(batch_df, "june", warehouse)
    expected = [
        ("june", "customers", 2, 2, 2),
        ("june", "products", 1, 1, 1),
        ("june", "transactions", 3, 3, 3),
    ]
    assert sorted(values(warehouse.read(LOAD_LEDGER))) == expected
    assert warehouse.read(QUARANTINE).count() == 1


def test_repair_star_is_atomic_and_rerun_rewrites_no_files(spark, warehouse):
    sales = [
        {"product_id": " pé1", "region": "North"},
        {"customer_id": "c9", "region": "north"},
        {"customer_id": "C9"},
    ]
    warehouse.append(PRODUCTS, make_products_df(spark, [("PE1",)]))
    warehouse.append(TRANSACTIONS, make_transactions_df(spark, sales))
    rows_before = collect_star_schema_rows(warehouse)
    with failing_write("transactions"):
        repair_star(warehouse)
    assert collect_star_schema_rows(warehouse) == rows_before

    repair_star(warehouse)
    files_before_rerun = [
        warehouse.read(table).inputFiles() for table in (*STAR_TABLES, KEY_REPAIRS)
    ]
    repair_star(warehouse)
    assert [
        warehouse.read(table).inputFiles() for table in (*STAR_TABLES, KEY_REPAIRS)
    ] == files_before_rerun
    repaired = values(
        warehouse.read(TRANSACTIONS).orderBy("transaction_id"),
        "customer_id",
        "product_id",
        "region",
    )
    assert repaired == [
        (None, "PE1", "North"),
        ("C9", None, "North"),
        ("C9", None, None),
    ]
    assert values(warehouse.read(CUSTOMERS)) == ["C9"]


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_date_recovery_load_changes_only_recovered_dates(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    with connect(data_dir) as connection:
        connection.register(
            "recovered_dates", recover_free_text_dates(spark, data_dir).toArrow()
        )
        expected = connection.sql(
            load_expected_sql("facts_with_recovered_dates")
        ).to_arrow_table()
    assert_tables_equal(date_recovery_load(spark, data_dir).toArrow(), expected)


def test_ingest_warns_with_skipped_file_count(warehouse, tmp_path, caplog):
    Delivery(write_files(tmp_path / "sound", {"sales.json": as_json(RECORDS)})).ingest(
        warehouse
    )
    assert "skipped" not in caplog.text
    # Two of these files are intentionally malformed.
    files = {"sales.json": as_json(RECORDS), "cut.json": "[{", "empty.json": ""}
    Delivery(write_files(tmp_path / "damaged", files)).ingest(warehouse)
    assert "skipped 2 unreadable files" in caplog.text
