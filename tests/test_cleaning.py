"""Test both cleaning profiles, the quality checks and the reports on 13 synthetic records with hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import (
    make_feed_df,
    make_product,
    record,
    make_transactions_df,
    values,
)
from tillhouse.errors import KeyViolationError
from tillhouse.operators import checks, keys, star
from tillhouse.operators.admission import with_rejection_reason
from tillhouse.operators.cleaning import advanced_transform, basic_transform, prepare
from tillhouse.plans.intake import LoadSettings
from tillhouse.schemas import CUSTOMERS, PRODUCTS, RAW_RECORD, TRANSACTIONS

ROWS = [
    ("T001", "C001", make_product("P04", "49.99"), 2, "2023-01-15", "North"),
    ("T002", None, make_product("P05", "129.99"), 1, "2023-02-10T00:00:00Z", "South"),
    ("T003", "C002", make_product("P04", "49.99"), -3, "15/01/2023", "North"),
    ("T004", "C003", make_product("P06", "799.99"), 1, "05/03/2023", "East"),
    ("T005", "C001", make_product("P08", "15.99"), 10, "2023 01 15", "West"),
    ("T006", "C004", make_product("P07", "499.99"), 2, "20 23-07-22", "South"),
    (
        "T007",
        "C002",
        make_product("P09", "89.99"),
        1,
        "2023-01-31T23:30:00-05:00",
        "East",
    ),
    ("T008", "C005", make_product("P08", "15.99"), 1, None, None),
    ("T009", "C001", make_product("P04", "49.99"), 1001, "garbage", "North"),
    ("T009", "C002", make_product("P05", "n/a"), 1, "2023-03-01", "South"),
    (None, "C003", None, 1, "2023-03-02", "East"),
    ("T012", "C004", make_product("P06", "0"), 1, "2023-02-30", "West"),
    ("T013", "C005", make_product("P06", "799.99"), -200, "2023-03-03", "West"),
]


@pytest.fixture
def records(spark):
    return prepare(
        make_feed_df(
            spark,
            (
                record(n, **dict(zip(RAW_RECORD, row)))
                for n, row in enumerate(ROWS, start=1)
            ),
        )
    )


def get_flagged_ids(df, flag_col):
    assert df.filter(f"{flag_col} IS NULL").isEmpty()
    return sorted(values(df.filter(flag_col), "record_id"))


def test_basic_profile(records):
    cleaned_df = basic_transform(records)
    assert values(
        cleaned_df.filter("record_id IN (2, 3, 10)"),
        "customer_id",
        "quantity",
        "total_value",
    ) == [
        (None, 1, Decimal("129.99")),
        ("C002", 3, Decimal("149.97")),
        ("C002", 1, None),
    ]
    assert get_flagged_ids(cleaned_df, "has_missing_customer") == [2]
    assert get_flagged_ids(cleaned_df, "had_negative_quantity") == [3, 13]
    assert get_flagged_ids(cleaned_df, "had_date_format_issue") == [
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        12,
    ]


def test_advanced_profile(records):
    cleaned_df = advanced_transform(records)
    assert values(
        cleaned_df.filter("record_id IN (2, 13)"),
        "customer_id",
        "quantity",
        "total_value",
    ) == [
        ("GUEST", 1, Decimal("129.99")),
        ("C005", 200, Decimal("-159998")),
    ]
    assert get_flagged_ids(cleaned_df, "has_missing_customer") == []
    assert get_flagged_ids(cleaned_df, "has_suspicious_values") == [9, 12]


def test_unparseable_date_changes_date_flag_semantics(records):
    assert get_flagged_ids(
        advanced_transform(records.filter("record_id <= 8")), "had_date_format_issue"
    ) == [2, 3, 4, 5, 6, 7, 8]
    assert get_flagged_ids(advanced_transform(records), "had_date_format_issue") == [
        9,
        12,
    ]


def test_missing_customers_are_flagged_without_guest_default(records):
    cleaned_df = advanced_transform(records, guest=None)
    assert values(
        cleaned_df.filter("has_missing_customer"), "record_id", "customer_id"
    ) == [(2, "Unknown")]


@pytest.mark.parametrize(("guest", "missing"), [("GUEST", 0), (None, 1)])
def test_check_counts(records, guest, missing):
    counts = dict(values(LoadSettings(guest=guest).check_counts(records)))
    assert counts == dict(zip(checks.CHECKS, [missing, 2, 2, 2, 3, 2, 1, 2]))


def test_valid_feed_has_no_issues(spark):
    assert checks.summarize_issues(
        checks.check_counts(prepare(make_feed_df(spark, [record(1), record(2)])))
    ).isEmpty()


def test_values_at_threshold_are_not_suspicious(spark):
    sales = [
        (1000, "100"),
        (1, "0.01"),
        (-1001, "1"),
        (1, "0.009999"),
        (1, "100000.000001"),
    ]
    feed_df = make_feed_df(
        spark,
        (
            record(n, quantity=quantity, product=make_product(price=price))
            for n, (quantity, price) in enumerate(sales)
        ),
    )
    actual = values(
        checks.suspicious_sales(prepare(feed_df)),
        "record_id",
        "high_quantity",
        "low_price",
        "high_total",
    )
    assert actual == [
        (2, True, False, False),
        (3, False, True, False),
        (4, False, False, True),
    ]
    assert checks.suspicious_sales(
        prepare(feed_df), checks.Limits(2000, Decimal(0), Decimal(10**6))
    ).isEmpty()


def test_invalid_records_are_excluded_from_deduplication(spark):
    feed_records = [
        record(1, transaction_id="A", region="r" * 101, quantity=2**31),
        record(2, transaction_id="A"),
        record(3, transaction_id="A"),
        record(4, transaction_id="A", quantity=-(2**31)),
        record(5, transaction_id=None, region="r" * 101),
        record(6, transaction_id="S0"),
        record(7, transaction_id=""),
    ]
    validated_df = with_rejection_reason(
        prepare(make_feed_df(spark, feed_records)),
        stored=make_transactions_df(spark, [{}]),
    )
    expected_reasons = [
        "too_long",
        None,
        "duplicate_id",
        "out_of_range",
        "missing_id",
        "already_stored",
        None,
    ]
    assert values(validated_df.orderBy("record_id"), "reason") == expected_reasons


def test_key_validation_reports_violating_keys(records):
    tables = {
        CUSTOMERS: star.build_customer_dimension(records).filter(
            "customer_id != 'C004'"
        ),
        PRODUCTS: star.get_product_versions(records),
        TRANSACTIONS: records,
    }
    with pytest.raises(KeyViolationError) as exc_info:
        keys.require_valid_keys(
            tables, stored={TRANSACTIONS: records.filter("record_id = 1")}
        )
    assert str(exc_info.value).split("; ") == [
        "customers: missing_key 'C004'",
        "products: repeated_key 'P05'",
        "products: repeated_key 'P06'",
        "transactions: null_key None",
        "transactions: repeated_key 'T001'",
        "transactions: repeated_key 'T009'",
    ]
