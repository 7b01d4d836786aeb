"""Tests for the sales models against brute-force references, synthetic cases and held-out data."""

from __future__ import annotations

import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import date_format

from tests.builders import (
    make_feed_df,
    make_product,
    make_products_df,
    record,
    make_transactions_df,
    values,
)
from tests.comparing import connect
from tillhouse.functions.sql import with_sql_columns
from tillhouse.operators import categories, date_repair, forecast, outliers, segments
from tillhouse.operators.cleaning import prepare
from tillhouse.plans.models import (
    CATEGORY_ACCURACY,
    FORECAST_ERRORS,
    forecast_sales,
    propose_categories,
)
from tillhouse.queries import cleaning, models
from tillhouse.queries.expected import load_expected_sql
from tillhouse.sources.datasets import read_dataset

FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2022, 11, 30)


def reference_sigma_clip(totals):
    logs, rounds = [math.log(total) for total in totals], 0
    while True:
        mean, margin = statistics.mean(logs), 3 * statistics.pstdev(logs)
        inliers = [x for x in logs if abs(x - mean) <= margin]
        if len(inliers) == len(logs):
            return (
                len(logs),
                len(totals) - len(logs),
                rounds,
                math.exp(mean - margin),
                math.exp(mean + margin),
            )
        logs, rounds = inliers, rounds + 1


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_outlier_limits_match_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    with connect(data_dir) as connection:
        sales_sql = load_expected_sql("stored_sales")
        sql = f"SELECT category, list(total_value) FROM ({sales_sql}) WHERE total_value > 0 GROUP BY 1"
        expected = {
            category: reference_sigma_clip(totals)
            for category, totals in connection.sql(sql).fetchall()
        }
    actual = {
        row[0]: row[1:]
        for row in values(models.suspicious_total_limits(spark, data_dir))
    }
    assert actual == {
        category: pytest.approx(limits, rel=1e-9)
        for category, limits in expected.items()
    }


def test_outlier_limits_handle_edge_cases(spark):
    groups = {
        "equal": ["0.07"] * 30,
        "on the limit": ["3.30"] * 9 + ["77"],
        "peeled": ["1.00"] * 12 + ["1.01", "1.05", "1.30", "3", "100", "1000000000"],
    }
    sales = (
        {"product_id": key, "total_value": Decimal(total)}
        for key, totals in groups.items()
        for total in totals
    )
    limits_df = outliers.compute_outlier_limits(
        make_transactions_df(spark, sales),
        make_products_df(spark, [(k, None, k) for k in groups]),
    )
    actual = sorted(values(limits_df, "category", "kept", "removed", "rounds"))
    assert actual == [
        ("equal", 30, 0, 0),
        ("on the limit", 10, 0, 0),
        ("peeled", 12, 6, 6),
    ]


def test_anomaly_scores_use_product_and_customer_history(spark):
    defaults = {"product_id": "P1", "region": "North"}
    history = [
        {**defaults, "customer_id": "C1", "quantity": qty, "total_value": 10 * qty}
        for qty in (1, 2) * 100
    ]
    history += [
        {**defaults, "customer_id": "wholesaler", "quantity": 400, "total_value": 4000}
    ] * 5
    records = [
        record(1),
        record(2, product=make_product(price="1000")),
        record(3, quantity=400),
        record(4, quantity=400, customer_id="wholesaler"),
        record(5, region="South"),
        record(6, region=" NORTH"),
        record(7, customer_id=None, product=None, quantity=0, region=None),
        record(
            8, customer_id="new", product=make_product("new", "-1"), quantity=-(2**63)
        ),
    ]
    scores_df = outliers.compute_anomaly_scores(
        prepare(make_feed_df(spark, records)), make_transactions_df(spark, history)
    )
    rows = scores_df.orderBy("record_id").collect()
    assert [row.main_reason for row in rows] == [
        None,
        "price",
        "quantity",
        None,
        "region",
        None,
        None,
        None,
    ]
    assert [row.record_id for row in rows if row.breaks_fixed_limits] == [8]
    assert [row.anomaly_score for row in rows[-2:]] == [0, 0]


def test_duplicate_outliers_are_still_flagged(spark):
    history = [{"product_id": "P1", "quantity": 1, "total_value": 10}] * 10
    feed_df = make_feed_df(
        spark, (record(number, product=make_product(price="1000")) for number in (1, 2))
    )
    scores_df = outliers.compute_anomaly_scores(
        prepare(feed_df), make_transactions_df(spark, history)
    )
    assert values(scores_df, "main_reason") == ["price", "price"]


def test_anomalies_are_rare_and_include_inflated_prices(spark, medium_dir):
    anomaly_flags = dict(
        values(models.sale_anomaly_scores(spark, medium_dir), "record_id", "is_anomaly")
    )
    with connect(medium_dir) as connection:
        subquery = f"({load_expected_sql('basic_transform')})"
        median_price = "median(price) OVER (PARTITION BY product_id)"
        inflated = connection.sql(
            f"SELECT record_id FROM {subquery} QUALIFY price > 50 * {median_price}"
        ).fetchall()
        assert (
            len(anomaly_flags)
            == connection.sql("SELECT count(*) FROM sale_feed").fetchall()[0][0]
        )
    assert statistics.mean(anomaly_flags[record_id] for (record_id,) in inflated) > 0.9
    assert statistics.mean(anomaly_flags.values()) < 0.02


def test_recovers_free_text_dates(spark):
    # Synthetic date strings, all received on 1 June 2023.
    expected = {
        "sold on April 2nd, 2023 at the counter": (
            date(2023, 4, 2),
            "embedded_date",
            "day",
            False,
        ),
        "x" * 5000
        + " on the 3rd of Sept. 2022": (
            date(2022, 9, 3),
            "embedded_date",
            "day",
            False,
        ),
        "till 7:30, date:2023.04.09": (date(2023, 4, 9), "embedded_date", "day", False),
        "24.12.2022": (date(2022, 12, 24), "embedded_date", "day", False),
        "01/05/23": (date(2023, 5, 1), "two_digit_year", "day", True),
        "05/01/23": (date(2023, 5, 1), "two_digit_year", "day", True),
        "08/09/23": (date(2023, 8, 9), "two_digit_year", "day", True),
        "11/05/23": (date(2023, 5, 11), "two_digit_year", "day", True),
        "31-Dec-99": (date(1999, 12, 31), "two_digit_year", "day", False),
        "23/05/30": (date(2023, 5, 30), "two_digit_year", "day", True),
        "23-04-09": (date(2023, 4, 9), "two_digit_year", "day", True),
        "23 Apr '09": (date(2009, 4, 23), "two_digit_year", "day", False),
        "April '23": (date(2023, 4, 1), "month_only", "month", False),
        "April 2023": (date(2023, 4, 1), "month_only", "month", False),
        "2023-04": (date(2023, 4, 1), "month_only", "month", False),
        "May 30": (date(2023, 5, 30), "year_from_arrival", "day", False),
        "Dec 24 at 10:30": (date(2022, 12, 24), "year_from_arrival", "day", False),
        **dict.fromkeys(
            ["2023-02-30", "0000-00-00", "maybe 5", "pending", ""],
            (None, "none", None, False),
        ),
    }
    dates = [*expected, "2023-04-09", "20 23-04-09", None]
    feed_df = make_feed_df(
        spark,
        (
            record(n, date=text, received_at=datetime(2023, 6, 1))
            for n, text in enumerate(dates)
        ),
    )
    assert {
        row[1]: row[2:] for row in values(date_repair.recover_free_text_dates(feed_df))
    } == expected


@pytest.mark.parametrize(
    ("form", "least"),
    [
        ("dd/MM/yy", 0.95),
        ("MM/dd/yy", 0.95),
        ("'paid' d MMM yyyy 'at 10:30'", 1),
        ("MMMM d", 0.95),
    ],
)
def test_recovers_known_dates_after_reformatting(spark, medium_dir, form, least):
    known_df = prepare(read_dataset(spark, medium_dir, "sale_feed")).filter(
        "date LIKE '202_-%Z' AND date_std IS NOT NULL"
    )
    recovered_df = date_repair.recover_free_text_dates(
        known_df.withColumn("date", date_format("date_std", form))
    )
    matches = values(
        known_df.join(recovered_df, "record_id", "left").selectExpr(
            "recovered_date <=> date_std"
        )
    )
    assert statistics.mean(matches) >= least


def test_recovered_dates_have_plausible_arrival_lag(spark, medium_dir):
    recovered_df = cleaning.recover_free_text_dates(spark, medium_dir).filter(
        "recovered_date IS NOT NULL"
    )
    arrivals_df = read_dataset(spark, medium_dir, "sale_feed").select(
        "record_id", "received_at"
    )
    lags = values(
        recovered_df.join(arrivals_df, "record_id").selectExpr(
            "datediff(date(received_at), recovered_date)"
        )
    )
    assert len(lags) > 10
    assert all(-1 <= lag < 1000 for lag in lags)


@pytest.mark.parametrize(
    ("folder", "least"), [("medium_dir", 0.75), ("large_dir", 0.85)]
)
def test_category_prediction_accuracy_on_held_out_products(
    request, spark, folder, least
):
    predicted = models.predict_missing_category(
        spark, request.getfixturevalue(folder)
    ).collect()
    train_categories = {row.category for row in predicted if row.role == "train"}
    assert {row.predicted_category for row in predicted} <= train_categories
    assert (
        statistics.mean(
            row.predicted_category == row.category
            for row in predicted
            if row.role == "test"
        )
        >= least
    )


def test_category_prediction_uses_only_training_labels(spark):
    train_rows = [
        ("P1", "Große Kanne", "Kitchen", 9),
        ("P2", "Rake", "Garden", 90),
        ("P3", "Hoe", "Garden", 0),
    ]
    inference_rows = [
        ("P10", "GROSSE", "Leak", None),
        ("P15", None, "Leak", -1),
        ("P4", "", None, 10),
    ]
    df = categories.with_split_role(
        make_products_df(spark, train_rows + inference_rows)
    )
    predicted_df = categories.with_predicted_category(
        df.filter("role != 'train'"), df.filter("role = 'train'")
    )
    assert sorted(values(predicted_df, "product_id", "role", "predicted_category")) == [
        ("P10", "test", "Kitchen"),
        ("P15", "test", "Garden"),
        ("P4", "unlabelled", "Kitchen"),
    ]
    assert set(
        values(
            categories.with_predicted_category(df, df.limit(0)), "predicted_category"
        )
    ) == {None}


@pytest.mark.parametrize(
    ("folder", "bound"), [("medium_dir", 1.15), ("large_dir", 0.9)]
)
def test_forecast_error_is_bounded_relative_to_baseline(request, spark, folder, bound):
    transactions_df = read_dataset(
        spark, request.getfixturevalue(folder), "star_transactions"
    )
    errors = forecast.compute_forecast_errors(
        forecast.forecast_by_region(transactions_df, FIRST_DAY, LAST_DAY)
    ).first()
    assert (
        errors.forecast_transactions_error <= bound * errors.baseline_transactions_error
    )
    assert errors.forecast_sales_error <= 1.1 * errors.baseline_sales_error


def test_forecasts_cover_every_region_without_data_leakage(spark, awkward_dir):
    forecasts = sorted(
        values(models.forecast_regional_sales(spark, awkward_dir)), key=str
    )
    with connect(awkward_dir) as connection:
        actuals = connection.sql(
            """WITH sales AS (FROM star_transactions WHERE total_value > 0 AND has_suspicious_values IS NOT TRUE)
               SELECT r.region, day, count(total_value), coalesce(sum(total_value), 0)
               FROM (SELECT DISTINCT region, DATE '2022-12-01' + unnest(range(28))::INT AS day
                     FROM sales WHERE date_std BETWEEN '2021-01-01' AND '2022-11-30') r
               LEFT JOIN sales s ON s.region IS NOT DISTINCT FROM r.region AND date_std = day GROUP BY ALL"""
        ).fetchall()
    assert [row[:4] for row in forecasts] == sorted(actuals, key=str)
    assert all(0 <= value < math.inf for row in forecasts for value in row[4:])

    history_df = read_dataset(spark, awkward_dir, "star_transactions").filter(
        f"date_std <= '{LAST_DAY}'"
    )
    history_only_forecasts = sorted(
        values(forecast.forecast_by_region(history_df, FIRST_DAY, LAST_DAY)), key=str
    )
    assert [row[4:6] for row in history_only_forecasts] == [
        row[4:] for row in forecasts
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_segments_are_compact_and_numbered_by_spend(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    actual = sorted(values(models.customer_segments(spark, data_dir)))
    with connect(data_dir) as connection:
        expected_features = connection.sql(
            """SELECT customer_id, count(*), sum(total_value), max(max(date_std)) OVER () - max(date_std)
               FROM star_transactions
               WHERE customer_id NOT IN ('', 'GUEST', 'Unknown') AND date_std IS NOT NULL AND total_value > 0
               GROUP BY 1"""
        ).fetchall()
    assert [row[:4] for row in actual] == sorted(expected_features)

    features = np.array([row[1:4] for row in actual], float)
    labels = np.array([row[4] for row in actual])
    log_features = np.log1p(features)
    scaled = (log_features - log_features.mean(0)) / np.maximum(
        log_features.std(0), 1e-9
    )
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array([scaled[labels == label].mean(0) for label in (1, 2, 3, 4)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(scaled)), labels - 1].sum()
        <= 0.5 * (scaled**2).sum()
    )
    assert (squared_distances.argmin(1) == labels - 1).mean() >= 0.9
    assert np.all(
        np.diff([features[labels == label, 1].mean() for label in (1, 2, 3, 4)]) >= 0
    )


def test_two_tight_clusters_of_distinct_customers_yield_four_segments(spark):
    sales = (
        {
            "customer_id": f"C{n}",
            "date_std": LAST_DAY,
            "total_value": 10 ** (4 + 3 * (n % 2)) + Decimal(n) / 100,
        }
        for n in range(600)
    )
    assert set(
        values(
            segments.segment_customers(make_transactions_df(spark, sales)), "segment"
        )
    ) == {1, 2, 3, 4}


def test_accuracy_and_forecast_errors_are_stored(spark, warehouse, medium_dir):
    propose_categories(read_dataset(spark, medium_dir, "star_products"), warehouse)
    forecast_sales(
        read_dataset(spark, medium_dir, "star_transactions"),
        FIRST_DAY,
        LAST_DAY,
        warehouse,
    )
    for table in (CATEGORY_ACCURACY, FORECAST_ERRORS):
        (metrics,) = warehouse.read(table).collect()
        assert all(metric > 0 for metric in metrics)


def test_segment_customers_handles_identical_customers_and_empty_input(spark):
    identical_df = with_sql_columns(
        make_transactions_df(spark, [{"date_std": LAST_DAY, "total_value": 7}] * 3),
        customer_id="transaction_id",
    )
    assert values(segments.segment_customers(identical_df), "segment") == [1, 1, 1]
    assert segments.segment_customers(identical_df.filter("total_value < 0")).isEmpty()
