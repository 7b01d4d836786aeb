"""Tests that force the code paths for large or skewed data on small inputs and check the query plans."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.builders import (
    configured,
    make_feed_df,
    make_df,
    record,
    make_transactions_df,
    values,
)
from tests.comparing import assert_tables_equal, connect
from tillhouse.operators import admission
from tillhouse.operators.cleaning import prepare
from tillhouse.operators.components import connected_components
from tillhouse.operators.conflicts import find_conflicting_pairs
from tillhouse.operators.grouping import with_group_aggregates
from tillhouse.operators.lookups import join_lookups
from tillhouse.operators.ordering import (
    with_preceding_value,
    with_row_numbers,
    with_running_sums,
)
from tillhouse.operators.outliers import compute_anomaly_scores
from tillhouse.queries.catalogue import discover_queries
from tillhouse.queries.expected import load_expected_sql
from tillhouse.streaming.state import deduplicate_arrow_batches

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_group_aggregates_distribute_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 2 = 1 THEN id DIV 4 END AS key"
    )
    counts_df = with_group_aggregates(
        df, ["key"], {"size": "count(*)"}, spread_by=["id"]
    )
    actual = values(
        counts_df.select(spark_partition_id().alias("task"), "size")
        .groupBy("task", "size")
        .count()
    )
    hot_key_counts = [row_count for _, size, row_count in actual if size == 15_000]
    assert {size for _, size, _ in actual} == {2, 15_000}
    assert sum(hot_key_counts) == 15_000
    assert max(hot_key_counts) < 15_000 / 3


def test_hot_key_parallelism_scales_with_shuffle_partitions(spark, as_if_large, plan):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "id", "CASE WHEN id % 2 = 1 THEN id DIV 4 END AS key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "201"}):
        counts_df = with_group_aggregates(
            df, ["key"], {"size": "count(*)"}, spread_by=["id"]
        )
        actual = values(
            counts_df.select(spark_partition_id().alias("task"), "key", "size")
        )
    assert len(actual) == 30_000 and all(
        size == (15_000 if key is None else 2) for _, key, size in actual
    )
    assert len({partition_id for partition_id, key, _ in actual if key is None}) > 120
    assert not re.search("SortAggregate|ObjectHashAggregate", plan(counts_df))


@pytest.mark.parametrize(
    ("how", "rows"), [("left", 30_000), ("inner", 15_000), ("left_anti", 15_000)]
)
def test_join_lookups_distributes_hot_and_null_keys_without_broadcast(
    spark, as_if_large, plan, how, rows
):
    sales_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = join_lookups(
        sales_df,
        (spark.range(15_000).selectExpr("id AS key"), ["key"]),
        spread_by=["id"],
        how=how,
    )
    partition_sizes = values(
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert "Broadcast" not in plan(joined_df)
    assert sum(partition_sizes) == rows
    assert max(partition_sizes) < rows / 4


def test_running_sums_and_preceding_values_span_partitions(spark, as_if_large):
    df = (
        spark.range(400)
        .selectExpr("id", "CASE WHEN id IN (7, 8, 390) THEN id END AS rare")
        .repartition(3)
    )
    sums_df = with_running_sums(df, [desc("id")], total="id").orderBy(desc("id"))
    assert values(sums_df, "total", "final_total") == [
        (total, 79_800) for total in accumulate(range(399, -1, -1))
    ]
    preceding_df = with_preceding_value(df, ["id"], "rare", "seen").orderBy("id")
    assert values(preceding_df, "seen") == [None] * 8 + [7] + [8] * 382 + [390] * 9


def test_row_numbers_span_partitions_without_extra_shuffle(spark, as_if_large, plan):
    df = (
        spark.range(400)
        .selectExpr("CASE WHEN id >= 100 THEN id DIV 2 END AS tied")
        .repartition(3)
    )
    numbered_df = with_row_numbers(df, [desc("tied")], "position")
    expected = [*(id_ // 2 for id_ in range(399, 99, -1)), *[None] * 100]
    assert values(numbered_df.orderBy("position"), "position", "tied") == list(
        enumerate(expected, 1)
    )
    assert len(numbered_df.inputFiles()) > 1 and "Exchange" not in plan(numbered_df)
    assert with_row_numbers(df.filter("false"), ["tied"], "position").isEmpty()


def test_connected_components_finds_chains_stars_and_cycles(spark, as_if_large):
    node_ids = [f"n{number}" for number in random.Random(2).sample(range(1000), 300)]
    chain = node_ids[:120]
    star = node_ids[120:280]
    cycle = node_ids[280:298]
    pair = node_ids[298:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        pair,
        pair,
    ]
    edges_df = make_df(
        spark, {"a": "string", "b": "string"}, ({"a": a, "b": b} for a, b in edges)
    )
    members = defaultdict(list)
    for node, component in values(connected_components(edges_df), "node", "component"):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, (chain, star, cycle, pair))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_conflict_detection_avoids_pairwise_comparison_of_duplicates(
    spark, as_if_large
):
    records_df = spark.range(200_000).selectExpr(
        "'T1' AS transaction_id",
        "id AS record_id",
        "id AS arrival",
        "id = 5 AS version",
    )
    assert (
        find_conflicting_pairs(
            records_df, records_df.limit(0), timedelta(days=1)
        ).count()
        == 199_999
    )


def test_conflict_detection_salts_hot_transaction_id(spark, as_if_large, plan):
    df = spark.range(600).selectExpr(
        "'T1' AS transaction_id", "id AS record_id", "id AS arrival", "id AS version"
    )
    pairs_df = find_conflicting_pairs(df, df.limit(0), timedelta(days=1))
    partition_sizes = values(
        pairs_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 600 * 599 / 2 > 4 * max(partition_sizes)
    assert re.search(
        r"hashpartitioning\(transaction_id\S+ second_period\S+ salt", plan(pairs_df)
    )


def test_hot_key_is_deduplicated_within_partitions_without_shuffle(spark, plan):
    latest_df = deduplicate_arrow_batches(
        spark.range(0, 4000, numPartitions=2).selectExpr("'T1' AS key", "id"),
        "key",
        greatest=["id"],
    )
    assert values(latest_df, "id") == [1999, 3999]
    assert "Exchange" not in plan(latest_df)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_sale_clusters",
        "fill_missing_prices",
        "foreign_key_orphans",
        "load_reconciliation",
        "product_sales_concentration",
        "sales_by_region",
        "star_append_load",
        "transaction_id_gaps",
    ],
)
def test_results_match_expected_without_broadcast_or_partition_coalescing(
    spark, as_if_large, awkward_dir, name
):
    with connect(awkward_dir) as connection:
        expected = connection.sql(load_expected_sql(name)).to_arrow_table()
    assert_tables_equal(
        discover_queries()[name](spark, awkward_dir).toArrow(), expected
    )


@pytest.mark.parametrize(
    "name", ["basic_transform", "advanced_transform", "suspicious_sales"]
)
def test_cleaning_runs_in_single_codegen_stage(spark, small_dir, plan, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned_df = discover_queries()[name](spark, small_dir)
        assert not re.search("Exchange|Join|Python", plan(cleaned_df))
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", plan(cleaned_df, "codegen")),
                )
            )
            < 8000
        )


def test_anomaly_scoring_uses_two_joins_and_handles_null_region(
    spark, as_if_large, plan
):
    bulk = {"customer_id": "C9", "quantity": 500}
    sales = [
        *map(record, range(40)),
        *(record(40 + i, **bulk) for i in range(5)),
        record(45, **bulk, region=None),
    ]
    scores_df = compute_anomaly_scores(
        prepare(make_feed_df(spark, sales)), make_transactions_df(spark, [])
    )
    assert plan(scores_df, "simple").count("Join ") == 2
    assert values(
        scores_df.filter("record_id = 45"), "quantity_score", "region_score"
    ) == [(0, 0)]


@pytest.fixture
def largest_shuffle(plan):
    def get_max_shuffle_rows(df):
        df.collect()
        return max(
            map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan(df)))
        )

    return get_max_shuffle_rows


def test_only_records_with_duplicate_ids_are_shuffled(
    spark, as_if_large, largest_shuffle
):
    feed_df = make_feed_df(
        spark, [*map(record, range(500)), record(500, transaction_id="T001")]
    )
    assert largest_shuffle(admission.with_rejection_reason(prepare(feed_df))) < 10


@pytest.mark.parametrize("words", [1, 1000])
def test_rejection_reasons_are_independent_of_filter_saturation(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr("tillhouse.operators.lookups._FILTER_WORDS", words)
    ids = [*(f"S{number % 150}" for number in range(200)), None, None]
    feed_df = make_feed_df(
        spark,
        (record(number, transaction_id=value) for number, value in enumerate(ids)),
    )
    validated_df = admission.with_rejection_reason(
        prepare(feed_df), stored=make_transactions_df(spark, [{}] * 70)
    )
    assert Counter(values(validated_df, "reason", "duplicate_transactions")) == {
        ("already_stored", True): 50,
        ("already_stored", False): 20,
        ("duplicate_id", True): 50,
        ("missing_id", True): 2,
        (None, False): 80,
    }


def test_small_batch_does_not_shuffle_large_fact_table_ids(
    spark, as_if_large, monkeypatch, largest_shuffle
):
    monkeypatch.setattr(admission, "stage", lambda df, scratch: df)
    stored_df = spark.range(100, 50_000).selectExpr("'T' || id AS transaction_id")
    validated_df = admission.with_rejection_reason(
        prepare(make_feed_df(spark, [record(99), record(100)])), stored=stored_df
    )
    assert largest_shuffle(validated_df) < 10
    assert dict(values(validated_df, "record_id", "reason")) == {
        99: None,
        100: "already_stored",
    }
