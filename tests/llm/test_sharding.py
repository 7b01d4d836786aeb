from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_extra_columns,
)
from tillhouse.llm.sharding import HashRing, assign_shards, write_shards


def make_doc_ids_df(spark, count: int):
    return spark.range(count).toDF("doc_id")


@pytest.mark.parametrize(
    ("rows", "ring"),
    [
        (2000, HashRing(24)),
        (500, HashRing(7, 2)),
        (500, HashRing(7, 2, 0.25)),
        (3, HashRing(5, 4)),
    ],
)
def test_shard_assignment_matches_sequential_consistent_hashing(spark, rows, ring):
    virtual_nodes_df = spark.range(ring.points).selectExpr(
        f"id div {ring.virtual_nodes} AS a", f"id % {ring.virtual_nodes} AS b"
    )
    ring_points = sorted(virtual_nodes_df.selectExpr("xxhash64(a, b)", "a").collect())
    capacity = [
        int(len(range(shard, rows, ring.shards)) * (1 + ring.slack))
        for shard in range(ring.shards)
    ]
    shard_loads, expected = Counter(), {}
    for key_hash, doc_id in sorted(
        spark.range(rows).selectExpr("xxhash64(id)", "id").collect()
    ):
        start_index = bisect_right(ring_points, key_hash, key=lambda point: point[0])
        shard = next(
            shard
            for _, shard in ring_points[start_index:] + ring_points
            if shard_loads[shard] < capacity[shard]
        )
        expected[doc_id] = {
            "doc_id": doc_id,
            "shard": shard,
            "slot": shard_loads[shard],
        }
        shard_loads[shard] += 1
    assert (
        collect_by_doc_id(
            assign_shards(make_doc_ids_df(spark, rows).repartition(5), ring)
        )
        == expected
    )


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.16), (0.25, 0.06)])
def test_adding_shard_reassigns_few_documents(spark, slack, most_moved):
    before, after = (
        collect_by_doc_id(
            assign_shards(
                make_doc_ids_df(spark, 20_000), HashRing(num_shards, slack=slack)
            )
        )
        for num_shards in (24, 25)
    )
    assert sum(
        before[doc_id]["shard"] != after[doc_id]["shard"] for doc_id in before
    ) <= most_moved * len(before)


def test_skewed_or_null_ids_do_not_unbalance_shards(spark, tmp_path):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 10, [7] * 50 + [None] * 30 + list(range(20))
    )
    write_shards(
        with_extra_columns(docs, "shard", "place", "document", "arrived"),
        HashRing(6),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (i % 6, i // 6) for i in range(100)
    )
    assert {(row.place, row.document, row.arrived) for row in rows} == {("extra",) * 3}


def test_shard_assignment_is_independent_of_row_order_within_partitions(spark):
    docs = spark.range(200, numPartitions=2).selectExpr(
        "id % 5 AS doc_id", "string(id) AS text", "map(1, id) AS tags"
    )
    reordered_dfs = (
        docs.sortWithinPartitions("text", ascending=ascending).checkpoint()
        for ascending in (True, False)
    )
    ascending_rows, descending_rows = (
        assign_shards(df, HashRing(4)).select("text", "shard", "slot").collect()
        for df in reordered_dfs
    )
    assert len(ascending_rows) == 200 and sorted(ascending_rows) == sorted(
        descending_rows
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), HashRing(3)).count() == 0
    with pytest.raises(ValueError):
        HashRing(0)
