"""Test expanding a feed with synthetic records."""

from __future__ import annotations

import gzip
import json
import math
import re

import pytest

from tests.builders import make_feed_df, record, values
from tests.comparing import connect
from tillhouse.operators import expansion
from tillhouse.plans.expansion import ExpansionReport, expand_feed
from tillhouse.plans.intake import Delivery
from tillhouse.queries.expected import load_expected_sql
from tillhouse.sources.datasets import read_dataset


def assert_proportion_close(count, total, probability):
    assert abs(count - total * probability) <= 5 * math.sqrt(
        total * probability * (1 - probability)
    )


def test_same_seed_generates_same_records_regardless_of_partitioning(
    spark, awkward_dir
):
    feed_df, extra_products_df = (
        read_dataset(spark, awkward_dir, name)
        for name in ("sale_feed", "extra_products")
    )

    def generate_rows(sample_df, seed):
        return (
            expansion.generate_records(
                sample_df, extra_products_df, 50, expansion.Recipe(seed=seed)
            )
            .orderBy("transaction_id")
            .collect()
        )

    assert (
        generate_rows(feed_df.repartition(7), seed=3)
        == generate_rows(feed_df.coalesce(1), seed=3)
        != generate_rows(feed_df, seed=4)
    )


def test_feed_larger_than_target_is_not_truncated(spark, tmp_path):
    feed_df = make_feed_df(
        spark, [record(1, customer_id=None), record(2, quantity=-1, date="Z")]
    )
    assert expand_feed(feed_df, str(tmp_path), target=1) == ExpansionReport(
        2, 0, 2, 1, 1, 1
    )


@pytest.mark.parametrize(
    ("ids", "following"),
    [(["T999", "T1000"], "T1001"), (["x", None], "T001"), ([], "T001")],
)
def test_get_next_transaction_id(spark, ids, following):
    feed_df = make_feed_df(
        spark,
        (
            record(record_id, transaction_id=transaction_id)
            for record_id, transaction_id in enumerate(ids)
        ),
    )
    assert values(expansion.get_next_transaction_id(feed_df), "next_id") == [following]


def test_expanded_feed_is_loadable_gzipped_json_lines(spark, warehouse, tmp_path):
    output_dir = tmp_path / "grown"
    report = expand_feed(
        make_feed_df(spark, [record(1, customer_id=None)]), str(output_dir), target=5000
    )
    compressed_parts = [path.read_bytes() for path in output_dir.glob("part-*")]
    lines = [
        line
        for contents in compressed_parts
        for line in gzip.decompress(contents).splitlines()
    ]
    assert 5 * sum(map(len, compressed_parts)) < sum(map(len, lines))
    assert (
        sum(json.loads(line)["customer_id"] is None for line in lines)
        == report.missing_customers
    )
    assert (
        Delivery(str(output_dir), lines=True).ingest(warehouse).count()
        == len(lines)
        == 5000
    )
