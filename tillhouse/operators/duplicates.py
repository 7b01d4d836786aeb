"""Detect duplicate sales and products across records and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions, struct_of
from tillhouse.operators.cleaning import flatten_product
from tillhouse.operators.components import connected_components, with_component_labels
from tillhouse.operators.grouping import with_group_aggregates
from tillhouse.schemas import FEED_ORDER, RECORD_FIELDS

# Two records are the same sale, regardless of their ids, if all of these columns are populated and equal.
SALE_NATURAL_KEY = ("customer_id", "product_id", "quantity", "date", "region")

_ARRIVAL_ORDER = struct_of(FEED_ORDER)


def find_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Return one row per duplicate transaction id. ``versions`` is 1 if its records are exact duplicates.

    The ids are counted first, so only records with duplicate ids are compared in full.
    """
    with_counts = with_group_aggregates(
        flatten_product(feed),
        ["transaction_id"],
        {"copies": "count(*)"},
        spread_by=["record_id"],
        having="copies > 1",
    )
    return (
        with_counts.filter("copies > 1")
        .groupBy("transaction_id", "copies")
        .agg(
            *alias_expressions(
                versions=f"count(DISTINCT {struct_of(RECORD_FIELDS)})",
                batches="count(DISTINCT batch_id)",
                first_record_id=f"min({_ARRIVAL_ORDER}).record_id",
                last_record_id=f"max({_ARRIVAL_ORDER}).record_id",
            )
        )
    )


def cluster_duplicate_sales(feed: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by a shared transaction id or natural key.

    The cluster id is the minimum record id, and the latest record to arrive is the survivor. Records with the same
    transaction id start as one node, and records with the same natural key connect to a node for that key instead of
    to each other. The graph therefore contains only duplicate natural keys and has no more edges than records.
    """
    records = with_sql_columns(
        flatten_product(feed),
        node="if(transaction_id != '', 'id:' || transaction_id, 'record:' || record_id)",
    )
    complete_records = records.filter(
        " AND ".join(f"cast({name} AS string) != ''" for name in SALE_NATURAL_KEY)
    )
    with_counts = with_group_aggregates(
        complete_records,
        SALE_NATURAL_KEY,
        {"copies": "count(*)", "first_copy": "min(record_id)"},
        spread_by=["record_id"],
        having="copies > 1",
    )
    labels = connected_components(
        with_counts.filter("copies > 1").select(
            *alias_expressions(a="'content:' || first_copy", b="node")
        )
    )
    clustered = with_group_aggregates(
        with_component_labels(records.select("node", *FEED_ORDER), labels),
        ["component"],
        {
            "cluster_id": "min(record_id)",
            "cluster_size": "count(*)",
            "survivor": f"max({_ARRIVAL_ORDER}).record_id",
        },
        spread_by=["record_id"],
        having="cluster_size > 1",
    )
    return clustered.selectExpr(
        "record_id",
        "coalesce(cluster_id, record_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "coalesce(survivor = record_id, true) AS is_survivor",
    )


def group_products_by_name(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Group product ids that have ever shared a name, directly or transitively.

    Names are trimmed and compared case-insensitively. Each group is identified by its minimum product id and has
    counts of its ids and their feed records. Ids connect to a node for the name, which avoids pairwise edges.
    """
    feed_products = flatten_product(feed).selectExpr(
        "product_id", "product_name", "1 AS records"
    )
    catalogue_products = products.selectExpr(
        "product_id", "product_name", "0 AS records"
    )
    all_products = feed_products.union(catalogue_products).filter(
        "product_id IS NOT NULL"
    )
    names = with_sql_columns(
        all_products.select("product_id", "product_name").distinct(),
        name="lower(trim(product_name))",
    )
    flagged_names = with_group_aggregates(
        names.filter("name != ''"),
        ["name"],
        {"is_shared": "min(product_id) != max(product_id)"},
        spread_by=["product_id"],
        having="is_shared",
    )
    edges = flagged_names.filter("is_shared").select(
        *alias_expressions(a="'alias:' || name", b="'id:' || product_id")
    )
    nodes = all_products.groupBy("product_id").agg(
        *alias_expressions(node="'id:' || product_id", records="sum(records)")
    )
    labelled = with_component_labels(nodes, connected_components(edges))
    aggregates = {
        "group_id": "min(product_id)",
        "group_size": "count(*)",
        "group_records": "sum(records)",
    }
    return with_group_aggregates(
        labelled, ["component"], aggregates, spread_by=["product_id"]
    ).select("product_id", *aggregates)
