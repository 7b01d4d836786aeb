"""Connected components of a graph given as an edge list.

The graph is contracted iteratively: each node merges into its neighbour with the lowest priority value, and edges within
merged groups are dropped (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Random
priorities shrink any graph by a constant factor, so even a long chain takes a logarithmic number of iterations. Every
other iteration orders by node id, which collapses a hub in one step. Each iteration is staged to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.lookups import join_lookups
from tillhouse.sources.scratch import scratch_space, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) rows, where each component is labelled with one of its nodes.

    ``edges`` has two non-null columns of the same type, ``a`` and ``b``. Nodes with only self-loops are omitted.
    """
    with scratch_space(edges.sparkSession) as scratch_dir:
        remaining_edges = stage(_normalize_edges(edges), scratch_dir)
        contractions: list[DataFrame] = []
        while not contractions or remaining_edges.count():
            leaders = stage(
                _choose_leaders(remaining_edges, len(contractions)), scratch_dir
            )
            contractions.append(leaders)
            remaining_edges = stage(
                _normalize_edges(_relabel_nodes(remaining_edges, leaders, "a", "b")),
                scratch_dir,
            )
        labels = contractions.pop()
        for iteration, leaders in enumerate(reversed(contractions)):
            labels = _relabel_nodes(
                leaders,
                stage(labels, scratch_dir) if iteration else labels,
                "component",
            )
        return stage(labels)


def with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return _relabel_nodes(with_sql_columns(df, component="node"), labels, "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(*alias_expressions(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose a leader for each node from among itself and its neighbours.

    Any neighbour is a valid leader, so no tie-breaker is needed and numeric nodes are aggregated without a sort.
    """
    priority = f"xxhash64({iteration}, candidate)" if iteration % 2 else "candidate"
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)"
    )
    return candidates.groupBy("node").agg(
        *alias_expressions(component=f"min_by(candidate, {priority})")
    )


def _relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    lookups = [
        (labels.selectExpr(f"node AS {name}", f"component AS _label_{name}"), [name])
        for name in columns
    ]
    joined = join_lookups(df, *lookups, spread_by=df.columns)
    return with_sql_columns(
        joined, **{name: f"coalesce(_label_{name}, {name})" for name in columns}
    ).select(*df.columns)
