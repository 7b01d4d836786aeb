"""Near-duplicate detection by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Documents are recursively bucketed by random trees. At each step the path hash selects a MinHash token, whose value
selects the child, so two documents collide with a probability equal to their Jaccard similarity. A node stops
splitting when it is small, or when its members are so similar that splitting would not prune enough candidate pairs.
Its members are then compared exactly, on their full shingle sets. Enough independent trees are built to reach the
target recall.

Identical sets are deduplicated first. Comparisons run in blocks of bounded size and return a spanning forest rather
than all matching pairs. A large leaf is first compared against a pivot member, which usually connects it in linear
time; only members that remain disconnected are compared with all the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.llm.arrays import TextBatch, to_list_array
from tillhouse.llm.shingles import ShingleSets, label_connected_components
from tillhouse.llm.tasks import map_texts, materialize_step
from tillhouse.operators.components import connected_components, with_component_labels
from tillhouse.operators.grouping import first_per_key, with_group_aggregates
from tillhouse.operators.lookups import join_lookups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import create_scratch_folder, scratch_space

_TOKENS, _SKETCH_BITS = 256, 96
# A split replicates each member along this many paths, so that a similar pair can still collide at any depth.
_NUM_PATHS = 3
# A node becomes a leaf after this many splits, or if another split would keep more than this fraction of its pairs.
_MAX_BRANCHINGS, _PAIRS_LEFT = 6, 0.75
# Fixed overhead added per text in a block, which also bounds the size of the block's similarity matrix.
_BYTES_PER_TEXT = 2048


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``%.

    ``recall`` is the probability of finding a match in the worst case: exactly at the threshold, and in nodes that
    split to the maximum depth. Nodes with at most ``leaf_size`` sets are not split. A task compares two blocks of
    about ``block_bytes`` of text at a time.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 32
    block_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            50 <= self.percent <= 100
            and 0 < self.recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "percent must be from 50 to 100, recall between 0 and 1, and shingle_words at least 1"
            )

    @property
    def path_length(self) -> int:
        """The most hash steps per level, up to 8, for which at least half the pairs at the threshold still collide."""
        return max(
            steps for steps in range(1, 9) if (self.percent / 100) ** steps >= 0.5
        )

    @property
    def trees(self) -> int:
        """The minimum number of trees for the target recall, allowing for sketches that underestimate similarity."""
        similarity = self.percent / 100
        match_counts = range(_TOKENS + 1)
        binomial_pmf = [
            math.comb(_TOKENS, k) * similarity**k * (1 - similarity) ** (_TOKENS - k)
            for k in match_counts
        ]
        collision_prob = survival_prob = (
            np.array(match_counts) / _TOKENS
        ) ** self.path_length
        for _ in range(_MAX_BRANCHINGS):
            survival_prob = collision_prob * (1 - (1 - survival_prob) ** _NUM_PATHS)
        return next(
            n
            for n in count(1)
            if np.dot(binomial_pmf, (1 - survival_prob) ** n) <= 1 - self.recall
        )


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Group near-duplicates, returning doc_id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum doc_id in the connected component, and that document is marked ``kept``. Words are
    split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words match nothing. Rows with the
    same id are treated as one document, which can match through any of their texts. Rows with a null id are excluded
    from matching and kept with a null component.
    """
    texts_df = docs_df.selectExpr("bigint(doc_id)", "text")
    results_dir = create_scratch_folder(docs_df.sparkSession)
    with scratch_space(docs_df.sparkSession) as scratch_dir:
        sketches_df = materialize_step(_compute_sketches(texts_df, config), scratch_dir)
        valid_df = sketches_df.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        deduped_df = materialize_step(
            first_per_key(valid_df, ["digest"], ["doc_id"]), scratch_dir
        )
        members_df = materialize_step(
            _build_tree_leaves(deduped_df, config, scratch_dir).join(
                texts_df, "doc_id"
            ),
            scratch_dir,
        )
        canonical_df = deduped_df.selectExpr("digest", "doc_id AS b")
        exact_matches_df = join_lookups(
            valid_df.selectExpr("digest", "doc_id AS a"),
            (canonical_df, ["digest"]),
            spread_by=["a"],
        )
        labels_df = _find_connected_components(
            members_df, exact_matches_df.select("a", "b"), config, scratch_dir
        )
        min_ids_df = with_group_aggregates(
            labels_df, ["component"], {"least": "min(node)"}, spread_by=["node"]
        )
        labelled_df = sketches_df.join(
            min_ids_df.selectExpr("node AS doc_id", "least"), "doc_id", "left"
        )
        groups_df = labelled_df.selectExpr(
            "doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id"
        )
        return with_sql_columns(
            materialize_step(groups_df, results_dir), kept="doc_id <=> component_id"
        )


def remove_near_duplicates(
    docs_df: DataFrame, config: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    duplicates_df = materialize_step(
        find_near_duplicate_groups(docs_df, config).filter("NOT kept").select("doc_id")
    )
    return docs_df.join(
        duplicates_df, docs_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _compute_sketches(texts_df: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    def sketch_batch(batch: TextBatch) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, config.shingle_words)
        signatures = to_list_array(
            shingle_sets.minwise(_TOKENS).ravel(), np.arange(len(batch) + 1) * _TOKENS
        )
        columns = [
            pa.array(shingle_sets.sizes),
            pa.array(shingle_sets.digests(), pa.binary()),
            signatures,
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "minwise"])

    sketch_col = map_texts(
        texts_df.sparkSession,
        sketch_batch,
        "n_shingles bigint, digest binary, minwise array<smallint>",
    )
    return texts_df.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _child_nodes_sql(
    node_expr: str, num_paths: int, config: SimilarityJoinConfig
) -> str:
    """Build SQL that hashes a row's ``minwise`` signature into one child node id per path."""
    return f"""transform(sequence(1, {num_paths}), path -> aggregate(
        sequence(1, {config.path_length}), xxhash64({node_expr}, path),
        (so_far, step) -> xxhash64(so_far, minwise[int(so_far & {_TOKENS - 1})])))"""


def _build_tree_leaves(
    sketches_df: DataFrame, config: SimilarityJoinConfig, scratch_dir: str
) -> DataFrame:
    """Build all trees level by level and return their leaves as (pivot, doc_id).

    The pivot is a leaf's minimum doc_id. Leaves with the same pivot are merged, so documents that collide in every
    tree are not compared once per tree.
    """
    # Two members agree on one bit of a MinHash token with probability (1 + similarity) / 2.
    squared_mean_exprs = (
        f"pow(avg(2 * (minwise[{i}] & 1) - 1), 2)" for i in range(_SKETCH_BITS)
    )
    mean_similarity_expr = f"aggregate(array({', '.join(squared_mean_exprs)}), 0D, (total, one) -> total + one) / {_SKETCH_BITS}"
    should_split_expr = f"{_NUM_PATHS} * pow({mean_similarity_expr}, {config.path_length}) <= {_PAIRS_LEFT}"

    leaf_dfs = []
    members_df = sketches_df.selectExpr(
        "doc_id",
        f"explode({_child_nodes_sql(f'{config.seed:d}', config.trees, config)}) AS node",
    )
    for depth in range(_MAX_BRANCHINGS + 1):
        aggregates = {"size": "count(*)", "pivot": "min(doc_id)"}
        nodes_df = with_group_aggregates(
            members_df, ["node"], aggregates, spread_by=["doc_id"], having="size > 1"
        )
        nodes_df = materialize_step(nodes_df.filter("size > 1"), scratch_dir)
        large_nodes_df = nodes_df.filter(f"size > {config.leaf_size:d}")
        if depth == _MAX_BRANCHINGS or not large_nodes_df.count():
            leaf_dfs.append(nodes_df)
            break
        node_sketches_df = large_nodes_df.join(
            sketches_df.select("doc_id", "minwise"), "doc_id"
        )
        splits_df = with_group_aggregates(
            node_sketches_df,
            ["node"],
            {"branches": should_split_expr},
            spread_by=["doc_id"],
        )
        children_expr = f"if(branches, {_child_nodes_sql('node', _NUM_PATHS, config)}, NULL) AS children"
        splits_df = materialize_step(
            splits_df.selectExpr("pivot", "doc_id", children_expr), scratch_dir
        )
        leaf_dfs += [
            nodes_df.filter(f"size <= {config.leaf_size:d}"),
            splits_df.filter("children IS NULL"),
        ]
        members_df = splits_df.selectExpr("doc_id", "explode(children) AS node")
    return reduce(
        DataFrame.union, (leaf_df.select("pivot", "doc_id") for leaf_df in leaf_dfs)
    ).distinct()


def _find_connected_components(
    members_df: DataFrame,
    exact_matches_df: DataFrame,
    config: SimilarityJoinConfig,
    scratch_dir: str,
) -> DataFrame:
    """Label components using the matches within the leaves (pivot, doc_id, text) and those in ``exact_matches_df``."""
    weighted_df = with_sql_columns(
        members_df,
        weight=f"(coalesce(octet_length(text), 0) + {_BYTES_PER_TEXT}) / {config.block_bytes:d}",
    )
    sized_df = with_group_aggregates(
        weighted_df,
        ["pivot"],
        {"blocks": "ceil(sum(least(weight, 1)))"},
        spread_by=["doc_id"],
    )
    sized_df = materialize_step(
        sized_df.withColumnRenamed("doc_id", "node"), scratch_dir
    )
    block_ids_expr = "if(node = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    tiles_df = sized_df.selectExpr(
        "pivot", "node", "text", f"explode({block_ids_expr}) AS tile"
    )
    labels_df = connected_components(
        _compare_tiles(tiles_df, config).union(exact_matches_df)
    )

    multi_block_df = sized_df.filter("blocks > 1")
    if not multi_block_df.count():
        return labels_df
    new_edges_df = materialize_step(
        _compare_tiles(
            _build_candidate_tiles(multi_block_df, labels_df, scratch_dir), config
        ),
        scratch_dir,
    )
    return (
        connected_components(new_edges_df.union(labels_df.select("node", "component")))
        if new_edges_df.count()
        else labels_df
    )


def _build_candidate_tiles(
    multi_block_df: DataFrame, labels_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Build block pairs that compare each member outside its leaf's largest component with every other member."""
    members_df = materialize_step(
        with_component_labels(
            multi_block_df.select("pivot", "node", "text", "weight"), labels_df
        ),
        scratch_dir,
    )
    components_df = members_df.groupBy("pivot", "component").agg(
        *alias_expressions(weight="sum(least(weight, 1))")
    )
    leaf_stats_df = components_df.groupBy("pivot").agg(
        *alias_expressions(
            parts="count(*)",
            greatest="max_by(component, weight)",
            inner_blocks="ceil(max(weight))",
            outer_blocks="greatest(ceil(sum(weight) - max(weight)), 1)",
        )
    )
    leaf_stats_df = materialize_step(leaf_stats_df.filter("parts > 1"), scratch_dir)
    blocked_df = with_sql_columns(
        join_lookups(
            members_df, (leaf_stats_df, ["pivot"]), spread_by=["node"], how="inner"
        ),
        block="""if(component = greatest, outer_blocks + pmod(xxhash64(node), inner_blocks),
                    pmod(xxhash64(node), outer_blocks))""",
        partners="sequence(0L, outer_blocks + if(component = greatest, 0, inner_blocks) - 1)",
    )
    tile_expr = "explode(transform(partners, other -> shiftleft(least(block, other), 32) + greatest(block, other))) AS tile"
    return blocked_df.selectExpr("pivot", "component AS node", "text", tile_expr)


def _compare_tiles(tiles_df: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Compare all texts in each tile exactly and return spanning forest edges (a, b) that connect matching nodes."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        shingle_sets = ShingleSets.of(TextBatch.of(tile["text"]), config.shingle_words)
        roots = nodes[label_connected_components(shingle_sets.similar(config.percent))]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    repartitioned_df = tiles_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), "pivot", "tile"
    )
    return repartitioned_df.groupBy("pivot", "tile").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )
