"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a hash ring. A document is assigned to the first node clockwise from its hash
whose shard has spare capacity. Documents are assigned in ring order, so each node gets a contiguous range of ranks,
derived from the number of documents before each node. One distributed sort produces those counts; the ring traversal
then needs only the nodes, and each document is joined to its range. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.ordering import with_running_sums

# The ring traversal collects all virtual nodes into one row, and at most three rank ranges per node are broadcast.
MAX_RING_POINTS = 1 << 18
# Breaks ties between rows with the same id. A retried task may read its rows in a different order, so this must not
# depend on row position. It does include the partition id, which reduces skew when many rows are identical.
_TIEBREAKER = "shiftrightunsigned(xxhash64(spark_partition_id(), string(document)), 1)"


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards with ``virtual_nodes`` nodes each.

    A shard may exceed its even share of rows by at most the fraction ``slack``, so with no slack the row counts differ
    by at most one. With more slack, fewer documents overflow, and fewer are reassigned when a shard is added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.slack < 0 or not 1 <= self.points <= MAX_RING_POINTS:
            raise ValueError(
                f"a ring needs from 1 to {MAX_RING_POINTS} points, and a slack of at least 0"
            )

    @property
    def points(self) -> int:
        return self.shards * self.virtual_nodes


def assign_shards(docs: DataFrame, ring: HashRing) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    If ids are distinct, assignment depends only on the ids, not on text or partitioning. Rows with duplicate or null
    ids share a ring position but are counted individually and overflow as usual, so they cannot skew the shards.
    """
    hashed = docs.drop("shard", "slot").select(
        *alias_expressions(place="xxhash64(bigint(doc_id))", document="struct(*)")
    )
    keyed_docs = with_sql_columns(hashed, tie=_TIEBREAKER)
    nodes = docs.sparkSession.range(ring.points).select(
        *alias_expressions(
            place=f"xxhash64(id div {ring.virtual_nodes}, id % {ring.virtual_nodes})",
            tie="-1 - id",
            shard=f"int(id div {ring.virtual_nodes})",
        )
    )
    ranked = with_running_sums(
        keyed_docs.unionByName(nodes, allowMissingColumns=True),
        ["place", "tie"],
        arrived="int(shard IS NULL)",
        step="int(shard IS NOT NULL)",
    )
    # Bin the ranks, with about one bin per virtual node, to turn the range join into an equi-join.
    bin_sql = f"div (final_arrived div {ring.points} + 1)"
    rank_ranges = _allocate_rank_ranges(
        ranked.filter("shard IS NOT NULL"), ring
    ).selectExpr(
        "shard",
        "before",
        "placed",
        "first_slot",
        f"explode(sequence((before + 1) {bin_sql}, placed {bin_sql})) AS cell",
    )
    return (
        ranked.filter("shard IS NULL")
        .selectExpr("document", "arrived", f"arrived {bin_sql} AS cell")
        .join(broadcast(rank_ranges), "cell")
        .filter("arrived > before AND arrived <= placed")
        .selectExpr("document.*", "shard", "first_slot + arrived - before - 1 AS slot")
    )


def _allocate_rank_ranges(nodes: DataFrame, ring: HashRing) -> DataFrame:
    """Return the shard and rank range (``before``, ``placed``] for each node visit that is assigned documents."""
    # A second pass adds no new documents and assigns the overflow that wraps around the end of the ring.
    both_passes = f"array(struct(step, shard, arrived), struct(step + {ring.points} AS step, shard, final_arrived AS arrived))"
    traversal = nodes.groupBy("final_arrived").agg(
        *alias_expressions(visits=f"sort_array(flatten(collect_list({both_passes})))")
    )
    base_capacity = (
        f"(final_arrived div {ring.shards} + int(id < final_arrived % {ring.shards}))"
    )
    num_assigned = "least(visit.arrived - walk.placed, walk.shards[visit.shard].room)"
    shard_states = with_sql_columns(
        traversal,
        shards=f"""aggregate(
            visits,
            struct(0L AS placed, transform(sequence(0, {ring.shards - 1}), id -> struct(
                {base_capacity} + floor({base_capacity} * {ring.slack!r}D) AS room, 0L AS last_step, 0L AS placed)) AS shards),
            (walk, visit) -> if({num_assigned} = 0, walk, struct(
                walk.placed + {num_assigned} AS placed,
                transform(walk.shards, (own, id) -> if(id != visit.shard, own, struct(
                    own.room - {num_assigned} AS room, visit.step AS last_step, walk.placed + {num_assigned} AS placed))) AS shards)),
            walk -> walk.shards)""",
    )
    # Before the last visit that assigns it documents, a shard has capacity for all pending documents.
    visits = shard_states.selectExpr(
        "final_arrived",
        """inline(transform(visits, visit -> struct(visit.step AS step, visit.shard AS shard, CASE
            WHEN visit.step < shards[visit.shard].last_step THEN visit.arrived
            ELSE shards[visit.shard].placed END AS placed)))""",
    )
    preceding_frame = "ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    rank_ranges = with_sql_columns(
        visits,
        before=f"coalesce(max(placed) OVER (PARTITION BY final_arrived {preceding_frame}), 0)",
    )
    first_slot = f"coalesce(sum(placed - before) OVER (PARTITION BY final_arrived, shard {preceding_frame}), 0)"
    return with_sql_columns(
        rank_ranges.filter("placed > before"), first_slot=first_slot
    )


def write_shards(docs: DataFrame, ring: HashRing, folder: str) -> None:
    """Write the documents to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = (
        assign_shards(docs, ring)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(folder)
