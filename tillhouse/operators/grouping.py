"""Skew-resistant ranking, deduplication and aggregation by key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.sql import with_sql_columns, alias_expressions, struct_of
from tillhouse.session import get_shuffle_partitions

_MASK_BITS = 64
# Capped because each group's bitmasks are shuffled with it. Beyond 1024 salts, adaptive query execution splits the join.
_MAX_MASKS = 16


def get_salt_count(spark: SparkSession) -> int:
    """Return a salt count large enough to spread one key over as many tasks as there are shuffle partitions."""
    return max(_MASK_BITS, get_shuffle_partitions(spark))


def salt_sql(columns: Sequence[str], num_salts: int) -> str:
    """Return SQL for a row's salt. It uses a hash instead of a random number so task retries are deterministic."""
    return f"int(pmod(xxhash64({', '.join(columns)}), {num_salts}))"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``limit`` rows from each task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_sql_columns(df, **{rank_col: rank_expr}).filter(
        f"`{rank_col}` <= {limit:d}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return first_per_key(df, keys, [f"{name} DESC" for name in order_by])


def last_non_null(column: str, order_by: Sequence[str]) -> str:
    """Return a SQL aggregate for the last non-null value of ``column``, ordered by ``order_by``."""
    return (
        f"max_by({column}, {struct_of(order_by)}) FILTER (WHERE {column} IS NOT NULL)"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    *,
    spread_by: Sequence[str],
    where: str = "true",
    having: str = "true",
    others: DataFrame | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, like a window but without moving a whole group to one task.

    Null keys form their own group. Rows that fail ``where`` belong to no group and get nulls, as do the rows of
    groups that fail ``having``. Rows in ``others`` contribute to the aggregates but are not returned.

    The aggregates are joined back on the key and a salt hashed from the ``spread_by`` columns. The salt count
    scales with the shuffle partitions. Each group tracks its salts in bitmasks and is replicated only for those,
    so the replicas never outnumber the input rows.
    """
    num_masks = min(math.ceil(get_salt_count(df.sparkSession) / _MASK_BITS), _MAX_MASKS)
    salt = salt_sql(spread_by, num_masks * _MASK_BITS)
    salt_bit = f"shiftleft(1L, _salt % {_MASK_BITS})"
    masks = ", ".join(
        f"bit_or(if(_salt div {_MASK_BITS} = {index}, {salt_bit}, 0L))"
        for index in range(num_masks)
    )
    salts_in_mask = f"""filter(sequence(_index * {_MASK_BITS}, (_index + 1) * {_MASK_BITS} - 1),
                               salt -> getbit(_mask, salt % {_MASK_BITS}) = 1)"""
    group_keys = {f"_key{index}": key for index, key in enumerate(keys)}
    agg_input = with_sql_columns(df.filter(where), _salt=salt)
    if others is not None:
        agg_input = agg_input.unionByName(others, allowMissingColumns=True)
    aggregated = (
        agg_input.groupBy(*alias_expressions(**group_keys))
        .agg(*alias_expressions(**aggregates, _masks=f"array({masks})"))
        .filter(having)
        .selectExpr("*", "posexplode(_masks) AS (_index, _mask)")
        .filter("_mask != 0")
        .select(
            *group_keys,
            *aggregates,
            *alias_expressions(_salt=f"explode({salts_in_mask})"),
        )
    )
    keys_match = " AND ".join(f"{key} <=> {alias}" for alias, key in group_keys.items())
    joined = df.join(
        aggregated, expr(f"{keys_match} AND {salt} = _salt AND ({where})"), "left"
    )
    return joined.drop(*group_keys, "_salt")
