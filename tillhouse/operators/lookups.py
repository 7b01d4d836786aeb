"""Join large DataFrames to lookup tables, such as dimensions, that grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.grouping import get_salt_count, salt_sql
from tillhouse.session import fits_broadcast

_MAX_HOT_KEYS = 100
# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 15.
_FILTER_WORDS = 1_000_000


def join_lookups(
    df: DataFrame,
    *lookups: tuple[DataFrame, Sequence[str]],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to each (lookup table, join keys) pair in turn, handling key skew.

    Tables within the session's broadcast threshold are broadcast. For the others, one pass over ``df`` estimates
    its 100 most frequent keys, including null. Rows with these hot keys are salted with a hash of the ``spread_by``
    columns, using at least as many salts as shuffle partitions, and the matching lookup rows are replicated for
    each salt. All other keys are joined unsalted.
    """
    large_lookup_keys = {
        tuple(keys) for lookup, keys in lookups if not fits_broadcast(lookup)
    }
    hot_key_predicates = _build_hot_key_predicates(df, list(large_lookup_keys))
    num_salts = get_salt_count(df.sparkSession)
    joined = df
    for lookup, keys in lookups:
        if is_hot := hot_key_predicates.get(tuple(keys)):
            salted = with_sql_columns(
                joined, _salt=f"if({is_hot}, {salt_sql(spread_by, num_salts)}, 0)"
            )
            replicated = lookup.selectExpr(
                "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
            )
            joined = salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
        else:
            joined = joined.join(broadcast(lookup), list(keys), how)
    return joined


def split_by_keys(
    df: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``keys``, null-safe on ``column``.

    ``df`` is not shuffled, and rows with the same value end up in the same output. The keys are broadcast as a Bloom
    filter of bounded size, so more keys only add false positives to the first output, which needs an exact check anyway.
    """
    key_hash = f"xxhash64({column})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {_FILTER_WORDS}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = broadcast(
        keys.groupBy(*alias_expressions(_word=word_index)).agg(
            *alias_expressions(_bits=f"bit_or({bitmask})")
        )
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _build_hot_key_predicates(
    df: DataFrame, join_keys: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], str]:
    hashes = [f"xxhash64({', '.join(columns)})" for columns in join_keys]
    sketches = (
        df.selectExpr(
            *(f"approx_top_k({key_hash}, {_MAX_HOT_KEYS})" for key_hash in hashes)
        ).first()
        if join_keys
        else ()
    )
    return {
        columns: (
            f"{key_hash} IN ({', '.join(f'{key.item}L' for key in hot_keys)})"
            if hot_keys
            else "false"
        )
        for columns, key_hash, hot_keys in zip(join_keys, hashes, sketches)
    }
