"""Stateful streaming operators. Each micro-batch accesses state only for the keys it contains."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillhouse.functions.sql import alias_expressions, struct_of


def deduplicate_arrow_batches(
    stream_df: DataFrame, key_col: str, greatest: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, after sorting descending by the ``greatest`` columns, if any.

    Stateful operators have no map-side partial aggregation, so without this step every row of a hot key would be
    shuffled to a single task. This step is stateless and requires no shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(column, "descending") for column in greatest])
                if greatest
                else batch
            )
            encoded_keys = (
                sorted_batch[key_col]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield sorted_batch.take(np.unique(encoded_keys, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def first_copies(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row per key, dropping duplicates no matter how late they arrive."""
    return deduplicate_arrow_batches(stream_df, key_col).dropDuplicates([key_col])


def emit_changelog(
    stream_df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Emit ``value_cols`` for each key's new latest version with ``sign`` 1, and retract the previous version with -1.

    ``key_col`` must be a string column, and ``order_cols`` are integer columns that define the version order. Keys
    that differ only in their last two characters share a state entry, so sequential IDs need only one state function
    call per 100 keys.
    """

    def update_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_versions = json.loads(state.get[0]) if state.exists else {}
        latest_versions = dict(previous_versions)
        for batch in batches:
            for key, *version in zip(
                *(batch[column].tolist() for column in (key_col, *order_cols, "value"))
            ):
                latest_versions[key] = max(version, latest_versions.get(key, version))
        changed_keys = [
            key
            for key, version in latest_versions.items()
            if version != previous_versions.get(key)
        ]
        if changed_keys:
            state.update((json.dumps(latest_versions),))
            retractions = [
                (previous_versions[key][-1], -1)
                for key in changed_keys
                if key in previous_versions
            ]
            yield pd.DataFrame(
                [(latest_versions[key][-1], 1) for key in changed_keys] + retractions,
                columns=["value", "sign"],
            )

    versions_df = deduplicate_arrow_batches(
        stream_df.select(
            key_col,
            *order_cols,
            *alias_expressions(value=f"to_json({struct_of(value_cols)})"),
        ),
        key_col,
        order_cols,
    )
    grouped_by_prefix = versions_df.withColumn(
        "block", expr(f"left({key_col}, length({key_col}) - 2)")
    ).groupBy("block")
    changelog_df = grouped_by_prefix.applyInPandasWithState(
        update_state,
        "value string, sign bigint",
        "versions string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changelog_df.select(
        from_json("value", stream_df.select(*value_cols).schema).alias("v"), "sign"
    ).select("v.*", "sign")
