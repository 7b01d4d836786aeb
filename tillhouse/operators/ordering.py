"""Globally ordered window calculations that avoid the single task of an unpartitioned window.

Rows are split into range partitions of roughly equal size. Windows run within each partition, and values carried
over from preceding partitions come from a summary with one row per partition. There are at most
``spark.sql.shuffle.partitions`` partitions, so the summary is safe to collect, sort in one task or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.grouping import last_non_null
from tillhouse.sources.scratch import stage

_PRECEDING_PARTITIONS_WINDOW = (
    "(ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
# monotonically_increasing_id() stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers as ``output_col``. Ties are broken arbitrarily, but consistently across reads.

    Rows are numbered within each partition as they are staged, which avoids the second shuffle a window would need.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(ordered.withColumn(output_col, monotonically_increasing_id()))
    partition_id = f"int(shiftright(`{output_col}`, {_ROW_OFFSET_BITS}))"
    row_offset = f"`{output_col}` % {1 << _ROW_OFFSET_BITS}L"
    sizes = dict(staged.groupBy(F.expr(partition_id)).count().collect())
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return with_sql_columns(
        staged,
        **{
            output_col: f"array({', '.join(f'{start}L' for start in starts)})[{partition_id}] + {row_offset}"
        },
    )


def _stage_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions once to keep them consistent across reads.
    return stage(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def with_running_sums(
    df: DataFrame, order_by: Sequence[str | Column], **exprs: str
) -> DataFrame:
    """Add a running sum, including the current row, for each ``name="SQL"`` expression. Values must be non-null.

    ``final_<name>`` holds the grand total. Summing the constant 1 gives row numbers. ``order_by`` must not have ties.
    """
    partitioned = _stage_range_partitions(df, order_by)
    offsets = {
        f"_{name}": f"sum(sum({expr})) OVER {_PRECEDING_PARTITIONS_WINDOW}"
        for name, expr in exprs.items()
    }
    totals = {
        f"final_{name}": f"sum(sum({expr})) OVER ()" for name, expr in exprs.items()
    }
    summary = partitioned.groupBy("_slice").agg(*alias_expressions(**offsets, **totals))
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(F.expr(expr)).over(window) + F.expr(f"coalesce(_{name}, 0)")
        for name, expr in exprs.items()
    }
    return with_sql_columns(
        partitioned.join(broadcast(summary), "_slice"), **sums
    ).drop("_slice", *offsets)


def with_preceding_value(
    df: DataFrame, order_by: Sequence[str], expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null value of ``expr`` in preceding rows. ``order_by`` must not have ties."""
    partitioned = with_sql_columns(_stage_range_partitions(df, order_by), _value=expr)
    summary = partitioned.groupBy("_slice").agg(
        *alias_expressions(
            _inherited=f"last({last_non_null('_value', order_by)}, true) OVER {_PRECEDING_PARTITIONS_WINDOW}"
        )
    )
    window = f"(PARTITION BY _slice ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    preceding = f"coalesce(last(_value, true) OVER {window}, _inherited)"
    return with_sql_columns(
        partitioned.join(broadcast(summary), "_slice"), **{output_col: preceding}
    ).drop("_value", *summary.columns)
