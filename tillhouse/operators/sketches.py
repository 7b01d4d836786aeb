"""Single-pass approximate profiling. Only fixed-size sketches are shuffled, never the raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_label
from tillhouse.functions.identifiers import IS_KNOWN_CUSTOMER
from tillhouse.functions.sql import alias_expressions
from tillhouse.operators.reports import positive_sales
from tillhouse.operators.star import with_products

# 2^14 HyperLogLog registers give a standard error of 0.8%, and near-exact results at low cardinality.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each column to string and return its null, empty and approximate distinct counts and maximum length."""
    strings_df = df.selectExpr(
        *(f"cast({name} AS string) AS {name}" for name in columns)
    )
    # The sketch ignores empty strings, so add one to its estimate if there are any.
    profiles_sql = ", ".join(f"""struct('{name}' AS field,
                   count_if({name} IS NULL) AS nulls,
                   count_if({name} = '') AS empties,
                   max(length({name})) AS max_length,
                   hll_sketch_estimate(hll_sketch_agg({name}, {_REGISTER_BITS})) + least(count_if({name} = ''), 1)
                       AS distinct_values)""" for name in columns)
    return strings_df.agg(
        *alias_expressions(profiles=f"array({profiles_sql})")
    ).selectExpr("inline(profiles)")


def estimate_distinct_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct known customers by region and month, by region, by month and overall.

    Sketches are built once per region and month, then merged for the coarser grouping levels.
    """
    sketches = (
        transactions.filter(f"{IS_KNOWN_CUSTOMER} AND date_std IS NOT NULL")
        .groupBy("region", *alias_expressions(first_day="trunc(date_std, 'month')"))
        .agg(
            *alias_expressions(
                sales="count(*)",
                buyers=f"hll_sketch_agg(customer_id, {_REGISTER_BITS})",
            )
        )
    )
    cube_df = sketches.cube("region", "first_day").agg(
        *alias_expressions(
            level="element_at(array('region_month', 'region', 'month', 'all'), int(grouping_id()) + 1)",
            transactions="sum(sales)",
            customers="hll_sketch_estimate(hll_union_agg(buyers))",
        )
    )
    return cube_df.select(
        "level",
        "region",
        month_label("first_day").alias("month"),
        "transactions",
        "customers",
    )


def estimate_sale_quantiles(
    transactions: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of positive sale totals per category. Results are observed values, not interpolated."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = (
        f"percentile_approx(total_value, array({quantiles_sql}), {_QUANTILE_ACCURACY})"
    )
    return (
        with_products(positive_sales(transactions), products)
        .groupBy("category")
        .agg(*alias_expressions(transactions="count(*)", found=estimates_sql))
        .selectExpr(
            "category",
            "transactions",
            *(
                f"found[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's values with a relative frequency of at least ``min_support``, and none below half of it.

    The frequent-items sketch tracks enough values to keep its error under a tenth of ``min_support``. The filter
    threshold is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(40 / min_support)
    top_k_exprs = (
        f"struct('{name}' AS field, approx_top_k({name}, {top_k}, {max_tracked}) AS top)"
        for name in columns
    )
    return (
        df.agg(
            *alias_expressions(
                total="count(*)", leaders=f"array({', '.join(top_k_exprs)})"
            )
        )
        .selectExpr("total", "inline(leaders)")
        .selectExpr("total", "field", "inline(top) AS (value, records)")
        .filter(f"value IS NOT NULL AND records >= {0.75 * min_support}D * total")
        .drop("total")
    )
