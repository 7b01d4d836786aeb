"""Sales trends and product rankings from the fact table.

Time windows run on daily or monthly aggregates per region, so the number of days or months bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.dates import month_label
from tillhouse.functions.sql import with_sql_columns, alias_expressions, sum_sales
from tillhouse.operators.grouping import top_per_key
from tillhouse.operators.ordering import with_running_sums
from tillhouse.operators.reports import positive_sales, sales_by_product

_DATED_AND_PRICED = "date_std IS NOT NULL AND total_value IS NOT NULL"


def rank_products_by_region_month(
    transactions: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the best sellers among ``products`` for each region and month, breaking ties by lowest product id."""
    totals = (
        transactions.filter(_DATED_AND_PRICED)
        .groupBy(
            "region",
            *alias_expressions(first_day="trunc(date_std, 'month')"),
            "product_id",
        )
        .agg(*alias_expressions(total_sales=sum_sales()))
        .join(products.select("product_id", "product_name"), "product_id")
    )
    top_products = top_per_key(
        totals,
        ["region", "first_day"],
        ["total_sales DESC", "product_id"],
        top_n,
        "position",
    )
    month = month_label("first_day").alias("month")
    return top_products.select(
        "region", month, "position", "product_id", "product_name", "total_sales"
    )


def compute_regional_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Return monthly sales per region with month-over-month and year-over-year ratios, by calendar month."""

    def lagged_sales_sql(months: int) -> str:
        return f"""max(monthly_sales) OVER (PARTITION BY region ORDER BY year(first_day) * 12 + month(first_day)
                                            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"""

    def sales_ratio_sql(divisor: str) -> str:
        return f"CASE WHEN {divisor} > 0 THEN double(monthly_sales) / double({divisor}) END"

    totals = (
        transactions.filter(_DATED_AND_PRICED)
        .groupBy("region", *alias_expressions(first_day="trunc(date_std, 'month')"))
        .agg(*alias_expressions(monthly_sales=sum_sales()))
    )
    lagged_df = totals.select(
        "region",
        month_label("first_day").alias("month"),
        "monthly_sales",
        *alias_expressions(
            previous_sales=lagged_sales_sql(1), year_ago_sales=lagged_sales_sql(12)
        ),
    )
    return with_sql_columns(
        lagged_df,
        month_ratio=sales_ratio_sql("previous_sales"),
        year_ratio=sales_ratio_sql("year_ago_sales"),
    )


def compute_rolling_daily_sales(transactions: DataFrame) -> DataFrame:
    """Return daily sales per region with rolling totals over 7 and 28 calendar days and a year-to-date total."""

    def window_sum_sql(window: str) -> str:
        return f"cast(sum(day_sales) OVER ({window}) AS decimal(22,2))"

    def rolling_sum_sql(days: int) -> str:
        return window_sum_sql(
            f"PARTITION BY region ORDER BY date_std RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        )

    daily_sales = (
        transactions.filter(_DATED_AND_PRICED)
        .groupBy("region", "date_std")
        .agg(*alias_expressions(day_sales=sum_sales()))
    )
    return with_sql_columns(
        daily_sales,
        sales_7d=rolling_sum_sql(7),
        sales_28d=rolling_sum_sql(28),
        year_to_date=window_sum_sql(
            "PARTITION BY region, year(date_std) ORDER BY date_std"
        ),
    )


def compute_sales_concentration(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank all ``products`` by positive sales, with the cumulative share of sales at each rank."""
    totals = sales_by_product(positive_sales(transactions), products).drop(
        "product_name"
    )
    ranked_df = with_running_sums(
        totals,
        [desc("total_sales"), "product_id"],
        position="1",
        cumulative_sales="total_sales",
    )
    return ranked_df.selectExpr(
        "product_id",
        "position",
        "total_sales",
        "cast(cumulative_sales AS decimal(22,2)) AS cumulative_sales",
        "double(cumulative_sales) / double(final_cumulative_sales) AS cumulative_share",
    )
