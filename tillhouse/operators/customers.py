"""Customer metrics. Sales are pre-aggregated per customer and region, product or month to limit skew from resellers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_label
from tillhouse.functions.identifiers import IS_KNOWN_CUSTOMER
from tillhouse.functions.sql import with_sql_columns, alias_expressions, sum_sales


def filter_customer_purchases(transactions: DataFrame) -> DataFrame:
    """Return the sales with a date and a positive total, excluding guests and other placeholder customers."""
    return transactions.filter(
        f"{IS_KNOWN_CUSTOMER} AND date_std IS NOT NULL AND total_value > 0"
    )


def summarize_customer_value(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each stored customer's transaction and product counts, total sales, date range and most common region."""
    by_region = transactions.groupBy("customer_id", "region").agg(
        *alias_expressions(
            sales="count(*)",
            total="sum(total_value)",
            first_day="min(date_std)",
            last_day="max(date_std)",
        )
    )
    by_customer = by_region.groupBy("customer_id").agg(
        *alias_expressions(
            transactions="sum(sales)",
            total_sales=sum_sales("total"),
            first_day="min(first_day)",
            last_day="max(last_day)",
            main_region="min_by(region, struct(-sales, region)) FILTER (WHERE region IS NOT NULL)",
        )
    )
    product_counts = transactions.groupBy("customer_id").agg(
        *alias_expressions(products="count(DISTINCT product_id)")
    )
    return (
        customers.join(by_customer, "customer_id", "left")
        .join(product_counts, "customer_id", "left")
        .selectExpr(
            "customer_id",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("transactions", "products", "total_sales")
            ),
            "first_day",
            "last_day",
            "main_region",
        )
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase month and compute each cohort's monthly retention."""
    monthly_activity = (
        filter_customer_purchases(transactions)
        .groupBy(
            "customer_id", *alias_expressions(active_month="trunc(date_std, 'month')")
        )
        .agg(*alias_expressions(total="sum(total_value)"))
    )
    cohorts = (
        with_sql_columns(
            monthly_activity, cohort="min(active_month) OVER (PARTITION BY customer_id)"
        )
        .groupBy("cohort", "active_month")
        .agg(*alias_expressions(customers="count(*)", total_sales=sum_sales("total")))
    )
    return cohorts.select(
        month_label("cohort").alias("cohort_month"),
        *alias_expressions(
            months_since="(year(active_month) - year(cohort)) * 12 + month(active_month) - month(cohort)"
        ),
        "customers",
        "total_sales",
        *alias_expressions(
            retention="customers / first(customers) OVER (PARTITION BY cohort ORDER BY active_month)"
        ),
    )
