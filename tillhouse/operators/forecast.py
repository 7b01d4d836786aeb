"""Forecast daily transactions and sales per region.

A single region's daily data is too noisy to show a pattern, so the model pools effects across all regions:

    transactions = the region's recent daily rate x weekday weight x seasonal factor
    sales        = transactions x the region's average sale

Everything is computed from one row per region and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions, sum_sales
from tillhouse.sources.scratch import stage

RECENT_DAYS = 28
# 52 weeks, so that the same weekdays are compared.
_YEAR_LAG_DAYS = 364
# Shrinkage strength: the transaction count at which an observed value weighs as much as its pooled or neutral prior.
_CREDIBILITY_COUNT = 300


def forecast_by_region(
    transactions: DataFrame, train_start: date, train_end: date, horizon: int = 28
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and forecast each region's next ``horizon`` days.

    Only positive sales not flagged as suspicious are used. Each forecast row also includes the actuals and a
    baseline, the region's simple daily mean over the last ``RECENT_DAYS`` training days.
    """
    daily = stage(
        transactions.filter(
            f"date_std BETWEEN DATE '{train_start}' AND DATE '{train_end}' + {horizon:d}"
        )
        .filter("total_value > 0 AND has_suspicious_values IS NOT TRUE")
        .groupBy("region", *alias_expressions(day="date_std"))
        .agg(*alias_expressions(transactions="count(*)", sales=sum_sales()))
    )
    training = with_sql_columns(daily, age=f"datediff(DATE '{train_end}', day)").filter(
        "age >= 0"
    )
    region_totals = training.groupBy("region").agg(
        *alias_expressions(
            sold="sum(transactions)",
            earned="double(sum(sales))",
            recently_sold=_window_sum_sql("transactions", 0, RECENT_DAYS),
            recently_earned=_window_sum_sql("sales", 0, RECENT_DAYS),
        )
    )
    forecast_days = region_totals.withColumn(
        "pooled", _compute_pooled_seasonality(training, horizon).scalar()
    ).selectExpr(
        "*",
        "pooled.recently_sold * sold / pooled.sold AS expected",
        f"explode(sequence(DATE '{train_end}' + 1, DATE '{train_end}' + {horizon:d})) AS day",
    )
    daily_rate = f"expected * (recently_sold + {_CREDIBILITY_COUNT}) / (expected + {_CREDIBILITY_COUNT}) / {RECENT_DAYS}"
    forecast_count = f"{daily_rate} * pooled.weekdays[weekday(day)] * pooled.season"
    average_sale = f"(earned + {_CREDIBILITY_COUNT} * pooled.earned / pooled.sold) / (sold + {_CREDIBILITY_COUNT})"
    forecasts = forecast_days.select(
        *alias_expressions(
            slot="struct(region, day)",
            forecast_transactions=forecast_count,
            forecast_sales=f"{forecast_count} * {average_sale}",
            baseline_transactions=f"recently_sold / {RECENT_DAYS}",
            baseline_sales=f"recently_earned / {RECENT_DAYS}",
        )
    )
    actuals = daily.filter(f"day > DATE '{train_end}'").selectExpr(
        "struct(region, day) AS slot", "transactions", "sales"
    )
    return forecasts.join(actuals, "slot", "left").selectExpr(
        "slot.*",
        "coalesce(transactions, 0) AS actual_transactions",
        "coalesce(sales, 0) AS actual_sales",
        *forecasts.columns[1:],
    )


def _window_sum_sql(column: str, min_age: int, num_days: int) -> str:
    return (
        f"double(sum(if(age >= {min_age} AND age < {min_age + num_days}, {column}, 0)))"
    )


def _compute_pooled_seasonality(training: DataFrame, horizon: int) -> DataFrame:
    """Return one struct pooled over all regions: totals, weekday weights and last year's seasonal factor.

    A weekday's weight is its mean share of weekly transactions, so an outlier day affects only one week.
    """
    daily = training.groupBy("day", "age").agg(
        *alias_expressions(transactions="sum(transactions)", sales="sum(sales)")
    )
    shares = with_sql_columns(
        daily, share="transactions / sum(transactions) OVER (PARTITION BY age DIV 7)"
    )
    weekday_weights = ", ".join(
        f"(7 * sum(if(weekday(day) = {day}, share, 0)) + 1) / (sum(share) + 1)"
        for day in range(7)
    )
    last_year_recent = _window_sum_sql("transactions", _YEAR_LAG_DAYS, RECENT_DAYS)
    last_year_horizon = f"{_window_sum_sql('transactions', _YEAR_LAG_DAYS - horizon, horizon)} * {RECENT_DAYS} / {horizon}"
    seasonal_factor = f"least(greatest(({last_year_horizon} + {_CREDIBILITY_COUNT}) / ({last_year_recent} + {_CREDIBILITY_COUNT}), 0.5), 2)"
    return shares.selectExpr(
        f"""struct(sum(transactions) AS sold,
                   double(sum(sales)) AS earned,
                   {_window_sum_sql("transactions", 0, RECENT_DAYS)} AS recently_sold,
                   array({weekday_weights}) AS weekdays,
                   if(max(age) >= {_YEAR_LAG_DAYS + RECENT_DAYS - 1}, {seasonal_factor}, 1) AS season)"""
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and the baseline."""
    errors = {
        f"{model}_{metric}_error": f"sum(abs({model}_{metric} - actual_{metric}))"
        for metric in ("transactions", "sales")
        for model in ("forecast", "baseline")
    }
    return forecasts.agg(*alias_expressions(**errors))
