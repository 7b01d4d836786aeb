"""Write model predictions and their evaluation metrics to the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators import categories, forecast
from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Warehouse

CATEGORY_PROPOSALS = Table("category_proposals")
CATEGORY_ACCURACY = Table("category_accuracy")
FORECASTS = Table("forecasts")
FORECAST_ERRORS = Table("forecast_errors")


def propose_categories(products: DataFrame, warehouse: Warehouse) -> None:
    """Write a predicted category for every product, and the accuracy on the holdout set."""
    products = categories.with_split_role(products)
    predictions = categories.with_predicted_category(
        products, products.filter("role = 'train'")
    )
    warehouse.replace(CATEGORY_PROPOSALS, predictions)
    warehouse.replace(
        CATEGORY_ACCURACY,
        categories.compute_holdout_accuracy(warehouse.read(CATEGORY_PROPOSALS)),
    )


def forecast_sales(
    transactions: DataFrame, start_date: date, end_date: date, warehouse: Warehouse
) -> None:
    """Write forecasts for the four weeks after ``end_date``, and error metrics for both the model and a baseline."""
    warehouse.replace(
        FORECASTS, forecast.forecast_by_region(transactions, start_date, end_date)
    )
    warehouse.replace(
        FORECAST_ERRORS, forecast.compute_forecast_errors(warehouse.read(FORECASTS))
    )
