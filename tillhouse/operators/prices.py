"""Build price history, fill invalid prices and reconcile stored totals against list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.amounts import line_total
from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.operators.lookups import join_lookups
from tillhouse.operators.ordering import with_preceding_value
from tillhouse.schemas import FEED_ORDER


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Each day uses its most frequent price, with ties going to the lowest, so a one-off typo does not start a new
    version. The windows run over one row per product and day.
    """
    daily = (
        sales.filter("product_id IS NOT NULL AND date_std IS NOT NULL AND price > 0")
        .groupBy("product_id", "date_std", "price")
        .agg(*alias_expressions(sales="count(*)"))
        .groupBy("product_id", "date_std")
        .agg(*alias_expressions(price="min_by(price, struct(-sales, price))"))
    )
    window = "(PARTITION BY product_id ORDER BY date_std)"
    price_changes = with_sql_columns(
        daily,
        day_number=f"row_number() OVER {window}",
        days_sold="count(*) OVER (PARTITION BY product_id)",
        price_before=f"lag(price) OVER {window}",
    ).filter("NOT price <=> price_before")
    return price_changes.selectExpr(
        "product_id",
        f"row_number() OVER {window} AS version",
        "price",
        "date_std AS valid_from",
        f"lead(date_std) OVER {window} AS valid_to",
        f"coalesce(lead(day_number) OVER {window}, days_sold + 1) - day_number AS days_seen",
    )


def fill_invalid_prices(records: DataFrame, products: DataFrame) -> DataFrame:
    """Impute prices for prepared records whose price is null or not positive.

    Forward-fill the product's last valid price in arrival order (``source`` 'feed'), falling back to its valid
    list price ('dimension'). If neither exists, ``source`` is 'none'. The feed is range-partitioned by product and
    arrival order, so a high-volume product is spread over many tasks.
    """
    with_last_valid = with_preceding_value(
        records.select("product_id", *FEED_ORDER, "price", "quantity"),
        ["product_id", *FEED_ORDER],
        "CASE WHEN price > 0 THEN struct(product_id, price, record_id) END",
        "last_valid",
    )
    invalid = with_sql_columns(
        with_last_valid.filter("price IS NULL OR price <= 0"),
        last_valid="CASE WHEN last_valid.product_id = product_id THEN last_valid END",
    )
    list_prices = products.filter("price > 0").selectExpr(
        "product_id", "price AS list_price"
    )
    filled = with_sql_columns(
        join_lookups(invalid, (list_prices, ["product_id"]), spread_by=["record_id"]),
        filled_price="coalesce(last_valid.price, list_price)",
        source="CASE WHEN last_valid IS NOT NULL THEN 'feed' WHEN list_price > 0 THEN 'dimension' ELSE 'none' END",
        source_record_id="last_valid.record_id",
    )
    total = line_total("quantity", "filled_price").alias("total_value")
    return filled.select(
        "record_id", "product_id", "filled_price", "source", "source_record_id", total
    )


def audit_stored_totals(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compare stored totals with quantity times list price per product, ignoring signs as they vary between loads.

    Identical sales are pre-aggregated before the join, which leaves few rows even for a high-volume product.
    """
    sale_counts = (
        transactions.filter("quantity IS NOT NULL AND total_value IS NOT NULL")
        .groupBy(
            "product_id", "quantity", *alias_expressions(stored="abs(total_value)")
        )
        .agg(*alias_expressions(sales="count(*)"))
    )
    priced = with_sql_columns(
        sale_counts.join(products.filter("price IS NOT NULL"), "product_id"),
        listed="abs(quantity * price)",
    )
    return priced.groupBy("product_id").agg(
        *alias_expressions(
            compared="sum(sales)",
            mismatches="sum(if(stored != listed, sales, 0))",
            stored_total="cast(sum(stored * sales) AS decimal(32,2))",
            list_total="cast(sum(listed * sales) AS decimal(32,2))",
            largest_gap="cast(max(abs(stored - listed)) AS decimal(32,2))",
        )
    )
