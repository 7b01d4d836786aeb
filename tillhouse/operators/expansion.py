"""Expand a sample feed into a large synthetic dataset with injected defects, for load testing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.errors import InputError
from tillhouse.functions.draws import RandomSampler
from tillhouse.functions.identifiers import format_id, extract_transaction_number
from tillhouse.functions.sql import with_sql_columns, alias_expressions, quoted
from tillhouse.operators.cleaning import flatten_product
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.schemas import PRODUCT_FIELDS, PRODUCTS, RAW_RECORD
from tillhouse.session import run_together

# Fallback regions for a sample feed that has none.
DEFAULT_REGIONS = ("North", "South", "East", "West")

# Starting sequence number when the sample's IDs have the T prefix but no numeric part.
_DEFAULT_START_SEQUENCE = 6
_RECORDS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Recipe:
    """Settings for synthetic records. Defects apply only to eligible records and are sampled independently."""

    seed: int = 0
    customers: int = 100
    quantities: tuple[int, int] = (1, 20)
    negative_quantities: tuple[int, int] = (-10, -1)
    first_day: date = date(2023, 1, 1)
    last_day: date = date(2023, 12, 31)
    standard_date_format: str = "yyyy-MM-dd'T00:00:00Z'"
    other_date_formats: tuple[str, ...] = (
        "yyyy-MM-dd",
        "dd/MM/yyyy",
        "MM/dd/yyyy",
        "yyyy MM dd",
    )
    eligible_chance: float = 0.2
    missing_customer_chance: float = 0.4
    negative_quantity_chance: float = 0.3
    other_date_format_chance: float = 0.5


DEFAULT_GENERATOR_SETTINGS = Recipe()


def build_product_catalogue(feed: DataFrame, extra_products: DataFrame) -> DataFrame:
    """Union the feed's distinct raw products with ``extra_products``, without deduplicating across the two."""
    from_feed = (
        flatten_product(feed.filter("product IS NOT NULL"))
        .selectExpr("'feed' AS origin", *PRODUCT_FIELDS)
        .distinct()
    )
    extra = with_sql_columns(
        PRODUCTS.conform(extra_products),
        origin="'extra'",
        price="cast(price AS string)",
    )
    return from_feed.unionByName(extra)


def _select_non_empty(feed: DataFrame, column: str) -> DataFrame:
    return feed.select(column).filter(f"{column} != ''")


def build_region_pool(feed: DataFrame) -> DataFrame:
    """Return the feed's distinct non-empty regions, or ``DEFAULT_REGIONS`` if it has none."""
    regions = _select_non_empty(feed, "region")
    defaults = feed.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(quoted, DEFAULT_REGIONS))})) AS region"
    )
    return regions.distinct().union(defaults.filter(~regions.exists()))


def get_value_domains(feed: DataFrame) -> DataFrame:
    """Return the feed's region pool and distinct non-empty customer IDs as (domain, value) rows."""
    customers = (
        _select_non_empty(feed, "customer_id")
        .distinct()
        .selectExpr("'customer'", "customer_id")
    )
    return (
        build_region_pool(feed)
        .selectExpr("'region' AS domain", "region AS value")
        .union(customers)
    )


def get_next_transaction_id(feed: DataFrame) -> DataFrame:
    """Return one row with the feed's numerically highest sequence number, the next number and the next ID."""
    id_stats = feed.withColumn(
        "number", extract_transaction_number("transaction_id")
    ).agg(
        *alias_expressions(
            last_number="max(number)",
            prefixed="bool_or(startswith(transaction_id, 'T'))",
        )
    )
    with_next = with_sql_columns(
        id_stats,
        next_number=f"coalesce(last_number + 1, if(prefixed, {_DEFAULT_START_SEQUENCE}, 1))",
    )
    return with_next.select(
        "last_number", "next_number", format_id("T", "next_number").alias("next_id")
    )


def _index_pool(
    pool: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    indexed = with_row_numbers(pool, order_by, index_col).select(index_col, *order_by)
    return indexed, indexed.count()


def generate_records(
    feed: DataFrame,
    extra_products: DataFrame,
    count: int,
    settings: Recipe = DEFAULT_GENERATOR_SETTINGS,
) -> DataFrame:
    """Generate ``count`` raw records that continue the feed's ID sequence and sample its products and regions.

    The product and region pools can be any size: they are indexed deterministically and joined, not collected.
    """
    spark = feed.sparkSession
    (products, product_count), (regions, region_count), start_number = run_together(
        spark,
        lambda: _index_pool(
            build_product_catalogue(feed, extra_products),
            [*PRODUCT_FIELDS, "origin"],
            "product_slot",
        ),
        lambda: _index_pool(build_region_pool(feed), ["region"], "region_slot"),
        lambda: get_next_transaction_id(feed).first().next_number,
    )
    if not product_count:
        raise InputError(
            "neither the feed nor the extra products hold a product to draw"
        )

    sampler = RandomSampler("id", settings.seed)

    def defect_condition(name: str, probability: float) -> str:
        return f"{sampler.chance('eligible', settings.eligible_chance)} AND {sampler.chance(name, probability)}"

    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _RECORDS_PER_TASK
    )
    # All sampled values derive from the ID, so it is the only column shuffled when joining to a large product pool.
    sampled = with_sql_columns(
        spark.range(start_number, start_number + count, numPartitions=num_partitions)
        .join(
            products,
            expr(f"product_slot = {sampler.between('product', 1, product_count)}"),
        )
        .join(
            regions, expr(f"region_slot = {sampler.between('region', 1, region_count)}")
        ),
        transaction_id=format_id("T", "id"),
        customer_id=format_id("C", sampler.between("customer", 1, settings.customers)),
        day=f"DATE '{settings.first_day}' + int({sampler.between('day', 0, (settings.last_day - settings.first_day).days)})",
        form=f"int({sampler.between('form', 1, len(settings.other_date_formats))})",
    )
    other_dates = ", ".join(
        f"date_format(day, {quoted(fmt)})" for fmt in settings.other_date_formats
    )
    records = with_sql_columns(
        sampled,
        customer_id=f"if({defect_condition('no customer', settings.missing_customer_chance)}, NULL, customer_id)",
        product=f"struct({', '.join(f'{name} AS {field}' for name, field in PRODUCT_FIELDS.items())})",
        quantity=f"""if({defect_condition("return", settings.negative_quantity_chance)},
                        {sampler.between("quantity", *settings.negative_quantities)},
                        {sampler.between("quantity", *settings.quantities)})""",
        date=f"""if({defect_condition("other form", settings.other_date_format_chance)},
                    elt(form, {other_dates}),
                    date_format(day, {quoted(settings.standard_date_format)}))""",
    )
    return records.select(*RAW_RECORD)
