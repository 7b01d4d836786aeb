"""Transform raw sales records into typed rows with data quality flags.

``prepare`` does the parsing shared by all jobs. The two profiles then differ by design:

=====================  =================================  ============================================
                       ``basic_transform``                ``advanced_transform``
=====================  =================================  ============================================
missing customer       stays null and is flagged          becomes 'GUEST' and is not flagged
-3 units at 10         quantity 3, total 30               quantity 3, total -30
had_date_format_issue  the date is not plain YYYY-MM-DD   unparseable dates only, if the input has any
has_suspicious_values  absent                             set by the business limits
=====================  =================================  ============================================

Other columns, such as record ids and arrival times, pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from tillhouse.functions.amounts import line_total, abs_quantity, to_price
from tillhouse.functions.dates import (
    DATE_FORMATS,
    parse_date,
    repair_date,
    standardize_date,
    was_reformatted,
)
from tillhouse.functions.sql import with_sql_columns, quoted
from tillhouse.operators.checks import DEFAULT_LIMITS, Limits, build_row_checks
from tillhouse.schemas import GUEST, PRODUCT_FIELDS, UNKNOWN


def flatten_product(feed: DataFrame) -> DataFrame:
    """Add the product struct's fields as top-level columns, unchanged. All four are null for a null product."""
    return with_sql_columns(
        feed, **{name: f"product.{field}" for name, field in PRODUCT_FIELDS.items()}
    )


def prepare(feed: DataFrame, date_formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Flatten a raw feed and add a numeric ``price``, ``date_std`` and ``signed_total``. Raw columns are preserved.

    Spark prunes any of these columns that are unused downstream, so they incur no parsing cost.
    """
    typed = with_sql_columns(
        flatten_product(feed),
        price=to_price("price"),
        date_std=standardize_date("date", date_formats),
    )
    return with_sql_columns(typed, signed_total=line_total("quantity", "price"))


def with_date_status(
    feed: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Add ``date_std``, ``reformatted`` and a parse ``status``: 'missing', 'parsed', 'repaired' or 'unparseable'."""
    parsed = with_sql_columns(feed, _parsed=parse_date("date", date_formats))
    repaired = with_sql_columns(
        parsed, date_std=coalesce("_parsed", repair_date("date", date_formats))
    )
    status = """CASE WHEN date IS NULL THEN 'missing'
                     WHEN _parsed IS NOT NULL THEN 'parsed'
                     WHEN date_std IS NOT NULL THEN 'repaired'
                     ELSE 'unparseable' END"""
    return with_sql_columns(
        repaired, status=status, reformatted=was_reformatted("date", "date_std")
    ).drop("_parsed")


def fill_missing_customers(records: DataFrame, placeholder: str) -> DataFrame:
    """Fill null customer ids with a placeholder. Empty strings are not treated as missing."""
    return with_sql_columns(
        records, customer_id=f"coalesce(customer_id, {quoted(placeholder)})"
    )


def basic_transform(records: DataFrame) -> DataFrame:
    """Clean prepared records for the wide table. The transform is stateless, so it also works on streams."""
    checks = build_row_checks()
    flagged = with_sql_columns(
        records,
        quantity=abs_quantity("quantity"),
        has_missing_customer=checks["missing_customer"],
        had_negative_quantity=checks["negative_quantities"],
        had_date_format_issue=was_reformatted("date", "date_std"),
    )
    return with_sql_columns(flagged, total_value=line_total("quantity", "price"))


def has_unparseable_dates(records: DataFrame) -> Column:
    """Return an EXISTS subquery for prepared records with an unparseable date. It stops at the first match."""
    return records.filter(build_row_checks()["date_issues"]).exists()


def advanced_transform(
    records: DataFrame,
    *,
    guest: str | None = GUEST,
    limits: Limits = DEFAULT_LIMITS,
    only_unreadable_dates: Column | None = None,
) -> DataFrame:
    """Clean prepared records for the star schema.

    With ``guest=None``, missing customers are flagged and set to 'Unknown' instead of being treated as guests.

    ``only_unreadable_dates`` controls whether ``had_date_format_issue`` flags only unparseable dates or every
    date that is not plain YYYY-MM-DD. It defaults to true if the input has at least one unparseable date.
    """
    checks = build_row_checks(limits)
    if only_unreadable_dates is None:
        only_unreadable_dates = has_unparseable_dates(records)
    date_issue = when(only_unreadable_dates, expr(checks["date_issues"]))
    flagged = with_sql_columns(
        records if guest is None else fill_missing_customers(records, guest),
        quantity=abs_quantity("quantity"),
        total_value="signed_total",
        has_missing_customer=checks["missing_customer"],
        had_negative_quantity=checks["negative_quantities"],
        had_date_format_issue=date_issue.otherwise(was_reformatted("date", "date_std")),
        has_suspicious_values=checks["suspicious_values"],
    )
    return fill_missing_customers(flagged, UNKNOWN)
