"""Exact decimal expressions for prices, quantities and totals. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.sql import quoted

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = quoted(rf"^ *+{_MANTISSA} *+\z")
_NUMBER = quoted(rf"^ *+{_MANTISSA}(?:[eE][+-]?\d++)? *+\z")
_INTEGER = quoted(r"^-?\d{1,18}\z")
_ZERO = quoted(r"^[ +\-0.]++(?:[eE]|\z)")
_FRACTION_DIGITS = quoted(r"\.(\d*)")
_TRAILING_ZEROS = quoted(r"[1-9]([0.]*+)(?:[eE ]|\z)")
_EXPONENT = quoted(r"[eE]([+-]?\d+)")


def to_price(text: str) -> Column:
    """Parse an ASCII decimal, with optional sign and exponent, as ``decimal(18,6)``.

    Return null for currency symbols, decimal commas, NaN and magnitudes of 10^12 or more. Scientific notation is
    range-checked as a double first, because casting 1e-999999999 to a decimal would stall the task.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    decimal_value = f"try_cast({text} AS decimal(18,6))"
    return expr(f"""CASE WHEN {text} RLIKE {_PLAIN_NUMBER} THEN {decimal_value}
                 WHEN {text} RLIKE {_NUMBER} THEN CASE WHEN {magnitude} < 1e-7 THEN 0 WHEN {magnitude} < 1e13 THEN {decimal_value} END
            END""")


def to_quantity(text: str) -> Column:
    """Parse a 64-bit integer in any decimal notation: '2.0' and '2e0' return 2; '2.5' and non-numbers return null."""
    decimal_places = f"length(regexp_extract({text}, {_FRACTION_DIGITS}))"
    trailing_zeros = f"length(replace(regexp_extract({text}, {_TRAILING_ZEROS}), '.'))"
    exponent = f"coalesce(try_cast(regexp_extract({text}, {_EXPONENT}) AS double), 0)"
    return expr(f"""CASE WHEN {text} RLIKE {_INTEGER} THEN try_cast({text} AS bigint)
                 WHEN {text} NOT RLIKE {_NUMBER} THEN NULL
                 WHEN {text} RLIKE {_ZERO} THEN 0
                 WHEN {decimal_places} - {trailing_zeros} <= {exponent} AND abs(try_cast({text} AS double)) < 1e19
                 THEN try_cast(try_cast({text} AS decimal(20,0)) AS bigint)
            END""")


def abs_quantity(quantity: str) -> str:
    """Return SQL for a quantity's absolute value, yielding null for the minimum bigint, which would overflow."""
    return f"CASE WHEN {quantity} >= -{2**63 - 1} THEN abs({quantity}) END"


def line_total(quantity: str, price: str) -> Column:
    """Multiply quantity by price as ``decimal(38,6)``, with no overflow or loss of precision."""
    return expr(f"cast({quantity} AS decimal(19,0)) * cast({price} AS decimal(18,6))")


def round_to_cents(total: str) -> str:
    """Return SQL that rounds a line total to cents for storage (half away from zero), yielding null on overflow."""
    return f"try_cast({total} AS decimal(12,2))"
