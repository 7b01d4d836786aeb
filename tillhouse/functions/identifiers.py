"""Helpers for business identifiers: sequence numbers, placeholder customers and text normalisation for matching."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

from tillhouse.functions.sql import quoted, struct_of
from tillhouse.schemas import GUEST, UNKNOWN

# True for real customers; false or null for missing ids and placeholders.
IS_KNOWN_CUSTOMER = f"customer_id NOT IN ('', '{GUEST}', '{UNKNOWN}')"

_NUMBERED_ID = quoted(r"^T\d{1,18}\z")


def extract_transaction_number(transaction_id: str) -> Column:
    """Extract the number from an id such as T042, returning null for any other format."""
    return expr(
        f"CASE WHEN {transaction_id} RLIKE {_NUMBERED_ID} THEN try_cast(substr({transaction_id}, 2) AS bigint) END"
    )


def format_id(prefix: str, number: str) -> Column:
    """Build an id from a prefix and a number zero-padded to at least three digits, without truncation."""
    digits = f"cast({number} AS string)"
    return expr(
        f"concat({quoted(prefix)}, lpad({digits}, greatest(3, length({digits})), '0'))"
    )


def content_digest(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 row hash over the given columns. Nulls and empty strings hash differently."""
    return expr(
        f"unhex(sha2(to_json({struct_of(columns)}, map('ignoreNullFields', 'true')), 256))"
    )


def strip_accents(text: Column) -> Column:
    """Normalise text to Unicode NFD and remove combining marks.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Skip it for ASCII text to avoid the overhead.
    """

    @pandas_udf("string")
    def remove_combining_marks(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD").map(
            lambda value: "".join(
                char for char in value if not unicodedata.category(char).startswith("M")
            ),
            na_action="ignore",
        )

    return remove_combining_marks(text)
