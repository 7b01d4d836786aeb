"""Expressions for parsing date strings.

A single regular expression matches all supported formats and rewrites the string to year-month-day, which is parsed
once. Trying each format in turn would raise and catch a JVM exception for every mismatch, and would push Spark's
generated code past the JVM's compilation size limit. The date is always taken as written: neither a UTC offset in
the string nor the session time zone shifts it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

from tillhouse.functions.sql import quoted

# Formats match the full string and the first match wins, so 05/03/2023 is 3 May. MMM is a full or short month name.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy M d",
    "yyyyMMdd",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
)
MONTH_NAMES = "january february march april may june july august september october november december".split()
MONTH_NAME_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)

# Each field has one capture group; a month name is captured as its first three letters.
_FIELD_PATTERNS = {
    "yyyy": r"([1-9]\d{3})",
    "MMM": rf"(?i:(?=([a-z]{{3}}))(?:{MONTH_NAME_PATTERN}))",
    "MM": r"(0[1-9]|1[0-2])",
    "M": r"(0?[1-9]|1[0-2])",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
}
_FIELDS = re.compile(f"({'|'.join(_FIELD_PATTERNS)})")
_ISO_START = quoted(r"^[1-9]\d{3}-\d\d-\d\d(?:T\d\d:\d\d|\z)")
_TIME_OF_DAY = r"[T ]\d\d?:\d\d(?s:.*)"
_WHITE_SPACE = quoted(" \t\n\x0b\f\r")

# Match a year split by whitespace, as in '20 23-07-22', and any whitespace remaining after it is rejoined.
_SPLIT_YEAR = quoted(r"(\d{2})\s+(\d{2})([-/\s])")
_WHITE_SPACE_RUN = quoted(r"\s+")
_INNER_WHITE_SPACE = quoted(r"\S\s++\S")


def _build_rewrite_rule(formats: Sequence[str]) -> tuple[str, str]:
    """Return one regex for all formats and its year-month-day replacement. Groups of unmatched formats are empty."""
    alternatives = []
    group_refs = {"y": "", "M": "", "d": ""}
    group_index = 0
    for fmt in formats:
        fields = _FIELDS.findall(fmt)
        if sorted(field[0] for field in fields) != sorted(group_refs):
            raise ValueError(
                f"a date form needs one year, one month and one day: {fmt!r}"
            )
        for field in fields:
            group_index += 1
            group_refs[field[0]] += f"${group_index}"
        alternatives.append(
            "".join(
                _FIELD_PATTERNS.get(token, re.escape(token))
                for token in _FIELDS.split(fmt)
            )
        )
    return f"(?:{'|'.join(alternatives)})", "-".join(group_refs.values())


def _rewrite_and_parse_date(text: str, pattern: str, replacement: str) -> str:
    rewritten = f"regexp_replace({text}, {quoted(pattern)}, '{replacement}Z')"
    return f"date_from_unix_date(int(unix_seconds(try_to_timestamp({rewritten}, 'yyyy-[M][MMM]-dX')) DIV 86400))"


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date in ISO format or one of ``formats``, returning null on failure.

    Leading and trailing whitespace is ignored, as is a time component and anything after it.
    """
    date_pattern, replacement = _build_rewrite_rule(formats)
    full_pattern = rf"^\s*+{date_pattern}(?:\s*+\z|{_TIME_OF_DAY})"
    return expr(
        f"""CASE WHEN {text} RLIKE {_ISO_START} THEN try_cast(substr({text}, 1, 10) AS date)
                 WHEN {text} RLIKE {quoted(full_pattern)} THEN {_rewrite_and_parse_date(text, full_pattern, replacement)} END"""
    )


def repair_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date after rejoining a split year and replacing other internal whitespace with hyphens.

    Intended for strings that ``parse_date`` rejects: the repair would corrupt the valid '2023 01 15'.
    """
    date_pattern, replacement = _build_rewrite_rule(formats)
    date_part = (
        f"regexp_replace(btrim({text}, {_WHITE_SPACE}), {quoted(_TIME_OF_DAY)}, '')"
    )
    repaired = f"regexp_replace(regexp_replace({date_part}, {_SPLIT_YEAR}, '$1$2$3'), {_WHITE_SPACE_RUN}, '-')"
    date_expr = _rewrite_and_parse_date(
        repaired, rf"^(?:{date_pattern}\z|(?s:.*))", replacement
    )
    return expr(f"CASE WHEN {text} RLIKE {_INNER_WHITE_SPACE} THEN {date_expr} END")


def standardize_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date with ``parse_date``, falling back to ``repair_date``. Return null if both fail."""
    return coalesce(parse_date(text, formats), repair_date(text, formats))


def was_reformatted(text: str, date_expr: str) -> Column:
    """Return true unless the text exactly matches the date formatted as YYYY-MM-DD. The result is never null."""
    return expr(
        f"NOT coalesce(octet_length({text}) = 10 AND {text} = cast({date_expr} AS string), false)"
    )


def month_label(date_expr: str) -> Column:
    """Format a date as YYYY-MM."""
    return expr(f"substring_index(cast({date_expr} AS string), '-', 2)")


def epoch_micros(timestamp_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch, regardless of the session time zone."""
    return expr(
        f"bigint(cast({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(20,6)) * 1000000)"
    )


def mask_date_text(text: str) -> Column:
    """Replace each digit with '9' and each run of letters with a single 'a'."""
    return expr(
        f"regexp_replace(translate({text}, '012345678', '999999999'), '[A-Za-z]+', 'a')"
    )
