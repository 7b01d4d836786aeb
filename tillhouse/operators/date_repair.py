"""Resolve ambiguous dates that the standard formats misparse, and recover dates from text that they cannot parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import (
    MONTH_NAME_PATTERN,
    MONTH_NAMES,
    parse_date,
    standardize_date,
)
from tillhouse.functions.sql import with_sql_columns, quoted, struct_of
from tillhouse.operators.grouping import with_group_aggregates

_YEAR_LAST_START = quoted(r"^\s*+(\d\d?)[-/]\d\d?[-/]")

_YEAR = r"([1-9]\d{3})"
_SHORT_YEAR = r"'?(\d\d)"
_NUMBER = r"(\d\d?)"
_DAY = r"(\d\d?)(?:st|nd|rd|th|\.)?"
_MONTH = rf"(?<![a-z])(sept|{MONTH_NAME_PATTERN})(?![a-z])\.?"
_SEPARATOR = r"[\s,/-]+"
_OF = r"(?:\s+of)?[\s/-]*"

# Patterns to match against lowercased text, in priority order: (recovery method, fields in capture order, regex).
_RECOVERY_PATTERNS = (
    ("embedded_date", "ymd", rf"{_YEAR}[-/.]{_NUMBER}[-/.]{_NUMBER}"),
    ("embedded_date", "mdy", rf"{_NUMBER}[-/.]{_NUMBER}[-/.]{_YEAR}"),
    ("embedded_date", "mdy", rf"{_MONTH}{_SEPARATOR}{_DAY}{_SEPARATOR}{_YEAR}"),
    ("embedded_date", "dmy", rf"{_DAY}{_OF}{_MONTH}[\s,/-]*{_YEAR}"),
    ("embedded_date", "ymd", rf"{_YEAR}{_SEPARATOR}{_MONTH}{_SEPARATOR}{_DAY}"),
    ("two_digit_year", "mdy", rf"{_NUMBER}[-/.]{_NUMBER}[-/.]{_SHORT_YEAR}"),
    ("two_digit_year", "mdy", rf"{_MONTH}{_SEPARATOR}{_DAY}{_SEPARATOR}{_SHORT_YEAR}"),
    ("two_digit_year", "dmy", rf"{_DAY}{_OF}{_MONTH}[\s,/-]*{_SHORT_YEAR}"),
    ("month_only", "my", rf"{_MONTH}(?:\s+of)?{_SEPARATOR}{_YEAR}"),
    ("month_only", "my", rf"{_MONTH}[\s,]*['’](\d\d)"),
    ("month_only", "ym", rf"{_YEAR}[-/]{_NUMBER}"),
    ("month_only", "my", rf"{_NUMBER}[-/]{_YEAR}"),
    ("year_from_arrival", "md", rf"{_MONTH}{_SEPARATOR}{_DAY}"),
    ("year_from_arrival", "dm", rf"{_DAY}{_OF}{_MONTH}"),
)


def resolve_ambiguous_dates(feed: DataFrame) -> DataFrame:
    """Resolve ambiguous dates such as 05/03/2023 using the dominant day/month order in their batch.

    Each unambiguous date in the batch counts as a vote for day-first or month-first. An ambiguous date is parsed as
    day-first only if that order has the majority. Returns one row per ambiguous record.
    """
    year_last_dates = with_sql_columns(
        feed.filter(f"date RLIKE {_YEAR_LAST_START}"),
        date_std=parse_date("date"),
        leading_number=f"try_cast(regexp_extract(date, {_YEAR_LAST_START}) AS int)",
    ).filter("date_std IS NOT NULL")
    votes = {
        "day_first_votes": "count_if(leading_number > 12)",
        "month_first_votes": "count_if(leading_number <= 12 AND day(date_std) > 12)",
    }
    with_votes = with_group_aggregates(
        year_last_dates, ["batch_id"], votes, spread_by=["record_id"]
    )
    day_first = "make_date(year(date_std), day(date_std), month(date_std))"
    return with_votes.filter(
        "day(date_std) <= 12 AND day(date_std) != leading_number"
    ).selectExpr(
        "record_id",
        "batch_id",
        *votes,
        "date_std",
        f"if(day_first_votes > month_first_votes, {day_first}, date_std) AS resolved_date",
    )


def _pattern_branch_sql(method: str, field_order: str, pattern: str) -> str:
    """Build a SQL WHEN clause that rewrites text matching ``pattern`` to 'method field_order year month day'."""
    # The match must not be part of a longer number, a longer date or a time of day.
    full_pattern = quoted(rf"(?s)^.*?(?<!\d)(?<!\d[-/.:]){pattern}(?!\d|[-/.:]\d).*")
    group_refs = " ".join(
        f"${field_order.index(field) + 1}" if field in field_order else ""
        for field in "ymd"
    )
    return f"WHEN _text RLIKE {full_pattern} THEN regexp_replace(_text, {full_pattern}, '{method} {field_order} {group_refs}')"


def _make_date_sql(year_text: str, month: str, day: str) -> str:
    """Build a SQL date expression from its parts. A two-digit or missing year is inferred from the arrival date."""

    def build_date(year: str) -> str:
        return f"try_cast(concat({year}, '-', {month}, '-', {day}) AS date)"

    is_future = f"{month} * 100 + {day} > month(_tomorrow) * 100 + day(_tomorrow)"
    four_digit_year = f"year(_tomorrow) + 1 - pmod(year(_tomorrow) + 1 - try_cast({year_text} AS int), 100)"
    return f"""CASE length({year_text})
        WHEN 4 THEN {build_date(year_text)}
        WHEN 2 THEN {build_date(four_digit_year)}
        WHEN 0 THEN {build_date(f"year(_tomorrow) - int({is_future})")} END"""


def recover_free_text_dates(feed: DataFrame) -> DataFrame:
    """Recover dates from text that ``standardize_date`` cannot parse. Returns one row per unparseable record.

    ``method`` indicates how ``recovered_date`` was derived:

    - 'embedded_date': a full date somewhere in the text, as in 'sold on April 2nd, 2023 at the counter';
    - 'two_digit_year': uses the latest century that puts the sale no later than the year after its arrival;
    - 'month_only': 'April 2023' resolves to the first of the month, and ``precision`` is 'month' instead of 'day';
    - 'year_from_arrival': 'April 2' is its latest occurrence up to the day after arrival, to allow for time zones;
    - 'none': no pattern matched, or the match is not a valid date.

    ``ambiguous`` flags values that give different dates when parsed month-first, day-first or year-first. Most sales
    arrive promptly, so the latest candidate in the year before arrival is chosen, or else the one closest to arrival.
    The result does not depend on the job's run date.
    """
    unparseable = feed.filter(
        col("date").isNotNull() & standardize_date("date").isNull()
    )
    return _with_recovery_struct(unparseable, "date").select(
        "record_id", "date", "_recovery.*"
    )


def with_recovered_dates(records: DataFrame) -> DataFrame:
    """Fill null ``date_std`` values in prepared records using the same rules as ``recover_free_text_dates``.

    ``date_source`` is 'standard' if the date was already parsed, and the recovery method otherwise.
    """
    return with_sql_columns(
        _with_recovery_struct(records, "if(date_std IS NULL, date, NULL)"),
        date_std="coalesce(date_std, _recovery.recovered_date)",
        date_source="if(date_std IS NULL, _recovery.method, 'standard')",
    ).drop("_recovery")


def _with_recovery_struct(df: DataFrame, text_expr: str) -> DataFrame:
    def evaluate_once(input_df: DataFrame, name: str, expr: str) -> DataFrame:
        """Add a column via a generator so that Spark does not inline its expression into every downstream use."""
        return input_df.selectExpr("*", f"explode(array({expr})) AS {name}")

    match_expr = f"CASE {' '.join(_pattern_branch_sql(*rule) for rule in _RECOVERY_PATTERNS)} END"
    matched = evaluate_once(
        with_sql_columns(df, _text=f"lower({text_expr})"),
        "_found",
        f"split({match_expr}, ' ')",
    )
    match_fields = (
        f"_found[{index}] AS {name}"
        for index, name in enumerate(("method", "fields", *"ymd"))
    )
    month_names = ", ".join(quoted(name[:3]) for name in MONTH_NAMES)
    parsed = with_sql_columns(
        with_sql_columns(
            matched,
            _clue=struct_of(match_fields),
            _tomorrow="cast(received_at AS date) + 1",
        ),
        _month=f"if(_clue.m < 'a', try_cast(_clue.m AS int), array_position(array({month_names}), left(_clue.m, 3)))",
        _day="if(_clue.d = '', 1, try_cast(_clue.d AS int))",
        _last="try_cast(_clue.y AS int)",
        _numeric="_clue.fields = 'mdy' AND _clue.m < 'a'",
    )
    as_matched = _make_date_sql("_clue.y", "_month", "_day")
    day_first = (
        f"CASE WHEN _numeric THEN {_make_date_sql('_clue.y', '_day', '_month')} END"
    )
    year_first = f"""CASE WHEN _clue.method != 'two_digit_year' OR contains(_text, concat("'", _clue.y)) THEN NULL
                          WHEN _numeric THEN {_make_date_sql("_clue.m", "_day", "_last")}
                          WHEN _clue.fields = 'dmy' THEN {_make_date_sql("_clue.d", "_month", "_last")} END"""
    with_candidates = evaluate_once(
        parsed,
        "_days",
        f"if(_found IS NULL, NULL, array({as_matched}, {day_first}, {year_first}))",
    )
    candidates = [f"_days[{index}]" for index in range(3)]
    recent_dates = ", ".join(
        f"if({day} BETWEEN _tomorrow - 366 AND _tomorrow, {day}, NULL)"
        for day in candidates
    )
    date_diffs = ", ".join(
        f"nvl2({day}, struct(abs(datediff({day}, _tomorrow)), {day} AS day), NULL)"
        for day in candidates
    )
    resolved = with_sql_columns(
        with_candidates,
        _chosen=f"coalesce(greatest({recent_dates}), least({date_diffs}).day)",
    )
    recovery_struct = f"""struct(
        _chosen AS recovered_date,
        if(_chosen IS NULL, 'none', _clue.method) AS method,
        CASE WHEN _chosen IS NOT NULL THEN if(_clue.d = '', 'month', 'day') END AS precision,
        coalesce(array_min(_days) != array_max(_days), false) AS ambiguous)"""
    return evaluate_once(resolved, "_recovery", recovery_struct).select(
        *df.columns, "_recovery"
    )
