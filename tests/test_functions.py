"""Tests for the date, number and ID functions. The malformed values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import configured, make_df, make_text_df, values
from tillhouse.functions.amounts import line_total, to_price, to_quantity
from tillhouse.functions.dates import DATE_FORMATS, standardize_date, was_reformatted
from tillhouse.functions.identifiers import (
    content_digest,
    format_id,
    extract_transaction_number,
)
from tillhouse.functions.sql import quoted


def evaluate(spark, column, inputs) -> dict:
    return dict(values(make_text_df(spark, inputs).select("text", column)))


DATES = {
    "2023-01-15": date(2023, 1, 15),
    "2023-01-31T23:30:00-05:00": date(2023, 1, 31),
    "\x0b 2023/1/5\t\n": date(2023, 1, 5),
    "2023 01 15": date(2023, 1, 15),
    "20230115 7:05": date(2023, 1, 15),
    "05/03/2023": date(2023, 5, 3),
    "15/01/2023": date(2023, 1, 15),
    "12-30-2011": date(2011, 12, 30),
    "sEpTeMbEr 9, 2023": date(2023, 9, 9),
    "1 OCT 2023": date(2023, 10, 1),
    "10/10/1582": date(1582, 10, 10),
    "1/1/1000": date(1000, 1, 1),
    "2/29/2024": date(2024, 2, 29),
    "20 23-07-22T10:00:00Z": date(2023, 7, 22),
    "5 3 2023": date(2023, 5, 3),
    "2/29/1900": None,
    "2023-02-30": None,
    "13/13/2023": None,
    "2023-01/15": None,
    "0999-01-01": None,
    "Sept 9, 2023": None,
    "２０２３-01-15": None,
    "2023-01-15T": None,
    "01/05/23": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_standardize_date_ignores_session_time_zone(spark, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, standardize_date("text"), DATES) == DATES


def reference_parse_date(text: str) -> date | None:
    date_part = re.sub(r"(?s)[T ]\d{1,2}:\d\d.*", "", text.strip())
    repaired = "-".join(
        re.split(r"\s+", re.sub(r"(\d\d)\s+(\d\d[-/\s])", r"\1\2", date_part))
    )
    formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y %m %d",
        "%Y%m%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%m-%d-%Y",
        "%d-%m-%Y",
    ]
    formats += ["%B %d, %Y", "%b %d, %Y", "%d %B %Y", "%d %b %Y"]
    for candidate in (date_part, repaired):
        for fmt in formats:
            digits = r"\d\d" if fmt == "%Y%m%d" else r"\d\d?"
            pattern = (
                re.sub("%[bB]", "[A-Za-z]+", fmt)
                .replace("%Y", r"[1-9]\d{3}")
                .replace("%m", digits)
            )
            if re.fullmatch(pattern.replace("%d", digits), candidate):
                try:
                    return datetime.strptime(candidate, fmt).date()
                except ValueError:
                    continue
    return None


def test_standardize_date_matches_reference_parser_on_fuzzed_input(spark):
    rng = random.Random(5)
    valid_inputs = [text for text, parsed in DATES.items() if parsed]
    fuzzed_inputs = set()
    while len(fuzzed_inputs) < 6000:
        chars = list(rng.choice(valid_inputs))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", *"0123 9-/ \tT:,"])
        fuzzed_inputs.add("".join(chars))
    expected = {text: reference_parse_date(text) for text in fuzzed_inputs}
    assert sum(parsed is not None for parsed in expected.values()) > 500
    assert evaluate(spark, standardize_date("text"), fuzzed_inputs) == expected


def test_standardize_date_supports_custom_formats(spark):
    actual = evaluate(
        spark,
        standardize_date("text", (*DATE_FORMATS, "d.M.yyyy")),
        ["5.3.2023", "5x3x2023"],
    )
    assert actual == {"5.3.2023": date(2023, 3, 5), "5x3x2023": None}
    with pytest.raises(ValueError, match="one year, one month and one day"):
        standardize_date("text", ["yyyy-M"])


def test_was_reformatted_is_false_only_for_valid_iso_dates(spark):
    expected = {
        "2023-01-15": False,
        "2023-01-15T00:00:00Z": True,
        "2023/01/15": True,
        "2023-02-30": True,
        None: True,
    }
    parsed_df = make_text_df(spark, expected).withColumn(
        "day", standardize_date("text")
    )
    assert (
        dict(values(parsed_df.select("text", was_reformatted("text", "day"))))
        == expected
    )


def test_to_price_parses_decimals_and_returns_null_for_invalid_input(spark):
    valid = {
        " 9.50 ": "9.5",
        "950e-2": "9.5",
        "+.5": "0.5",
        "7.": "7",
        "0.0000005": "0.000001",
        "-5E-7": "-0.000001",
        "4.9e-7": "0",
        "1e-999999999": "0",
        "0e99999999999": "0",
        "999999999999.9999994": "999999999999.999999",
        "0" * 60 + "1." + "3" * 60: "1.333333",
    }
    invalid = [
        "999999999999.9999995",
        "1e12",
        "1e999999999",
        "9" * 60,
        "NaN",
        "Infinity",
        "$9",
        "9,5",
    ]
    invalid += ["1d", "\t1", "1\n", ".", "e5", "1e", "0x10", "１", "", None]
    expected = {
        **{text: Decimal(number) for text, number in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate(spark, to_price("text"), expected) == expected


def test_to_quantity_accepts_only_64_bit_integers(spark):
    valid = {
        "2": 2,
        "-2.00": -2,
        " +3 ": 3,
        "1.5e1": 15,
        "1200e-2": 12,
        "10.0E-1": 1,
        "-0.0": 0,
        "0e-9": 0,
    }
    valid |= {"100.": 100, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [
        "2.5",
        "1250e-2",
        "1e-999999999",
        "1e999999999",
        str(2**63),
        "2." + "0" * 50 + "1",
        "a dozen",
        "",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, to_quantity("text"), expected) == expected


def test_line_total_is_exact_at_max_magnitude(spark):
    total = (
        spark.range(1)
        .select(line_total(f"{-(2**63)}L", "999999999999.999999"))
        .first()[0]
    )
    assert total == Decimal(f"{-(2**63) * (10**18 - 1)}e-6")


def test_ids_are_formatted_and_parsed_without_truncation(spark):
    assert evaluate(spark, format_id("T", "text"), ["6", "1000"]) == {
        "6": "T006",
        "1000": "T1000",
    }
    expected = {"T007": 7, "t7": None, "T7\n": None, "T": None, "T" + "1" * 19: None}
    assert evaluate(spark, extract_transaction_number("text"), expected) == expected


def test_content_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        ('x","b":"', None),
        (None, None),
    ]
    df = make_df(
        spark, {"a": "string", "b": "string"}, ({"a": a, "b": b} for a, b in pairs * 2)
    )
    assert df.select(content_digest(["a", "b"])).distinct().count() == len(pairs)


def test_quoted_literal_round_trips_through_spark_sql(spark):
    text = "it's a \\ ${spark.app.name} \\n % \n"
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
