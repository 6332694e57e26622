"""Test whitespace trimming and number, date and flag parsing. The malformed inputs are synthetic."""

import sys
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tendermill.functions import notation
from tendermill.functions.amounts import extreme_amount_reason
from tendermill.functions.text import (
    WHITE_SPACE,
    normalize_name,
    null_if_missing,
    trim_whitespace,
)

INFINITY = float("inf")


def assert_parses(spark, expression, expected: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", expression).collect()) == expected


def test_whitespace_constant_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }


def test_trim_whitespace_matches_python_strip(spark):
    boundary_chars = [*map(chr, range(0x200)), *WHITE_SPACE, "\u200b", "\ufeff", "😀"]
    templates = ("{0}", "{0}a b", "a b{0}", "{0} a{0}")
    texts = [
        "",
        *(template.format(c) for c in boundary_chars for template in templates),
    ]
    assert_parses(
        spark,
        trim_whitespace("text"),
        {text: text.strip() for text in texts} | {None: None},
    )


def test_null_markers_require_exact_match(spark):
    non_markers = ["na", "NONE", " NA", " ", "0"]
    null_markers = ["", "NA", "n/a", "#N/A N/A", "-1.#QNAN", None]
    assert_parses(
        spark,
        null_if_missing("text"),
        dict(zip(non_markers, non_markers)) | dict.fromkeys(null_markers),
    )


def test_parses_numbers(spark):
    valid = {
        "12": 12.0,
        "+5.": 5.0,
        "-.5": -0.5,
        "1E3": 1000.0,
        "1e-2": 0.01,
        "1e999": INFINITY,
    }
    infinite = {"inf": INFINITY, "+INF": INFINITY, "-Infinity": -INFINITY}
    invalid = [
        "1,000",
        "45d",
        "2f",
        "0x1p3",
        "NaN",
        "1e",
        ".",
        "",
        " 1",
        "1\n",
        "١",
        None,
    ]
    assert_parses(
        spark, notation.number("text"), valid | infinite | dict.fromkeys(invalid)
    )


def test_round_to_cents_uses_exact_decimal_value(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "0.005": "0.01",
        "1.2345e2": "123.45",
        "99999999999.999": "100000000000.00",
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0.00",
        "0e999": "0.00",
        "1e16": None,
        "inf": None,
        "45d": None,
    }
    rounded_amount = notation.round_to_cents("text", notation.number("text"))
    assert_parses(
        spark,
        rounded_amount,
        {text: value and Decimal(value) for text, value in expected.items()},
    )


def test_parses_integers(spark):
    valid = {
        "10": 10,
        "0010": 10,
        "10.0": 10,
        "+10.": 10,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = ["10.5", "1e1", ".0", str(2**63), "s/c", " 1", "", None]
    assert_parses(spark, notation.parse_integer("text"), valid | dict.fromkeys(invalid))


def test_parses_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-06-30 23:59:59": date(2024, 6, 30),
        "0001-01-01": date.min,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024",
        "2024-06-30 24:00:00",
        "2024-06-30T10:00:00",
        "30/06/2024",
        "",
        None,
    ]
    assert_parses(spark, notation.date("text"), valid | dict.fromkeys(invalid))


def test_date_parsing_falls_back_to_other_formats(spark):
    expected = {
        "30/06/2024": date(2024, 6, 30),
        "2024-06-01": date(2024, 6, 1),
        "31/06/2024": None,
    }
    assert_parses(spark, notation.date("text", ["dd/MM/yyyy"]), expected)


def test_parses_flags(spark):
    true_values = ["SI", "si", "Sí", "SÍ", "sÍ"]
    false_values = ["NO", "no", "nO"]
    invalid = ["S", "true", "SI\u0301", "", None]
    expected = (
        dict.fromkeys(true_values, True)
        | dict.fromkeys(false_values, False)
        | dict.fromkeys(invalid)
    )
    assert_parses(spark, notation.flag("text"), expected)


def test_saved_flags_round_trip(spark):
    flags_df = spark.createDataFrame([(True,), (False,), (None,)], "flag boolean")
    formatted_df = flags_df.withColumn("text", notation.format_flag("flag"))
    assert formatted_df.where(
        ~F.col("flag").eqNullSafe(notation.parse_saved_flag("text"))
    ).isEmpty()


def test_normalize_name_standardizes_case_and_whitespace_but_keeps_accents(spark):
    expected = {
        " zona\xa0\t franca\n": "ZONA FRANCA",
        "Alcaldía": "ALCALDÍA",
        "\u2003": "",
    }
    assert_parses(spark, normalize_name("text"), expected)


def test_extreme_amount_reason_includes_limit():
    assert extreme_amount_reason(1e11) == "Extreme amount (>=100B)"
    assert extreme_amount_reason(2_500_000) == "Extreme amount (>=2500000)"
