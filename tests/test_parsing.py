"""Tests that raw strings parse to typed values, or to null if malformed. The malformed inputs are synthetic."""

import math
import random
import re
from datetime import datetime
from fractions import Fraction

import pytest

from closequarters.functions.text import decimal_number, report_time, whole_number
from tests.comparison import to_records
from tests.fleet import (
    ALDER,
    timestamp_at,
    make_dataframe,
    make_report,
    make_parsed_reports,
)

NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def read(spark, parser, texts):
    df = make_dataframe(spark, [(text,) for text in texts], "text string").repartition(
        1
    )
    return {
        row["text"]: row["value"]
        for row in to_records(df.withColumn("value", parser("text")))
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_report_time_parses_strict_format_as_utc(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "01/12/2021 00:00:00": datetime(2021, 12, 1),
        "29/02/2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        # In the session time zone, the first of these falls in a DST gap and the second in a DST overlap.
        "14/03/2021 02:30:00": datetime(2021, 3, 14, 2, 30),
        "07/11/2021 01:30:00": datetime(2021, 11, 7, 1, 30),
        "31/12/1969 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid = [
        None,
        "",
        "junk",
        "29/02/2021 00:00:00",
        "01/13/2021 00:00:00",
        "01/12/2021 24:00:00",
        "01/12/2021 23:59:60",
        "1/12/2021 00:00:00",
        "01/12/21 00:00:00",
        "2021-12-01 00:00:00",
        "01/12/2021",
        " 01/12/2021 00:00:00",
        "01/12/2021 00:00:00\n",
        "01/12/2021 00:00:00.5",
        "01/12/2021 00:00:00Z",
    ]
    assert read(spark, report_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_decimal_number_accepts_only_finite_decimal_literals(spark):
    valid = {
        "55.225": 55.225,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.25E2": 125.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "55,2",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "12f",
        "3d",
        "0x1p3",
        "\t5",
        "5\n",
        "٥",
    ]
    assert read(spark, decimal_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_whole_number_accepts_integers_in_any_decimal_notation(spark):
    valid = {
        "281000001": 281000001,
        "281000001.0": 281000001,
        " 2.81e8 ": 281000000,
        "0042": 42,
        "-0.0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.000": 2**53 + 1,
    }
    invalid = [
        None,
        "",
        "Unknown",
        "281000001.5",
        "281000001.00000000001",
        "9223372036854775808",
        "1e400",
        "1_000",
    ]
    assert read(spark, whole_number, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_number_parsers_match_exact_arithmetic_on_random_input(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0001259..eE+- f", k=rng.randint(1, 6)))
        for _ in range(6000)
    }
    numbers = {
        text: Fraction(text.strip()) for text in texts if NUMBER_PATTERN.fullmatch(text)
    }
    decimals = {text: float(text) for text in numbers if math.isfinite(float(text))}
    integers = {
        text: value
        for text, value in numbers.items()
        if value.is_integer() and abs(value) < 2**63
    }
    assert read(spark, decimal_number, texts) == dict.fromkeys(texts) | decimals
    assert read(spark, whole_number, texts) == dict.fromkeys(texts) | integers


def test_lowercases_status_trims_name_and_preserves_other_fields(spark):
    report = make_report(
        ALDER,
        5,
        nav_status=" At ANCHOR ",
        vessel_name="  Ørn@\u00a0 ",
        ship_type=" TUG",
        length_m="20",
    )
    parsed, blank = to_records(make_parsed_reports(spark, [report, {}]))
    assert parsed == {
        "event_time": timestamp_at(5),
        "mobile_type": "Class A",
        "mmsi": ALDER,
        "lat": 55.225,
        "lon": 14.245,
        "nav_status": " at anchor ",
        "sog": 10.0,
        "cog": 0.0,
        "name": "Ørn@\u00a0",
        "ship_type": " TUG",
        "length_m": 20.0,
        "width_m": None,
    }
    assert blank == dict.fromkeys(parsed) | {"nav_status": "", "name": ""}
