"""Strict parsers for the text fields of a report. Malformed input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from closequarters.functions.columns import as_column, reusable

# Report timestamps use the format dd/MM/yyyy HH:mm:ss.
_REPORT_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"
# Capture groups: integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"\A *[+-]?(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d+))? *\z"
_NUMBER_CHARACTERS_PATTERN = r"\A[\d .eE+-]++\z"
_PLAIN_DIGITS_PATTERN = r"\A\d{1,18}\z"


@reusable
def report_time(text: Column | str) -> Column:
    """Parse a report time as a UTC timestamp."""
    text = as_column(text)
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    iso = F.concat(F.concat_ws("-", year, month, day), F.substring(text, 11, 9))
    # Casting an ISO string without a time zone is several times faster than parsing a pattern or a zone per row.
    timestamp_ntz = F.when(text.rlike(_REPORT_TIME_PATTERN), iso).try_cast(
        "timestamp_ntz"
    )
    return F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))


@reusable
def decimal_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double. A plain cast would also accept 'NaN', 'inf', '12f' and hexadecimal."""
    text = as_column(text)
    number = F.when(text.rlike(_NUMBER_CHARACTERS_PATTERN), text).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return F.nanvl(number % math.inf, F.lit(None))


@reusable
def whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer from decimal or scientific notation, such as '281000001.0' or '2.81e8'."""
    text = as_column(text)
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(
        F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    )
    integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    return (
        F.when(text.rlike(_PLAIN_DIGITS_PATTERN), text.cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= integer_digits,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )
