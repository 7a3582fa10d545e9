"""Lenient parsers for dates and numbers stored as strings. Invalid values yield null or a default, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetload.functions.columns import ColumnOrName, as_column
from vetload.functions.text import WHITE_SPACE

# Rows whose year or month cannot be parsed are reported under January 2023.
DEFAULT_YEAR = 2023
DEFAULT_MONTH = 1
# Time zone suffixes that exports append to a timestamp after a space, in order of precedence.
ZONE_MARKERS = ("-03", "+00", "GMT")
CURRENCY_SYMBOL = "R$"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"Z|GMT|[+-]\d\d(?::\d\d)?"
_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}|(?= *\z)))(?: ?(?:{_ZONE_PATTERN}))? *\z"
_DAY_FIRST_DATE_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\z"

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\A\s*({_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?)\s*\z"
# Limit exponents to four digits: longer ones overflow or round to zero, and rescaling them would take minutes.
_AMOUNT_PATTERN = rf"\A[{WHITE_SPACE}]*({_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?)[{WHITE_SPACE}]*\z"
_INTEGER_PART_PATTERN = r"\A\s*([+-]?\d++)(?:\.\d*+)?\s*\z"
_INTEGER_PATTERN = r"\A *([+-]?\d+) *\z"


def read_time(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any time zone suffix.

    Pass a Spark datetime ``pattern`` to parse other formats.
    """
    if pattern:
        is_parsable = F.isnotnull(F.try_to_timestamp(text, F.lit(pattern)))
        return F.to_timestamp_ntz(F.when(is_parsable, as_column(text)), F.lit(pattern))
    return _extract_or_null(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def read_day(text: ColumnOrName) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format."""
    iso_date = F.concat(
        F.substring(text, 7, 4), F.substring(text, 3, 4), F.substring(text, 1, 2)
    )
    return F.when(as_column(text).rlike(_DAY_FIRST_DATE_PATTERN), iso_date).try_cast(
        "date"
    )


def starts_with_timestamp(text: ColumnOrName) -> Column:
    """Check whether ``text`` starts with an ISO date and time."""
    return as_column(text).rlike(rf"\A *{_DATE_PATTERN}[ T]{_TIME_PATTERN}")


def zone_marker(text: ColumnOrName) -> Column:
    """Return the first of ``ZONE_MARKERS`` that appears after a space in ``text``, or null if none does."""
    return F.coalesce(
        *(
            F.when(F.contains(text, F.lit(f" {marker}")), marker)
            for marker in ZONE_MARKERS
        )
    )


def without_zone(text: ColumnOrName) -> Column:
    """Strip the time zone marker, if any, and everything after it from ``text``."""
    stripped = F.call_function(
        "substring_index", text, F.concat(F.lit(" "), zone_marker(text)), F.lit(1)
    )
    return F.coalesce(stripped, text)


def year_by_position(text: ColumnOrName) -> Column:
    """Extract the year from characters 1 to 4 of a possibly malformed date string."""
    year = F.when(
        F.length(text) >= 4, _extract_or_null(F.substring(text, 1, 4), _INTEGER_PATTERN)
    )
    return F.coalesce(year.cast("int"), F.lit(DEFAULT_YEAR))


def month_by_position(text: ColumnOrName) -> Column:
    """Extract the month from characters 6 and 7 if they follow a hyphen. The range is not validated."""
    has_month = (F.length(text) >= 7) & (F.substring(text, 5, 1) == "-")
    month = F.when(
        has_month, _extract_or_null(F.substring(text, 6, 2), _INTEGER_PATTERN)
    )
    return F.coalesce(month.cast("int"), F.lit(DEFAULT_MONTH))


def parse_truncated_int(value: ColumnOrName, default: int) -> Column:
    """Truncate a number such as ``2024.0`` toward zero. Return ``default`` if it is invalid or overflows 32 bits."""
    text = as_column(value).cast("string")
    integer_part = _extract_or_null(text, _INTEGER_PART_PATTERN).try_cast("int")
    # Fallback for rare values with an exponent or no integer part. Magnitudes below 1 skip a slow decimal conversion.
    number = _extract_or_null(text, _NUMBER_PATTERN)
    decimal_value = (
        F.when(F.abs(number.cast("double")) < 1, "0")
        .otherwise(number)
        .try_cast("decimal(38,27)")
    )
    return F.coalesce(integer_part, decimal_value.try_cast("int"), F.lit(default))


def read_money(text: ColumnOrName, thousands: bool = False) -> Column:
    """Parse an amount such as ``R$ 12,50`` or ``7.25``, returning 0 if it is invalid.

    ``R$ 1.234,56`` requires ``thousands``, which treats dots as thousands separators in values that contain a comma.
    """
    text = as_column(text)
    if thousands:
        text = F.when(text.contains(","), F.replace(text, F.lit("."))).otherwise(text)
    normalized = F.replace(
        F.replace(text, F.lit(","), F.lit(".")), F.lit(CURRENCY_SYMBOL)
    )
    return F.coalesce(
        _extract_or_null(normalized, _AMOUNT_PATTERN).try_cast("decimal(19,4)"),
        F.lit(0),
    )


def _extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the first capture group, or null if there is no match. Nulls cast much faster than invalid strings."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
