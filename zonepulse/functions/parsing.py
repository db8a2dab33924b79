"""Strict number and timestamp parsers. Malformed input returns null instead of raising an error.

Spark's built-in casts are too permissive for raw feeds: they parse '3f' as 3 and '2024' as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.columns import ColumnOrName, as_column

_SHORT_DECIMAL = r"[-.0-9]{1,20}"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9](?:\.[0-9]+)?"

# Doubles represent every integer below this limit exactly, so distinct zone ids cannot collide.
_ZONE_ID_LIMIT = 1e15


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    return F.when(_matches(text, pattern), text.try_cast("timestamp_ntz"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal with optional padding, sign, fraction and exponent."""
    text = as_column(text)
    number = text.try_cast("double")
    # Fast path: nearly all values are short plain decimals, which need no second cast to check for overflow.
    return F.when(_matches(text, _SHORT_DECIMAL), number).when(
        _matches(text, f" *{_DECIMAL} *"), finite_or_null(number)
    )


def zone_id(number: ColumnOrName) -> Column:
    """Truncate a floating-point zone id, such as 7.0, to a bigint. Out-of-range values become null."""
    number = as_column(number)
    return F.when(F.abs(number) < _ZONE_ID_LIMIT, number).try_cast("bigint")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS` with a space or `T` separator, allowing padding and fractional seconds."""
    return _parse_timestamp_if_matches(
        F.trim(text), f"{_DATE}[ T]{_HOUR_MINUTE}{_SECONDS}"
    )


def parse_local_minute(text: ColumnOrName) -> Column:
    """Parse exactly `YYYY-MM-DDTHH:MM`, the weather service's local time format."""
    return _parse_timestamp_if_matches(as_column(text), f"{_DATE}T{_HOUR_MINUTE}")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with seconds and either `Z` or an offset, and convert it to UTC."""
    pattern = rf"\A({_DATE}T{_HOUR_MINUTE}{_SECONDS})(?:Z|([+-]{_HOUR_MINUTE}))\z"
    local_ts = F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, pattern, 2)
    return F.when(offset == "", local_ts).otherwise(
        local_ts - offset.try_cast("interval hour to minute")
    )
