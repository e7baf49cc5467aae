"""Number and date parsing for untrusted text. Invalid values return null instead of raising."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_INTEGER_PATTERN = rf"\A[+-]?{_DIGITS_PATTERN}\z"
_DECIMAL_PATTERN = rf"\A[+-]?(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?\z"
_SECONDS_PER_DAY = 86_400


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, optionally separated by single underscores."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.replace(text, F.lit("_")).try_cast("bigint")
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a finite 32-bit float."""
    number = F.replace(text, F.lit("_")).try_cast("double").try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def is_usable_price(price: Column) -> Column:
    """Check that a price is finite and positive. NaN fails because Spark orders it above infinity."""
    return (price > 0) & (price < float("inf"))


def parse_date(text: Column, date_format: str) -> Column:
    """Parse a date, returning null for invalid dates such as 31 April or any date in year 0."""
    return let(
        F.try_to_date(text, date_format), lambda date: F.when(F.year(date) > 0, date)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
