"""Parse numbers, timestamps and booleans from exported strings.

Surrounding spaces are ignored. Null, blank and `NaN` values are *missing*. Any other value that
does not match its column's format, or overflows its type, is *malformed*. Both parse to null, but
only malformed values need reporting. Spark's built-in casts are too permissive (`1e3`, `+4`,
`2023-1`), so every value is validated against a regex first.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from starmart import schemas

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_INTEGER_PATTERN = r"-?[0-9]+(\.0+)?"
_TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_BOOLEAN_PATTERN = r"(True|False)"


def is_missing(text: Column) -> Column:
    return text.isNull() | F.trim(text).isin("", "NaN")


@dataclass(frozen=True)
class TextFormat:
    """The expected string format of a data type in an export."""

    pattern: str
    dtype: DataType

    def parse(self, text: Column) -> Column:
        """Parse `text`, rounding decimals half away from zero; null if missing or malformed."""
        value = F.trim(text)
        matches = value.rlike(rf"\A{self.pattern}\z")
        if self.dtype == LongType():
            value = F.substring_index(value, ".", 1)
        return F.when(matches, value.try_cast(self.dtype))

    def is_malformed(self, text: Column) -> Column:
        return self.parse(text).isNull() & ~is_missing(text)


MONEY_FORMAT = TextFormat(_NUMBER_PATTERN, schemas.MONEY)
AMOUNT_FORMAT = TextFormat(_NUMBER_PATTERN, schemas.AMOUNT)
RATE_FORMAT = TextFormat(_NUMBER_PATTERN, schemas.RATE)
NUMBER_FORMAT = TextFormat(_NUMBER_PATTERN, DoubleType())
INTEGER = TextFormat(_INTEGER_PATTERN, LongType())
TIME_FORMAT = TextFormat(_TIME_PATTERN, TimestampNTZType())
BOOLEAN_FORMAT = TextFormat(_BOOLEAN_PATTERN, BooleanType())


def clean_integer(value: Column) -> Column:
    """Parse an integer that may have been exported as a float: `2.0` is 2, `10.05` is null."""
    return INTEGER.parse(value.cast("string"))


def parse_timestamp(value: Column) -> Column:
    """Parse a date with an optional time as a timestamp without time zone; null if invalid."""
    return TIME_FORMAT.parse(value.cast("string"))


def cast_strict(value: Column, dtype: DataType) -> Column:
    """Cast a string or float to `dtype`. Missing values become null; invalid values raise."""
    text = value.cast("string")
    parsers = {LongType(): clean_integer, TimestampNTZType(): parse_timestamp}
    converted = parsers[dtype](text) if dtype in parsers else text.try_cast(dtype)
    cast_error = F.raise_error(F.concat(F.lit(f"Not a {dtype.simpleString()}: "), text))
    return F.when(~is_missing(text), F.coalesce(converted, cast_error))
