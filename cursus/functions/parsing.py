"""Strict parsers for text and JSON values. Each returns null for malformed input.

Spark's casts are too lenient for dates (`2025` passes) and too strict for integers (`4.0` fails), so
values are validated with a regex and the cast is used only for conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    lit,
    replace,
    schema_of_variant,
    substring_index,
    when,
)

from cursus.functions.text import strip

INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:_[0-9]++)*+(?:\.0++)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:T00:00:00)?\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer from text such as ` 4 `, `+4`, `04`, `4.0` or `1_000`."""
    stripped = strip(text)
    digits = replace(substring_index(stripped, ".", 1), lit("_"))
    return when(stripped.rlike(INTEGER_PATTERN), digits.try_cast("bigint"))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date from `YYYY-MM-DD`, optionally followed by `T00:00:00`."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def json_is_null(value: Column) -> Column:
    """Return true for a missing field or a JSON null."""
    return value.isNull() | is_variant_null(value)


def json_text(value: Column) -> Column:
    """Return a JSON string unchanged, or null for other types such as numbers and nested values."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_date(value: Column) -> Column:
    """Parse a date from a JSON string."""
    return to_date(value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Parse an integer from a whole JSON number or an integer string."""
    text = value.try_cast("string")
    is_integral_float = _is_float(value) & (value.try_cast("double") % 1 == 0)
    return (
        when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
        .when(is_integral_float, text.try_cast("decimal(19,0)").try_cast("bigint"))
        .otherwise(to_integer(text))
    )


def json_decimal_text(value: Column) -> Column:
    """Return a JSON number or numeric string as text, so that casting it to decimal is exact."""
    text = value.try_cast("string")
    return when(text.rlike(DECIMAL_PATTERN) | _is_float(value), text)


def _is_float(value: Column) -> Column:
    """Check for a DOUBLE. Spark reads JSON numbers as exact decimals unless they have an exponent or over 38 digits."""
    return schema_of_variant(value) == "DOUBLE"
