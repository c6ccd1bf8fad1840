"""Parse JSON file contents into typed, validated records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from cursus.functions.parsing import json_is_null
from cursus.sources.chunks import explode_records

_END_SENTINEL = "end of body"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


@dataclass(frozen=True)
class JsonField:
    """A required field. `parse` returns null on a type mismatch, and `fit` returns null for an out-of-bounds value."""

    name: str
    parse: Callable[[Column], Column]
    fit: Callable[[Column], Column] = lambda value: value


def parse_arrays(files: DataFrame, record_type: str) -> DataFrame:
    """Replace `body` with its parsed `records`, or null unless it is a single JSON array.

    Elements of the wrong type become null.
    """
    items = _parse_body(
        "array<variant>", f'["{_END_SENTINEL}"]', lambda sentinel: get(sentinel, 0)
    )
    return files.withColumn("records", _cast_records(items, record_type)).drop("body")


def parse_envelopes(files: DataFrame, record_type: str, *fields: str) -> DataFrame:
    """Replace `body` with its `items`, as `records`, and the given top-level `fields`.

    All are null unless the body is a single JSON object.
    """
    body_type = f"struct<items: array<variant>, {', '.join(f'{name}: variant' for name in ('mark', *fields))}>"
    parsed = files.withColumn(
        "body",
        _parse_body(
            body_type,
            f'{{"mark":"{_END_SENTINEL}"}}',
            lambda sentinel: sentinel["mark"],
        ),
    )
    extra_columns = (col("body")[name].alias(name) for name in fields)
    return parsed.select(
        "*",
        _cast_records(col("body.items"), record_type).alias("records"),
        *extra_columns,
    ).drop("body")


def build_record_type(fields: Sequence[JsonField]) -> str:
    """Build a struct DDL string with only the listed fields, so that all others are pruned before any shuffle."""
    return f"struct<{', '.join(f'{field.name}: variant' for field in fields)}>"


def parse_json_entries(
    files: DataFrame, key_columns: Sequence[str], fields: Sequence[JsonField]
) -> DataFrame:
    """Return one row per element of `records`, or a placeholder row at position 0 for a file with no records.

    Each row has the file-level columns plus `readable`, `position`, one typed column per field (null
    if invalid), `valid`, and `faults`, which holds each field's error reason: missing, type or limit.
    """
    entries = explode_records(
        files.withColumn("readable", isnotnull("records")), key_columns
    )
    record = col("record")
    field_errors = (
        when(json_is_null(record[field.name]), "missing")
        .when(isnull(f"parsed_{field.name}"), "type")
        .when(isnull(field.name), "limit")
        .alias(field.name)
        for field in fields
    )
    is_valid = reduce(and_, (isnotnull(field.name) for field in fields))
    parsed_columns = {
        f"parsed_{field.name}": field.parse(record[field.name]) for field in fields
    }
    return (
        entries.withColumns(parsed_columns)
        .withColumns(
            {field.name: field.fit(col(f"parsed_{field.name}")) for field in fields}
        )
        .withColumns({"valid": is_valid, "faults": struct(*field_errors)})
        .drop("record", *parsed_columns)
    )


def list_validation_errors(entries: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per unreadable file or invalid field, with its location and error reason but not its value."""

    def build_error(field: str, reason: Column) -> Column:
        return struct(lit(field).alias("field"), reason.alias("reason"))

    field_errors = [
        build_error(name, col("faults")[name])
        for name in entries.schema["faults"].dataType.names
    ]
    errors = when(~col("readable"), array(build_error("body", lit("unreadable")))).when(
        is_invalid_record(), array(*field_errors)
    )
    return entries.select(*key_columns, "position", inline(errors)).filter(
        isnotnull("reason")
    )


def is_invalid_record() -> Column:
    """Return a predicate for invalid records, excluding the placeholder rows of files with no records."""
    return (col("position") > 0) & ~col("valid")


def _parse_body(
    body_type: str, sentinel_json: str, extract_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse `body` as `body_type`, returning null on failure.

    Each record is parsed as a separate variant, which preserves numeric precision. Spark's variant size limit
    therefore applies per record, not per file. Spark's parser ignores trailing content after the first value, so the
    body is parsed as the first element of an array and must be immediately followed by a sentinel.
    """

    def extract_valid_body(parsed: Column) -> Column:
        has_sentinel = (
            extract_sentinel(get(parsed["values"], 1)).try_cast("string")
            == _END_SENTINEL
        )
        return when(parsed["faulty"].isNull() & has_sentinel, get(parsed["values"], 0))

    wrapped = concat(lit('{"values":['), "body", lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        wrapped, f"values array<{body_type}>, faulty string", _STRICT_JSON
    )
    # Bind the result to a lambda argument so the JSON is parsed once, however many of its fields are accessed.
    return transform(array(parsed), extract_valid_body)[0]


def _cast_records(items: Column, record_type: str) -> Column:
    return items.try_cast(f"array<{record_type}>")
