"""Parse records from semicolon-delimited file contents, resolving columns by each file's own header.

Spark's CSV reader resolves columns by position, uses one header for all files and does not number records.
Splitting with two regular expressions inside the JVM addresses all three limitations in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from cursus.sources.chunks import explode_records

SEPARATOR = ";"
QUOTE = '"'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Atomic groups and possessive quantifiers prevent backtracking, so long inputs cannot overflow the stack.
_FIELD_PATTERN = rf'(?>(?:"[^"]*")*+[^{SEPARATOR}\r\n]*)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:{SEPARATOR}{_FIELD_PATTERN})*+"


def csv_entries(
    files: DataFrame, key_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per CSV record, or a placeholder row with a null `record_no` for a file with no records.

    Each row has the file-level columns plus `readable`, `record_no` (the header is 1 and empty lines are
    not numbered), `nb_header_fields`, `nb_fields` and the raw text of `columns`. A column is null if it
    is missing from the header or the record has too few fields to include it.
    """
    body = col("body")
    text = when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    file_columns = [
        *(column for column in files.columns if column != "body"),
        "readable",
    ]
    split_files = (
        files.withColumns(
            {
                "readable": body.isNotNull(),
                "lines": regexp_extract_all(text, lit(_RECORD_PATTERN), 0),
            }
        )
        .withColumn("header", transform(_split_fields(get("lines", 0)), _unquote))
        .select(
            *file_columns,
            array_size("header").alias("nb_header_fields"),
            array(
                *(array_position("header", name).cast("int") - 1 for name in columns)
            ).alias("places"),
            F.slice("lines", 2, array_size("lines")).alias("records"),
        )
    )
    return (
        explode_records(split_files, key_columns)
        .withColumn("fields", _split_fields(col("record")))
        .select(
            *file_columns,
            when(col("position") > 0, col("position") + 1).alias("record_no"),
            "nb_header_fields",
            array_size("fields").alias("nb_fields"),
            *(
                _unquote(get("fields", get("places", index))).alias(name)
                for index, name in enumerate(columns)
            ),
        )
    )


def _split_fields(line: Column) -> Column:
    quote_aware = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(f"({_FIELD_PATTERN}){SEPARATOR}"), 1
    )
    return when(line.contains(QUOTE), quote_aware).otherwise(split(line, SEPARATOR))


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith(QUOTE) & field.endswith(QUOTE)
    return when(is_quoted, replace(unquoted, lit(QUOTE * 2), lit(QUOTE))).otherwise(
        field
    )
