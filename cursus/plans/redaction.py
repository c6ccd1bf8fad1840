"""Build redacted copies of the landed files that comply with the privacy policy and can still be loaded.

Records are redacted individually across the cluster, then regrouped by file. Each file is a single row, so group
size is bounded by file size. Removed values are never staged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    replace,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

from cursus.functions.domain import count_or_zero, is_plaintext_email
from cursus.model import FEEDBACK_FILES, TRAINEE_PAGES, Table
from cursus.operators.groups import union_all
from cursus.plans.api_load import mask_inactive_emails
from cursus.privacy.retention import apply_retention
from cursus.sources import feeds
from cursus.sources.csv_records import QUOTE, SEPARATOR
from cursus.sources.json_records import (
    is_invalid_record,
    parse_json_entries,
    parse_envelopes,
    build_record_type,
)
from cursus.sources.scratch import stage_all
from cursus.sources.warehouse import Warehouse

REDACTION_LOG = "redaction_log"
REDACTION_SUMMARY = "redacted_files"

PAGING_FIELDS = ("next_cursor", "count", "total")
LINE_END = "\r\n"


def redact(
    warehouse: Warehouse,
    responses: DataFrame,
    pages: DataFrame,
    exports: DataFrame,
    today: date,
) -> DataFrame:
    """Publish the redacted `trainee_pages` and `feedback_files`, and a log of what was dropped, as one step.

    Pages keep the allowed fields of valid records, with emails blanked unless the run lists the session as active.
    Invalid page records become null, so their run is still rejected. Exports keep the known columns of valid
    records, with retention applied. Unreadable files get a null body. Returns one row of counts per redacted file.
    """
    with warehouse.step("redact_landing_files") as step:
        page_entries, export_entries = stage_all(
            _redact_page_entries(pages, responses, today),
            _redact_export_entries(exports, today),
        )
        redacted_files = {
            TRAINEE_PAGES: _build_page_bodies(page_entries),
            FEEDBACK_FILES: _build_export_bodies(export_entries),
        }
        redacted_pages, redacted_exports = step.write_all(redacted_files)
        source_entries = union_all(
            _with_source_file(TRAINEE_PAGES, page_entries),
            _with_source_file(FEEDBACK_FILES, export_entries),
        )
        dropped = source_entries.dropna(subset="fault").select(
            "source", "run_id", "file", "position", "fault"
        )
        step.write(
            REDACTION_LOG, dropped, records_dropped=count_if(col("position") > 0)
        )
        output_entries = union_all(
            _with_source_file(
                TRAINEE_PAGES, feeds.parse_trainee_entries(redacted_pages)
            ),
            _with_source_file(
                FEEDBACK_FILES,
                feeds.parse_feedback_entries(redacted_exports).withColumnRenamed(
                    "stagiaire_email", "email"
                ),
            ),
        )
        return step.write(
            REDACTION_SUMMARY,
            _summarise_redaction(source_entries, output_entries),
            files=count("*"),
        )


def _redact_page_entries(
    pages: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Parse trainee pages into entries, each with its redacted JSON in `text` or its error in `fault`."""
    parsed = parse_envelopes(
        pages, build_record_type(feeds.TRAINEE_FIELDS), *PAGING_FIELDS
    )
    paging = when(isnotnull("records"), to_json(struct(*PAGING_FIELDS)))
    files = parsed.withColumn("paging", paging).drop(*PAGING_FIELDS)
    entries = parse_json_entries(files, TRAINEE_PAGES.key, feeds.TRAINEE_FIELDS)
    masked = mask_inactive_emails(
        entries, feeds.parse_session_entries(responses), today
    ).fillna({"email": ""})
    text = when(
        col("valid"), to_json(struct(*(field.name for field in feeds.TRAINEE_FIELDS)))
    )
    error = when(~col("readable"), "unreadable").when(
        is_invalid_record(), "invalid_record"
    )
    metadata_columns = (
        *TRAINEE_PAGES.key,
        "request_cursor",
        "received_at",
        "paging",
        "position",
    )
    return masked.select(*metadata_columns, text.alias("text"), error.alias("fault"))


def _redact_export_entries(exports: DataFrame, today: date) -> DataFrame:
    """Parse feedback exports into entries, each with its redacted CSV record in `text` or its error in `fault`."""

    def format_csv_field(name: str) -> Column:
        value = coalesce(col(name).cast("string"), lit(""))
        quoted = concat(
            lit(QUOTE), replace(value, lit(QUOTE), lit(QUOTE * 2)), lit(QUOTE)
        )
        return when(value.rlike(rf"[{SEPARATOR}{QUOTE}\r\n]"), quoted).otherwise(value)

    text = when(
        col("valid"),
        concat_ws(SEPARATOR, *map(format_csv_field, feeds.FEEDBACK_COLUMNS)),
    )
    error = when(~col("readable"), "unreadable").otherwise(col("errors"))
    metadata_columns = (
        *FEEDBACK_FILES.key,
        "received_at",
        "readable",
        coalesce("record_no", lit(0)).alias("position"),
    )
    return apply_retention(feeds.parse_feedback_entries(exports), today).select(
        *metadata_columns, text.alias("text"), error.alias("fault")
    )


def _collect_texts_per_file(
    entries: DataFrame, file_columns: Sequence[str], text: Column
) -> DataFrame:
    """Return one row per file, with its non-null `texts` ordered by position."""
    sorted_texts = sort_array(collect_list(struct("position", text.alias("text"))))[
        "text"
    ]
    return entries.groupBy(*file_columns, "received_at").agg(
        array_compact(sorted_texts).alias("texts")
    )


def _build_page_bodies(entries: DataFrame) -> DataFrame:
    text = when(col("position") > 0, coalesce("text", lit("null")))
    pages = _collect_texts_per_file(
        entries, [*TRAINEE_PAGES.key, "request_cursor", "paging"], text
    )
    json_suffix = concat(
        when(col("paging") == "{}", "]").otherwise("],"), substr("paging", lit(2))
    )
    return pages.withColumn(
        "body", concat(lit('{"items":['), array_join("texts", ","), json_suffix)
    )


def _build_export_bodies(entries: DataFrame) -> DataFrame:
    exports = _collect_texts_per_file(
        entries, [*FEEDBACK_FILES.key, "readable"], col("text")
    )
    with_header = array_join(
        array_prepend("texts", SEPARATOR.join(feeds.FEEDBACK_COLUMNS)), LINE_END
    )
    return exports.withColumn(
        "body", when(col("readable"), concat(with_header, lit(LINE_END)))
    )


def _with_source_file(feed: Table, entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {"source": lit(feed.name), "file": col(feed.key[-1]).cast("string")}
    )


def _summarise_redaction(
    source_entries: DataFrame, output_entries: DataFrame
) -> DataFrame:
    """Count the kept and dropped records in each source file, and the personal data left in its written copy."""
    file_key = ["source", "run_id", "file"]
    record_counts = source_entries.groupBy(*file_key).agg(
        count("text").alias("nb_kept"),
        count_if(expr("position > 0 AND text IS NULL")).alias("nb_dropped"),
    )
    pii_counts = output_entries.groupBy(*file_key).agg(
        count_if(is_plaintext_email("email")).alias("nb_clear_emails"),
        count("commentaire").alias("nb_comments"),
    )
    pii_count_columns = map(count_or_zero, ["nb_clear_emails", "nb_comments"])
    return record_counts.join(pii_counts, file_key, "left").select(
        *record_counts.columns, *pii_count_columns
    )
