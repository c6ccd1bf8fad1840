"""Parse the four feeds into *entries*: one typed, validated row per record, and one per file with no records.

Every parser takes batch or streaming landing rows and deduplicates redelivered files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    when,
)

from cursus.functions import parsing
from cursus.functions.domain import has_valid_rating
from cursus.functions.text import blank_to_null
from cursus.model import (
    AMOUNT_TYPE,
    CLIENTS,
    CONTRACT_FILES,
    CONTRACTS,
    FEEDBACK_FILES,
    FEEDBACKS,
    SESSION_RESPONSES,
    SESSIONS,
    TRAINEE_PAGES,
    TRAINEES,
)
from cursus.operators.groups import with_group_aggregates
from cursus.sources.csv_records import csv_entries
from cursus.sources.json_records import (
    JsonField,
    parse_json_entries,
    parse_arrays,
    parse_envelopes,
    build_record_type,
)
from cursus.sources.scratch import stage

EXPORT_SUFFIX = ".csv"
MIN_CODE_LENGTH = 3


def _text_field(name: str, max_length: int, min_length: int = 0) -> JsonField:
    return JsonField(
        name,
        parsing.json_text,
        lambda text: when(length(text).between(min_length, max_length), text),
    )


def _positive_int_field(name: str) -> JsonField:
    return JsonField(
        name,
        parsing.json_integer,
        lambda number: when(number >= 1, number.try_cast("int")),
    )


SESSION_FIELDS = (
    JsonField("id", parsing.json_integer),
    _text_field("code", SESSIONS.max_length("code"), MIN_CODE_LENGTH),
    _text_field("titre", SESSIONS.max_length("titre")),
    JsonField("client_id", parsing.json_integer),
    _text_field("client_raison_sociale", CLIENTS.max_length("raison_sociale")),
    JsonField("date_debut", parsing.json_date),
    JsonField("date_fin", parsing.json_date),
    _positive_int_field("duree_heures"),
    _positive_int_field("places_max"),
)

# This is also the privacy allow-list: phone numbers and any other fields the API sends are never extracted.
TRAINEE_FIELDS = (
    JsonField("id", parsing.json_integer),
    JsonField("session_id", parsing.json_integer),
    _text_field("prenom", TRAINEES.max_length("prenom")),
    _text_field("nom", TRAINEES.max_length("nom")),
    _text_field("email", TRAINEES.max_length("email")),
)
PERSONAL_TRAINEE_FIELDS = ("prenom", "nom", "email")

CONTRACT_FIELDS = (
    JsonField("id", parsing.json_integer),
    JsonField("client_id", parsing.json_integer),
    JsonField("session_id", parsing.json_integer),
    _text_field("statut", CONTRACTS.max_length("statut")),
    JsonField(
        "montant_ht", parsing.json_decimal_text, lambda text: text.try_cast(AMOUNT_TYPE)
    ),
    JsonField("date_signature", parsing.json_date),
)

FEEDBACK_COLUMNS = (
    "session_id",
    "stagiaire_email",
    "date_saisie",
    "note_globale",
    "commentaire",
)


def parse_session_entries(responses: DataFrame) -> DataFrame:
    """Parse the saved session API responses into entries."""
    files = parse_envelopes(responses, build_record_type(SESSION_FIELDS))
    return parse_json_entries(files, SESSION_RESPONSES.key, SESSION_FIELDS)


def parse_contract_entries(files: DataFrame) -> DataFrame:
    """Parse the contract JSON arrays into entries, with amounts as exact decimals to the cent."""
    arrays = parse_arrays(files, build_record_type(CONTRACT_FIELDS))
    return parse_json_entries(arrays, CONTRACT_FILES.key, CONTRACT_FIELDS)


def parse_trainee_entries(pages: DataFrame) -> DataFrame:
    """Parse all trainee pages, including stale ones, into entries. `final` flags a page that ends pagination."""
    parsed = parse_envelopes(pages, build_record_type(TRAINEE_FIELDS), "next_cursor")
    files = parsed.select("*", _is_final_page()).drop(
        "request_cursor", "next_cursor", "received_at"
    )
    return parse_json_entries(files, TRAINEE_PAGES.key, TRAINEE_FIELDS)


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Return one row per trainee page with its pagination metadata and item count, but no item values."""
    parsed = parse_envelopes(pages, build_record_type(()), "next_cursor")
    return parsed.select(
        *TRAINEE_PAGES.key,
        "received_at",
        "request_cursor",
        nullif(parsing.json_text(col("next_cursor")), lit("")).alias("next_cursor"),
        isnotnull("records").alias("readable"),
        _is_final_page(),
        coalesce(array_size("records"), lit(0)).alias("nb_items"),
    ).distinct()


def with_final_page(summaries: DataFrame) -> DataFrame:
    """Add each run's first `final_page` and flag later pages as `stale`, since an API client never requests them."""
    final_page_agg = (F.min, when(col("final"), col("page_no")))
    enriched = with_group_aggregates(
        summaries, ["run_id"], spread_by=["page_no"], final_page=final_page_agg
    )
    return enriched.withColumn(
        "stale", col("page_no") > coalesce("final_page", "page_no")
    )


def parse_non_stale_trainee_entries(pages: DataFrame) -> DataFrame:
    """Parse trainee pages into entries, excluding stale pages."""
    summaries = stage(summarise_pages(pages).select(*TRAINEE_PAGES.key, "final"))
    stale_pages = stage(
        with_final_page(summaries).filter("stale").select(*TRAINEE_PAGES.key)
    )
    return parse_trainee_entries(
        pages.join(stale_pages, list(TRAINEE_PAGES.key), "left_anti")
    )


def parse_raw_feedback_entries(files: DataFrame) -> DataFrame:
    """Parse the CSV exports into records of raw strings. Files with any other extension are ignored."""
    exports = files.filter(col("file_name").endswith(EXPORT_SUFFIX))
    return csv_entries(exports, FEEDBACK_FILES.key, FEEDBACK_COLUMNS)


def parse_feedback_entries(files: DataFrame) -> DataFrame:
    """Parse the CSV exports into typed, trimmed and validated entries.

    `errors` lists the validation rules that a record fails. `long_email` flags a valid record whose email
    exceeds the target column's maximum length.
    """
    typed = parse_raw_feedback_entries(files).withColumns(
        {
            "session_id": parsing.to_integer(col("session_id")),
            "stagiaire_email": blank_to_null("stagiaire_email"),
            "date_saisie": parsing.to_date(col("date_saisie")),
            "note_globale": parsing.to_integer(col("note_globale")).try_cast("int"),
            "commentaire": blank_to_null("commentaire"),
        }
    )
    checks = {
        "session_id": isnotnull("session_id"),
        "date_saisie": isnotnull("date_saisie"),
        "note_globale": isnotnull("note_globale") & has_valid_rating(),
    }
    failing_columns = concat_ws(
        ",", *(when(~is_valid, column) for column, is_valid in checks.items())
    )
    errors = when(col("nb_fields") < col("nb_header_fields"), "short_row").when(
        isnotnull("record_no") & (failing_columns != ""), failing_columns
    )
    email_too_long = length("stagiaire_email") > FEEDBACKS.max_length("stagiaire_email")
    return (
        typed.withColumn("errors", errors)
        .withColumn("valid", isnotnull("record_no") & isnull("errors"))
        .withColumn(
            "long_email", col("valid") & isnotnull("stagiaire_email") & email_too_long
        )
        .drop("nb_fields", "nb_header_fields")
    )


def _is_final_page() -> Column:
    no_cursor = coalesce(col("next_cursor").try_cast("string"), lit("")) == ""
    return (isnotnull("records") & no_cursor).alias("final")
