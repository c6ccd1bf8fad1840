"""Business rules for training-course data, defined as column expressions over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    format_string,
    isnotnull,
    lit,
    octet_length,
    quarter,
    sha2,
    substring,
    substring_index,
    when,
    year,
)

from cursus.model import (
    STATUS_ACTIVE,
    AMOUNT_TOTAL_TYPE,
    LOW_RATING_THRESHOLD,
    MAX_RATING,
    MIN_RATING,
)

# Formats that other systems rely on: derived company numbers, pseudonyms and the assistant's text lines.
SIRET_FORMAT = "FR%011d"
PSEUDONYM_LENGTH = 12
FEEDBACK_LINE_FORMAT = "session=%s note=%s | %s (source: %s)"
NO_COMMENT = "None"


def siret(client_id: Column | str) -> Column:
    """Build a placeholder SIRET (company number) for a client known only by its id."""
    return format_string(SIRET_FORMAT, client_id)


def pseudonym(text: Column | str) -> Column:
    """Return the text's truncated SHA-256 hash. It is unsalted, so anyone who knows the address can link it."""
    return substring(sha2(text, 256), 1, PSEUDONYM_LENGTH)


def is_plaintext_email(email: Column | str) -> Column:
    """Return true for a plaintext email and false for nulls, pseudonyms and malformed values."""
    return isnotnull(email) & contains(email, lit("@"))


def may_be_pseudonym(email: Column | str) -> Column:
    """Check the value's length, as a cheap prefilter for joins on pseudonyms."""
    return octet_length(email) == PSEUDONYM_LENGTH


def pseudonymised_author() -> Column:
    """Return the feedback author as stored after retention: plaintext emails pseudonymised, other values unchanged."""
    return when(
        is_plaintext_email("stagiaire_email"), pseudonym("stagiaire_email")
    ).otherwise(col("stagiaire_email"))


def course() -> Column:
    """Extract the course from a session code: the part before the first dash."""
    return substring_index("code", "-", 1).alias("course")


def year_and_quarter(date_col: str) -> list[Column]:
    """Return the columns for grouping a date by calendar quarter."""
    return [year(date_col).alias("year"), quarter(date_col).alias("quarter")]


def session_is_active(today: date | Column) -> Column:
    """Check whether a session ends on or after `today`. Sessions that have not started count as active."""
    return col("date_fin") >= today


def contract_is_active() -> Column:
    """Check whether a contract has the active status. The match is sensitive to case and whitespace."""
    return col("statut") == STATUS_ACTIVE


def has_valid_rating() -> Column:
    """Check whether the rating is within the valid range, which the stored table does not enforce."""
    return col("note_globale").between(MIN_RATING, MAX_RATING)


def is_low_rating() -> Column:
    """Check whether the rating counts as negative feedback."""
    return col("note_globale").between(MIN_RATING, LOW_RATING_THRESHOLD)


def format_feedback_line() -> Column:
    """Format a feedback record as the line of text shown by the assistant."""
    comment = coalesce("commentaire", lit(NO_COMMENT))
    return format_string(
        FEEDBACK_LINE_FORMAT, "session_id", "note_globale", comment, "source_csv"
    )


def count_or_zero(name: str) -> Column:
    """Coalesce a count to zero, since an outer join may have left it null."""
    return coalesce(name, lit(0)).cast("bigint").alias(name)


def amount_or_zero(name: str) -> Column:
    """Coalesce a total to zero, since an outer join may have left it null, and cast it to `AMOUNT_TOTAL_TYPE`."""
    return coalesce(name, lit(0)).cast(AMOUNT_TOTAL_TYPE).alias(name)


def share(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(col(denominator) > 0, col(numerator) / col(denominator))
