"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in `trim` removes plain spaces only.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x10000))))

LETTER_PATTERN = r"[\p{L}\p{M}]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def blank_to_null(text: Column | str) -> Column:
    """Return the stripped text, or null if it is empty."""
    stripped = strip(text)
    return when(stripped != "", stripped)


def normalise_text(text: Column | str) -> Column:
    """Normalise a name or address for comparison: strip, lowercase and convert blanks to null."""
    return lower(blank_to_null(text))


def extract_words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenise text into maximal runs of letters and combining marks, preserving their order."""
    return regexp_extract_all(text, lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)


def distinct_lower_words(text: Column | str) -> Column:
    """Return the distinct lowercased words in the text."""
    return array_distinct(transform(extract_words(text), lambda word: lower(word)))
