"""Column expressions for text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    collate,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    translate,
)

PREVIEW_LENGTH = 120


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def has_text(text: Column) -> Column:
    """Return whether a value is neither null nor blank. Never returns null."""
    return text.isNotNull() & text.rlike(r"(?U)\S")


def preview(text: Column) -> Column:
    """Return a truncated, single-line preview of the text for error messages."""
    return translate(substring(text, 1, PREVIEW_LENGTH), "\n", " ")


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Null yields an empty array.

    Tokens are extracted first because lowercasing can expand a letter into a letter and a combining
    mark. The root collation keeps the result independent of the executor's locale.
    """
    joined_tokens = concat_ws(" ", regexp_extract_all(text, lit(r"\p{L}+"), 0))
    lowercased = collate(lower(collate(joined_tokens, "UNICODE")), "UTF8_BINARY")
    return array_remove(split(lowercased, " "), "")
