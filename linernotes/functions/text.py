"""Column functions for review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    call_function,
    contains,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
WORD = r"\p{javaLetterOrDigit}+"
PARAGRAPH_BREAK = "\n\n"
LIST_SEPARATOR = ", "

# Typographic characters in review bodies, mapped to their ASCII replacements.
CHARACTER_REPLACEMENTS = {"\u00a0": " ", "‘": "'", "’": "'", "“": '"', "”": '"'}


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def normalize_text(text: Column) -> Column:
    """Replace curly quotes and non-breaking spaces with their ASCII equivalents."""
    # Byte-wise replacements are about twice as fast as translate, which decodes every character.
    for typographic, replacement in CHARACTER_REPLACEMENTS.items():
        text = replace(text, lit(typographic), lit(replacement))
    return text


def clean_paragraph(paragraph: Column) -> Column:
    """Strip a paragraph and normalize its quotes and spaces to match the stored format."""
    return normalize_text(strip_text(paragraph))


def ordered_distinct(values: Column) -> Column:
    """Deduplicate an array, preserving the order of first occurrence."""
    return array_distinct(values)


def join_paragraphs(paragraphs: Column) -> Column:
    """Join an array of stripped paragraphs, including empty ones, into a normalized review body."""
    return normalize_text(array_join(paragraphs, PARAGRAPH_BREAK))


def paragraph_count(body: Column) -> Column:
    """Count paragraphs as the number of non-overlapping paragraph breaks plus one."""
    return regexp_count(body, lit(PARAGRAPH_BREAK)) + 1


def word_count(text: Column | str) -> Column:
    """Count words, defined as maximal runs of Unicode letters or decimal digits."""
    return regexp_count(text, lit(WORD))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words (maximal runs of letters or digits), preserving order.

    Lowercasing the whole text before tokenizing is twice as fast, and differs for only two letters: the dotted
    capital I gains a combining mark that would split its word, and sigma's lowercase form depends on what follows.
    """
    word_pattern = lit(WORD)
    fallback_tokens = split(
        lower(array_join(regexp_extract_all(text, word_pattern, 0), " ")), " "
    )
    has_special_casing = contains(text, lit("İ")) | contains(text, lit("Σ"))
    return when(has_special_casing, fallback_tokens).otherwise(
        regexp_extract_all(lower(text), word_pattern, 0)
    )


def decimal_text(number: Column) -> Column:
    """Format a number as the shortest string with at least one decimal place and no exponent, e.g. 10.0 or 7.3."""
    text = number.cast("string")
    fixed_point_text = call_function("format_number", number, lit("0.0" + "#" * 330))
    return when(text.contains("E"), fixed_point_text).otherwise(text)


def comma_list(values: Column) -> Column:
    """Join an array with commas, skipping nulls. Return null rather than an empty string if no values remain."""
    return when(
        array_max(values).isNotNull(),
        array_join(values.cast("array<string>"), LIST_SEPARATOR),
    )
