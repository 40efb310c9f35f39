"""Text statistics and tokenisation, using the Unicode definitions of letters, numbers and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
)

from sluicebox.functions.numbers import safe_divide

# Possessive quantifiers keep every pattern at linear time and constant stack depth on text of any length.
_ALNUM_PATTERN = r"[\p{L}\p{N}]++"
_TOKEN_PATTERN = rf"{_ALNUM_PATTERN}(?:-{_ALNUM_PATTERN})*+|\P{{IsWhite_Space}}"
_UNHYPHENATED_WORD_PATTERN = (
    rf"({_ALNUM_PATTERN})(?!-[\p{{L}}\p{{N}}])|{_ALNUM_PATTERN}(?:-{_ALNUM_PATTERN})++"
)
_SENTENCE_END_PATTERN = r"(?<![.!?])[.!?]++(?=\p{IsWhite_Space})"
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace, including non-breaking spaces."""
    return text.isNull() | ~text.rlike(_NON_WHITESPACE_PATTERN)


def word_count(text: Column) -> Column:
    """Count words and symbols. Each hyphenated word and each visible symbol counts as one token."""
    return regexp_count(text, lit(_TOKEN_PATTERN))


def sentence_count(text: Column) -> Column:
    """Count non-blank sentences, splitting on runs of '.', '!' or '?' followed by whitespace."""
    return F.size(
        F.filter(
            split(text, _SENTENCE_END_PATTERN),
            lambda sentence: sentence.rlike(_NON_WHITESPACE_PATTERN),
        )
    )


def capital_ratio(text: Column) -> Column:
    """Return the fraction of letters that are uppercase."""
    return safe_divide(
        _count_characters(text, r"\p{Lu}"), _count_characters(text, r"\p{L}")
    )


def digit_ratio(text: Column) -> Column:
    """Return the fraction of alphanumeric characters that are decimal digits."""
    return safe_divide(
        _count_characters(text, r"\p{Nd}"), _count_characters(text, r"\p{L}\p{N}")
    )


def symbol_repetition(text: Column) -> Column:
    """Return the mean count per distinct ASCII punctuation mark: 0 if there are none, otherwise at least 1."""
    punctuation = regexp_extract_all(text, lit(r"\p{Punct}"), 0)
    return safe_divide(F.size(punctuation), F.size(array_distinct(punctuation)))


def words(text: Column) -> Column:
    """Extract alphanumeric tokens in order, excluding hyphenated words."""
    return array_remove(
        regexp_extract_all(text, lit(_UNHYPHENATED_WORD_PATTERN), 1), ""
    )


def remove_non_ascii(text: Column) -> Column:
    """Remove all non-ASCII characters."""
    return regexp_replace(text, r"\P{ASCII}++", "")


def digit_token_ratio(tokens: Column) -> Column:
    """Return the fraction of tokens that contain only digits."""
    return safe_divide(F.size(F.filter(tokens, is_digits)), F.size(tokens))


def is_digits(text: Column) -> Column:
    return text.rlike(r"\A\p{Nd}++\z")


def character_ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of length ``size`` in order, or an empty array if the text is shorter."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1)


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]++", ""))
