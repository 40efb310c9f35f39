"""Tokenize and normalise message text. ``lexicon`` provides the spelling dictionary, stop words and nouns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    explode,
    explode_outer,
    isnull,
    left,
    lit,
    lower,
    split,
    substr,
    upper,
    when,
)

from sluicebox.functions import text
from sluicebox.operators.lemmas import with_lemmas
from sluicebox.operators.spelling import correct_words
from sluicebox.operators.translation import ArrayLookup
from sluicebox.scratch import materialize

# Stop word lists up to this size are inlined in the query plan as literals; larger lists use a join.
MAX_LITERAL_STOP_WORDS = 2000


class Tokenizer:
    """Splits messages into lowercase ASCII tokens and removes the lexicon's stop words."""

    def __init__(self, lexicon: DataFrame, literal_limit: int = MAX_LITERAL_STOP_WORDS):
        self._stop_words = stop_words(lexicon)
        collected_words = [
            row.token for row in self._stop_words.take(literal_limit + 1)
        ]
        self._listed = (
            collected_words if len(collected_words) <= literal_limit else None
        )

    def token_lists(self, messages_df: DataFrame) -> DataFrame:
        """Add a ``tokens`` array column. Input rows must be distinct."""
        if self._listed is not None:
            return messages_df.withColumn("tokens", _extract_ascii_tokens(self._listed))
        stop_word_remover = ArrayLookup(
            self._stop_words.selectExpr("token", "string(NULL)"), keep_unknown=True
        )
        return stop_word_remover.apply(
            messages_df.withColumn("tokens", _extract_ascii_tokens([])), "tokens"
        )

    def token_uses(self, messages_df: DataFrame) -> DataFrame:
        """Explode messages into one row per ``token`` occurrence and drop the text. Supports streaming input."""
        occurrences_df = messages_df.withColumn(
            "token", explode(_extract_ascii_tokens(self._listed or []))
        ).drop("message")
        return (
            occurrences_df
            if self._listed is not None
            else occurrences_df.join(self._stop_words, "token", "left_anti")
        )


def stop_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter("is_stop").select(col("word").alias("token"))


def split_into_words(messages_df: DataFrame, keep_case: bool = False) -> DataFrame:
    """Replace ``message`` with a ``tokens`` array of its words, before any cleaning."""
    message = col("message") if keep_case else lower("message")
    return messages_df.withColumn("tokens", text.words(message)).drop("message")


def build_spelling_corrections(
    tokenized_df: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Build a spelling lookup with ``occurrences``, ``corrected`` and ``edits`` for each distinct ``word``."""
    occurrences_df = tokenized_df.select(explode_outer("tokens").alias("word")).dropna()
    word_counts_df = occurrences_df.groupBy("word").agg(count("*").alias("occurrences"))
    return correct_words(word_counts_df, lexicon.dropna(subset="frequency"))


def normalize(
    messages_df: DataFrame, lexicon: DataFrame, keep_case: bool = False
) -> DataFrame:
    """Replace ``message`` with spell-corrected, ASCII-only, lemmatised ``tokens``, excluding stop words.

    Each distinct word is processed once, and only changed or removed words enter the lookup applied to messages.
    """
    tokenized_df = materialize(split_into_words(messages_df, keep_case))
    corrected = col("corrected")
    if keep_case:
        capitalised = concat(upper(left(corrected, lit(1))), substr(corrected, lit(2)))
        corrected = when(
            col("word").rlike(r"\A\p{Lu}\p{Ll}*+\z"), capitalised
        ).otherwise(corrected)
    cleaned_df = build_spelling_corrections(tokenized_df, lexicon).withColumn(
        "token", text.remove_non_ascii(corrected)
    )
    flagged_df = cleaned_df.join(
        stop_words(lexicon).withColumn("is_stop", lit(True)), "token", "left"
    )
    replacement = when((col("token") != "") & isnull("is_stop"), col("lemma"))
    replacements_df = (
        with_lemmas(flagged_df, lexicon)
        .select("word", replacement.alias("outcome"))
        .filter("NOT word <=> outcome")
    )
    return ArrayLookup(materialize(replacements_df), keep_unknown=True).apply(
        tokenized_df, "tokens"
    )


def _extract_ascii_tokens(excluded_tokens: list[str]) -> Column:
    # A single replacement on the concatenated words is cheaper than one per word.
    ascii_text = text.remove_non_ascii(array_join(text.words(lower("message")), " "))
    return F.filter(
        split(ascii_text, " "), lambda token: ~token.isin("", *excluded_tokens)
    )
