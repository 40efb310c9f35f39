"""A count-based character n-gram model built from a table of texts.

Input tables have a ``text`` column. A window is a context of ``width`` consecutive characters plus the next character.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, posexplode, substring

from sluicebox.functions.text import character_ngrams
from sluicebox.operators.ordering import top_n_rows

CONTEXT_WIDTH = 8

_UNICODE_CODE_POINTS = 0x110000


def build_char_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each ``symbol`` with its ``occurrences`` and a zero-based ``char_code`` in code-point order."""
    symbols = texts.select(explode(character_ngrams(col("text"), 1)).alias("symbol"))
    counts = symbols.groupBy("symbol").agg(count("*").alias("occurrences"))
    ranked = top_n_rows(counts, ["symbol"], _UNICODE_CODE_POINTS, "place")
    return ranked.selectExpr("symbol", "place - 1 AS char_code", "occurrences")


def char_windows(texts: DataFrame, width: int = CONTEXT_WIDTH) -> DataFrame:
    """Replace ``text`` with one row per sliding window: ``start_index``, ``context`` and ``next_char``."""
    ngrams = posexplode(character_ngrams(col("text"), width + 1)).alias(
        "start_index", "_gram"
    )
    return _split_ngrams(texts.select("*", ngrams).drop("text"), width)


def one_hot_windows(
    windows: DataFrame, vocabulary: DataFrame, width: int = CONTEXT_WIDTH
) -> DataFrame:
    """Add ``hot_indices``, the non-zero indices of the context's one-hot encoding, and ``next_code``."""
    # The alphabet is bounded by Unicode, so it fits in a string literal where each symbol's index is its code.
    alphabet = "".join(
        symbol
        for _, symbol in sorted(vocabulary.select("char_code", "symbol").collect())
    )
    index_exprs = [
        f"instr(_alphabet, substr(context, {t + 1}, 1)) + {t * len(alphabet) - 1}"
        for t in range(width)
    ]
    encoding_exprs = [
        f"array({', '.join(index_exprs)}) AS hot_indices",
        "instr(_alphabet, next_char) - 1 AS next_code",
    ]
    return windows.withColumn("_alphabet", lit(alphabet)).selectExpr(
        *windows.columns, *encoding_exprs
    )


def count_windows(texts: DataFrame, width: int = CONTEXT_WIDTH) -> DataFrame:
    """Return each distinct (``context``, ``next_char``) pair with its count in ``windows``."""
    ngrams = texts.select(
        explode(character_ngrams(col("text"), width + 1)).alias("_gram")
    )
    return _split_ngrams(
        ngrams.groupBy("_gram").agg(count("*").alias("windows")), width
    )


def count_next_chars(window_counts: DataFrame, width: int = CONTEXT_WIDTH) -> DataFrame:
    """Aggregate the output of ``count_windows`` into ``occurrences`` per context suffix and ``next_char``."""
    suffixes = window_counts.withColumn(
        "context", explode(text_suffixes("context", width))
    )
    return suffixes.groupBy("context", "next_char").agg(
        F.sum("windows").alias("occurrences")
    )


def with_probabilities(counts: DataFrame) -> DataFrame:
    """Add each character's ``probability`` given its context. A context has at most one row per symbol."""
    total = F.sum("occurrences").over(Window.partitionBy("context"))
    return counts.withColumn("probability", col("occurrences") / total)


def text_suffixes(text_col: str, width: int) -> Column:
    """Return an array of the suffixes of ``text_col`` with lengths 0 through ``width``."""
    return expr(
        f"array({', '.join(f'right({text_col}, {length})' for length in range(width + 1))})"
    )


def _split_ngrams(ngrams: DataFrame, width: int) -> DataFrame:
    columns = {
        "context": substring("_gram", 1, width),
        "next_char": substring("_gram", width + 1, 1),
    }
    return ngrams.withColumns(columns).drop("_gram")
