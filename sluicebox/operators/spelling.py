"""Spelling correction as a fuzzy join between distinct words and a dictionary.

Uses the symmetric delete algorithm: two words within n edits become equal after at most n deletions from each.
An equi-join on deletion variants finds every candidate, and an edit distance filter removes false positives.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from sluicebox.functions.text import character_ngrams, is_digits
from sluicebox.operators.lookups import Lookup, fits_broadcast
from sluicebox.scratch import materialize
from sluicebox.session import run_concurrently

MAX_EDITS = 2


def correct_words(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``corrected`` and ``edits`` columns to a DataFrame with unique ``word`` values.

    ``dictionary`` has ``word`` and ``frequency`` columns. Dictionary words, single characters and numbers are
    unchanged, with 0 edits. Other words map to the most frequent dictionary word at edit distance 1, falling back
    to distance 2. Ties go to the last word in code-point order. Unmatched words are unchanged, with null edits.
    An edit is an insertion, a deletion, a substitution or a transposition of adjacent characters.
    """
    dictionary_df = dictionary.select(col("word").alias("known"), "frequency")
    known_words_df = dictionary.select("word", lit(True).alias("_known"))
    word = col("word")
    skip_correction = isnotnull("_known") | (F.length(word) == 1) | is_digits(word)
    flagged_df = words.join(known_words_df, "word", "left").withColumn(
        "_settled", skip_correction
    )
    # Both join sides are small before their variants are generated, and would otherwise get too few partitions.
    num_partitions = words.sparkSession.sparkContext.defaultParallelism
    masked_df, index_df = run_concurrently(
        words.sparkSession,
        lambda: materialize(_mask_unknown_chars(flagged_df, dictionary_df)),
        lambda: _build_deletion_index(dictionary_df.repartition(num_partitions)),
    )

    shapes_df = (
        masked_df.dropna(subset="shape")
        .groupBy("shape")
        .agg(F.count("*").alias("_words"))
    )
    one_edit_df = materialize(
        _find_best_matches(shapes_df.repartition(num_partitions, "shape"), index_df, 1)
    )
    two_edits_df = _find_best_matches(
        one_edit_df.filter(isnull("known")).select(*shapes_df.columns), index_df, 2
    )
    corrections_df = materialize(
        one_edit_df.dropna(subset="known").unionByName(two_edits_df)
    )

    joined_df = Lookup(corrections_df, ["shape"], uses="_words").attach(masked_df)
    edits = when(col("_settled"), 0).otherwise(col("edits"))
    return joined_df.select(
        *words.columns,
        coalesce("known", "word").alias("corrected"),
        edits.alias("edits"),
    )


def _build_deletion_index(dictionary_df: DataFrame) -> DataFrame:
    """Materialize the dictionary's deletion variants, with a broadcast hint if they fit the threshold."""
    index_df = materialize(
        _generate_deletion_variants(
            dictionary_df.withColumn("spent", lit(0)), "known", MAX_EDITS
        ).drop("spent")
    )
    return index_df.hint("broadcast" if fits_broadcast(index_df) else "shuffle_hash")


def _find_best_matches(
    shapes_df: DataFrame, index_df: DataFrame, max_edits: int
) -> DataFrame:
    """Add the best ``known`` word within ``max_edits`` edits of each ``shape``, or nulls if there is no match.

    ``index_df`` holds the dictionary's deletion variants and does not grow with the corpus. When it is broadcast,
    the many variants of each shape are generated, joined and aggregated within one task.
    """
    index_df = index_df.filter(
        F.length("known") - F.length("variant") <= max_edits
    ).withColumnRenamed("variant", "key")
    join_condition = expr(
        f"variant = key AND spent + levenshtein(form, known) <= {max_edits}"
    )
    pairs_df = _generate_deletion_variants(
        _generate_transpositions(shapes_df, max_edits), "form", max_edits
    ).join(index_df, join_condition, "left")
    candidates_df = pairs_df.filter("known IS NOT NULL OR variant = shape")
    matches_df = candidates_df.groupBy(*shapes_df.columns).agg(
        F.max(struct("frequency", "known"))["known"].alias("known")
    )
    return matches_df.withColumn("edits", when(isnotnull("known"), max_edits))


def _mask_unknown_chars(words: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add ``shape``: the word with each character outside the dictionary's alphabet replaced by a placeholder.

    Words with the same shape have the same corrections, so codes and foreign scripts deduplicate to a few shapes.
    The shape is null if the word needs no correction, or if its length or unknown characters rule out any match.
    """
    char_col = explode(character_ngrams(col("known"), 1)).alias("letter")
    chars_df = dictionary_df.select(F.length("known").alias("size"), char_col)
    alphabet, lengths = chars_df.agg(collect_set("letter"), collect_set("size")).first()
    candidate_lengths = {
        length + delta
        for length in lengths
        for delta in range(-MAX_EDITS, MAX_EDITS + 1)
    }
    placeholder = next(char for char in map(chr, count(0xE000)) if char not in alphabet)
    escaped_alphabet = "".join(rf"\x{{{ord(char):x}}}" for char in sorted(alphabet))
    unknown_pattern = lit(f"[^{escaped_alphabet}]" if escaped_alphabet else "(?s).")
    can_match = F.length("word").isin(sorted(candidate_lengths)) & (
        regexp_count("word", unknown_pattern) <= MAX_EDITS
    )
    shape = when(
        ~col("_settled") & can_match,
        regexp_replace("word", unknown_pattern, placeholder),
    )
    return words.withColumn("shape", shape)


def _generate_transpositions(shapes_df: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per transposed ``form`` of each shape, with its edit cost in ``spent``.

    Spark's ``levenshtein`` does not support transpositions, so they are applied first. That order misses only one
    case, which is added here: deleting a character and then transposing the two that it separated.
    """
    one_edit_sql = _transpositions_sql("shape")
    forms_by_cost = ["array(shape)", one_edit_sql]
    if max_edits == 2:
        two_edits_sql = (
            f"flatten(transform({one_edit_sql}, form -> {_transpositions_sql('form')}))"
        )
        forms_by_cost.append(
            f"array_union({two_edits_sql}, {_transpositions_sql('shape', distance=2)})"
        )
    forms_df = shapes_df.selectExpr(
        "*", f"posexplode(array({', '.join(forms_by_cost)})) AS (spent, forms)"
    )
    return forms_df.selectExpr(*shapes_df.columns, "spent", "explode(forms) AS form")


def _transpositions_sql(text: str, distance: int = 1) -> str:
    """Build SQL for all transpositions of two characters ``distance`` apart, deleting any between them."""
    positions_sql = (
        f"filter(sequence(1, length({text})), i -> i + {distance} <= length({text}))"
    )
    swapped_pair_sql = f"substr({text}, i + {distance}, 1) || substr({text}, i, 1)"
    return f"transform({positions_sql}, i -> overlay({text}, {swapped_pair_sql}, i, {distance + 1}))"


def _generate_deletion_variants(df: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Return one row per ``variant``: the ``text`` column with up to ``max_edits - spent`` characters deleted."""
    df = df.withColumns({"variant": col(text), "_place": lit(1)})
    for step in range(max_edits):
        # Positions only move right, which avoids duplicate combinations. The position past the end is a no-op.
        start_sql = f"if(spent + {step} < {max_edits}, _place, length(variant) + 1)"
        df = df.withColumn(
            "_place", expr(f"explode(sequence({start_sql}, length(variant) + 1))")
        )
        df = df.withColumn("variant", expr("overlay(variant, '', _place, 1)"))
    return df.drop("_place")
