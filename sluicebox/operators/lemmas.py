"""Noun lemmatization by joining tokens to a lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, struct

# Maps each English plural suffix to the singular suffix it replaces.
PLURAL_SUFFIXES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def build_lemma_table(lexicon_df: DataFrame) -> DataFrame:
    """Map ``token`` to ``lemma`` where they differ. ``lexicon_df`` has ``word``, ``is_noun``, ``irregular_base``.

    The lemma is the shortest candidate noun; ties go to the token itself, then to the first in code-point
    order. Suffix rules do not apply to irregular forms. Inflecting the lexicon, instead of stripping
    suffixes from the tokens, keeps this work independent of the corpus.
    """
    nouns_df = lexicon_df.filter("is_noun").select(col("word").alias("lemma"))
    irregular_df = lexicon_df.selectExpr(
        "word AS token", "irregular_base AS lemma"
    ).dropna()
    plurals_sql = ", ".join(
        f"if(endswith(lemma, '{singular}'), left(lemma, length(lemma) - {len(singular)}) || '{plural}', NULL)"
        for plural, singular in PLURAL_SUFFIXES.items()
    )
    regular_df = nouns_df.selectExpr(
        f"explode(array({plurals_sql})) AS token", "lemma"
    ).dropna()
    candidates_df = (
        regular_df.join(irregular_df, "token", "left_anti")
        .unionByName(irregular_df.join(nouns_df, "lemma", "left_semi"))
        .unionByName(nouns_df.withColumn("token", col("lemma")))
    )
    is_inflected = col("lemma") != col("token")
    best_lemma = F.min(struct(length("lemma"), is_inflected, "lemma"))["lemma"]
    return (
        candidates_df.groupBy("token")
        .agg(best_lemma.alias("lemma"))
        .filter(is_inflected)
    )


def with_lemmas(tokens_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Add the ``lemma`` of each ``token``, falling back to the token itself if it is not a known noun form."""
    joined_df = tokens_df.join(build_lemma_table(lexicon_df), "token", "left")
    return joined_df.select(
        *tokens_df.columns, coalesce("lemma", "token").alias("lemma")
    )
