"""Rebalance the classes by adding synthetic spam and downsampling low-information ham.

Inputs are tokenized messages with ``msg_id``, ``label`` and ``tokens``. Synthetic rows have a null ``msg_id``.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    transform,
)

from sluicebox.functions.draws import DEFAULT_SEED
from sluicebox.functions.numbers import safe_divide
from sluicebox.operators.char_sampling import sample_texts
from sluicebox.operators.lookups import Lookup, broadcast_if_small
from sluicebox.operators.ordering import shuffle_rows
from sluicebox.plans.messages.intake import HAM, SPAM
from sluicebox.scratch import materialize
from sluicebox.sources.csv_files import load_csv, save_csv
from sluicebox.sources.tables import save_table

logger = logging.getLogger(__name__)

SYNTHETIC_MESSAGES = 500
WORDS_PER_MESSAGE = 8
CHARACTERS_ADDED = 10

HAM_TO_DROP = 1500
MAX_TOKEN_SHARE = 0.3


class DownsampleResult(NamedTuple):
    kept: DataFrame
    dropped_ids: DataFrame
    dropped_count: int


def build_spam_corpus(tokenized_df: DataFrame) -> DataFrame:
    """Build the character model's training corpus by joining each spam message's tokens with spaces."""
    return tokenized_df.filter(col("label") == SPAM).select(
        "msg_id", array_join("tokens", " ").alias("text")
    )


def count_by_class(df: DataFrame) -> tuple[int, int]:
    """Return the ham and spam row counts."""
    return tuple(
        df.agg(*[count_if(col("label") == label) for label in (HAM, SPAM)]).first()
    )


def synthesize_spam(
    tokenized_df: DataFrame, count: int = SYNTHETIC_MESSAGES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``count`` messages from a character model of real spam, or none if the corpus is too short.

    ``drafts`` holds the raw sampled words, and ``tokens`` holds the same words with spaces removed.
    """
    words_df = sample_texts(
        build_spam_corpus(tokenized_df),
        max(count, 0) * WORDS_PER_MESSAGE,
        CHARACTERS_ADDED,
        seed=seed,
    )
    synthetic_id = expr(f"draft_id div {WORDS_PER_MESSAGE} + 1").alias("synthetic_id")
    samples = sort_array(collect_list(struct("draft_id", "draft")))["draft"].alias(
        "drafts"
    )
    tokens = transform("drafts", lambda sample: replace(sample, lit(" "))).alias(
        "tokens"
    )
    return (
        words_df.groupBy(synthetic_id)
        .agg(samples)
        .select("synthetic_id", lit(SPAM).alias("label"), "drafts", tokens)
    )


def compute_vocabulary_flags(
    tokenized_df: DataFrame, max_share: float = MAX_TOKEN_SHARE
) -> DataFrame:
    """Replace ``tokens`` with ``all_in_spam``, ``all_in_ham``, ``max_ham_share`` and ``all_rare``.

    ``tokenized_df`` is scanned twice.
    """
    return _flag_messages(tokenized_df, _build_vocabulary(tokenized_df), max_share)


def downsample_ham(
    tokenized_df: DataFrame,
    order_col: str,
    max_dropped: int = HAM_TO_DROP,
    max_share: float = MAX_TOKEN_SHARE,
) -> DownsampleResult:
    """Drop the first ``max_dropped`` ham rows whose tokens all occur in spam or are all rare, up to half the ham.

    ``order_col`` must contain unique values. ``tokenized_df`` is scanned several times.
    """
    ham_df = tokenized_df.filter(col("label") == HAM)
    token_counts_df = (
        ham_df.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    # Usually no token exceeds max_share, so every row is eligible and the per-row token check can be skipped.
    eligible_df = ham_df
    if (
        token_counts_df.agg(safe_divide(F.max("count"), F.sum("count"))).first()[0]
        > max_share
    ):
        eligible_df = _flag_messages(
            ham_df, _build_vocabulary(tokenized_df), max_share
        ).filter("all_in_spam OR all_rare")
    dropped_ids_df = materialize(
        eligible_df.orderBy(order_col)
        .limit(min(max_dropped, ham_df.count() // 2))
        .select("msg_id")
    )
    downsampled_df = tokenized_df.join(
        broadcast_if_small(dropped_ids_df), "msg_id", "left_anti"
    ).select(*tokenized_df.columns)
    result = DownsampleResult(downsampled_df, dropped_ids_df, dropped_ids_df.count())
    logger.info("Dropped %d ham rows", result.dropped_count)
    return result


def shuffle_and_export(
    df: DataFrame, key_cols: list[str], output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write rows to CSV with a header, randomly ordered and numbered by ``row_position``, and read them back."""
    shuffled_df = shuffle_rows(materialize(df), key_cols, "row_position", seed).select(
        "row_position", *df.columns
    )
    save_csv(shuffled_df, output)
    return load_csv(df.sparkSession, output, shuffled_df.schema)


def rebalance(
    tokenized_df: DataFrame,
    output: str,
    num_synthetic: int = SYNTHETIC_MESSAGES,
    max_dropped: int = HAM_TO_DROP,
    max_share: float = MAX_TOKEN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DownsampleResult:
    """Add synthetic spam, shuffle, and downsample ham in the shuffled order. ``tokenized_df`` is scanned twice.

    Writes the shuffled rows to the CSV table ``augmented`` in ``output``, and the per-class row counts at
    each stage to ``class_counts``.
    """
    # Real rows use synthetic_id 0 because hashing skips nulls, which would make them collide with synthetic rows.
    real_df = tokenized_df.select(
        "msg_id", lit(0).cast("bigint").alias("synthetic_id"), "label", "tokens"
    )
    combined_df = real_df.unionByName(
        synthesize_spam(tokenized_df, num_synthetic, seed).drop("drafts"),
        allowMissingColumns=True,
    )
    augmented_df = shuffle_and_export(
        combined_df, ["synthetic_id", "msg_id"], f"{output}/augmented", seed
    )
    augmented_df = materialize(augmented_df.drop("synthetic_id"))
    result = downsample_ham(augmented_df, "row_position", max_dropped, max_share)

    class_counts_df = augmented_df.agg(
        count_if(col("label") == HAM).alias("ham"),
        count_if(col("label") == SPAM).alias("spam"),
        count_if(isnull("msg_id")).alias("added"),
        lit(result.dropped_count).cast("bigint").alias("dropped"),
    )
    stages_expr = """stack(3,
        'before synthesis', ham, spam - added, 0L,
        'after synthesis', ham, spam, 0L,
        'after dropping', ham - dropped, spam, dropped
    ) AS (stage, ham_rows, spam_rows, ham_rows_dropped)"""
    save_table(class_counts_df.selectExpr(stages_expr), f"{output}/class_counts")
    return result


def _build_vocabulary(tokenized_df: DataFrame) -> DataFrame:
    """Return each token's count (``uses``), whether it occurs in real spam, and its relative frequency in ham."""
    occurrences_df = tokenized_df.select(
        "msg_id", "label", explode("tokens").alias("token")
    )
    counts_df = materialize(
        occurrences_df.groupBy("token").agg(
            F.count("*").alias("uses"),
            count_if(col("label") == HAM).alias("ham_uses"),
            bool_or((col("label") == SPAM) & isnotnull("msg_id")).alias("in_spam"),
        )
    )
    ham_token_count = counts_df.agg(F.sum("ham_uses")).first()[0] or 0
    return counts_df.select(
        "token",
        "uses",
        "in_spam",
        safe_divide("ham_uses", lit(ham_token_count)).alias("ham_share"),
    )


def _flag_messages(
    tokenized_df: DataFrame, vocabulary_df: DataFrame, max_share: float
) -> DataFrame:
    occurrences_df = Lookup(vocabulary_df, ["token"], uses="uses").attach_to_elements(
        tokenized_df, "tokens"
    )
    flags_df = occurrences_df.groupBy(
        *[name for name in tokenized_df.columns if name != "tokens"]
    ).agg(
        coalesce(bool_and("in_spam"), lit(True)).alias("all_in_spam"),
        coalesce(F.min("ham_share") > 0, lit(True)).alias("all_in_ham"),
        coalesce(F.max("ham_share"), lit(0.0)).alias("max_ham_share"),
    )
    return flags_df.withColumn("all_rare", col("max_ham_share") <= max_share)
