"""Exact and approximate term frequency statistics per class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.ordering import top_n_per_group
from sluicebox.operators.partitioning import spread
from sluicebox.plans.messages import intake
from sluicebox.plans.messages.tokens import Tokenizer
from sluicebox.scratch import materialize
from sluicebox.sources.tables import Table
from sluicebox.streaming.runner import AVAILABLE_NOW, StreamConfig, start_append_query

TOP_TERMS = 30

# A frequent-items sketch of this size has a maximum error of 0.022% of all token occurrences.
_MAX_TRACKED_TERMS = 10_000
_BUCKETS_PER_FILLER = 4
# A theta sketch of 2^16 entries has a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16


def term_counts(occurrences_df: DataFrame) -> DataFrame:
    """Return the ``occurrences`` and lowest message ID per label and token. Supports streaming input."""
    agg_exprs = [count("*").alias("occurrences"), F.min("msg_id").alias("first_msg_id")]
    return occurrences_df.groupBy("label", "token").agg(*agg_exprs)


def compute_term_frequencies(occurrences_df: DataFrame) -> DataFrame:
    """Return the ``occurrences``, class token total and relative frequency for each label and token."""
    counts_df = materialize(term_counts(occurrences_df).drop("first_msg_id"))
    # Safe to broadcast: one row per class, so at most two rows.
    class_totals_df = counts_df.groupBy("label").agg(
        F.sum("occurrences").alias("class_tokens")
    )
    token_share = col("occurrences") / col("class_tokens")
    return counts_df.join(broadcast(class_totals_df), "label").withColumn(
        "token_share", token_share
    )


def get_top_terms(tokenized_df: DataFrame, top_n: int = TOP_TERMS) -> DataFrame:
    """Return the ``top_n`` most frequent tokens per class, breaking ties by first occurrence."""
    occurrences_df = tokenized_df.select(
        "label", "msg_id", posexplode("tokens").alias("place", "word")
    )
    # Pack the message ID and position into a decimal instead of a struct so Spark can use hash aggregation.
    first_seen = expr(
        "min(CAST(msg_id AS decimal(19)) * 2147483648BD + place) AS first_seen"
    )
    counts_df = occurrences_df.groupBy("label", "word").agg(
        count("*").alias("frequency"), first_seen
    )
    top_terms_df = top_n_per_group(
        counts_df, ["label"], [desc("frequency"), "first_seen"], top_n, "term_rank"
    )
    return top_terms_df.select("label", "term_rank", "word", "frequency")


def estimate_top_terms(
    occurrences_df: DataFrame,
    top_n: int = TOP_TERMS,
    max_tracked: int = _MAX_TRACKED_TERMS,
) -> DataFrame:
    """Estimate the most frequent tokens per class, using a fixed-size sketch to avoid shuffling tokens."""
    sketches_df = materialize(
        occurrences_df.groupBy("label").agg(
            expr(f"approx_top_k(token, {top_n}, {max_tracked}) AS top")
        )
    )
    estimates_df = sketches_df.selectExpr("label", "inline(top) AS (token, estimate)")
    incomplete_labels_df = sketches_df.filter(size("top") < top_n).select("label")
    if not incomplete_labels_df.isEmpty():
        # The sketch omits tokens whose counts are within its error bound, so any of them can pad the result.
        candidates_df = occurrences_df.join(
            broadcast(incomplete_labels_df), "label", "left_semi"
        )
        # Each task emits one token per label and hash bucket, which avoids shuffling the full vocabulary.
        bucket = pmod(F.hash("token"), _BUCKETS_PER_FILLER * top_n)
        candidates_df = candidates_df.groupBy("label", bucket).agg(
            F.min("token").alias("token")
        )
        padding_df = top_n_per_group(
            candidates_df, ["label"], ["token"], top_n, "place"
        ).selectExpr("label", "token", "1L")
        estimates_df = (
            estimates_df.union(padding_df)
            .groupBy("label", "token")
            .agg(F.max("estimate").alias("estimate"))
        )
    top_terms_df = top_n_per_group(
        estimates_df, ["label"], [desc("estimate"), "token"], top_n, "term_rank"
    )
    return top_terms_df.select("label", "term_rank", "token", "estimate")


def estimate_distinct_counts(messages_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the exact row count and approximate distinct text and token counts per label."""
    tokenized_df = tokenizer.token_lists(spread(messages_df)).select(
        "label", xxhash64("message").alias("text"), "tokens"
    )
    occurrences_df = tokenized_df.select(
        "label", "text", posexplode_outer("tokens").alias("place", "token")
    )
    first_row_hash = when(coalesce("place", lit(0)) == 0, col("text"))
    return occurrences_df.groupBy("label").agg(
        count(first_row_hash).alias("row_count"),
        theta_sketch_estimate(
            theta_sketch_agg(first_row_hash, _DISTINCT_SKETCH_BITS)
        ).alias("distinct_texts"),
        theta_sketch_estimate(theta_sketch_agg("token", _DISTINCT_SKETCH_BITS)).alias(
            "distinct_tokens"
        ),
    )


class TermCountStream:
    """Maintains the ``term_counts`` table in ``folder`` from a stream of raw rows, including duplicates."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: DataFrame):
        self.tokenizer = Tokenizer(lexicon)
        self.counts = Table(spark, f"{folder}/term_counts", ["label", "token"])
        self.progress = f"{folder}/progress"

    def start(
        self, raw_df: DataFrame, pace: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        occurrences_df = self.tokenizer.token_uses(
            intake.parse_labelled_messages(raw_df)
        )
        return start_append_query(
            term_counts(occurrences_df), self.counts, self.progress, pace
        )
