"""Sample new strings from a character n-gram model of a table of texts.

Each generated string (a draft) starts as the context of a uniformly sampled window. Each step samples the next
character, backing off to the draft's longest suffix that is a known context. Sampling is deterministic per draft id.

All execution strategies order the candidates identically, so they produce the same drafts: contexts are sorted
by their reversed text, and next characters by code point.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    max_by,
    octet_length,
    reverse,
    right,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.operators.char_model import (
    CONTEXT_WIDTH,
    text_suffixes,
    count_next_chars,
    count_windows,
)
from sluicebox.operators.lookups import Lookup, get_broadcast_threshold
from sluicebox.operators.ordering import with_running_total
from sluicebox.scratch import materialize

# An ASCII context of up to eight characters packs into one integer; each entry also stores a count and a character.
_PACKED_WIDTH = 8
_PACKED_BYTES = 17
_CONTEXTS_PER_BUCKET = 64
# Size of an (id, draft, suffix) row, excluding the string contents.
_SUFFIX_BYTES = 56
# Suffixes up to this length have low cardinality, bounded by the alphabet, and each is shared by many windows.
_SHORT_SUFFIX_LENGTH = 3
_CHARACTERS_PER_SCAN = 2


def sample_texts(
    texts: DataFrame,
    num_samples: int,
    num_steps: int,
    width: int = CONTEXT_WIDTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``num_samples`` drafts, extending each initial context by ``num_steps`` characters.

    Returns a zero-based ``draft_id`` and the ``draft``, or no rows if the texts contain no windows.

    If the distinct windows fit within the broadcast threshold, each task generates its drafts locally. If only the
    drafts fit, each step scans the windows for their suffixes. Otherwise each step is a join.
    """
    spark = texts.sparkSession
    windows = materialize(count_windows(texts, width))
    is_ascii = octet_length(concat("context", "next_char")) == width + 1
    num_distinct, num_windows, all_ascii = windows.agg(
        count("*"), F.sum("windows"), bool_and(is_ascii)
    ).first()
    if not num_distinct:
        return spark.range(0).selectExpr("id AS draft_id", "'' AS draft")
    drafts = spark.range(num_samples).toDF("draft_id")
    random_values = [
        shiftrightunsigned(random_key(f"draft {step}", seed, "draft_id"), 1)
        for step in range(num_steps + 1)
    ]
    if (
        all_ascii
        and width <= _PACKED_WIDTH
        and num_distinct * _PACKED_BYTES <= get_broadcast_threshold(spark)
    ):
        return drafts.withColumn(
            "draft", _sample_by_broadcast(windows, random_values, width)
        )
    draws = drafts.withColumn("number", random_values[0] % num_windows)
    if num_samples * (width + 1) * (
        _SUFFIX_BYTES + 2 * width + num_steps
    ) <= get_broadcast_threshold(spark):
        return _extend_by_scans(
            _init_contexts_by_scans(draws, windows, width),
            windows,
            random_values[1:],
            width,
        )
    initial_drafts = _init_contexts_by_join(
        draws, windows, _CONTEXTS_PER_BUCKET * num_windows // num_distinct
    )
    return _extend_by_joins(initial_drafts, windows, random_values[1:], width)


def _sample_by_broadcast(
    windows: DataFrame, random_values: list[Column], width: int
) -> Column:
    """Broadcast the model and generate the drafts in an Arrow UDF.

    Contexts are packed with the last character in the most significant byte and sorted, so those that share a
    suffix form a contiguous range.
    """
    packed_key = "bigint(conv(hex(reverse(context)), 16, 10)) AS key"
    table = windows.selectExpr(
        packed_key, "tinyint(ascii(next_char)) AS follower", "windows"
    ).toArrow()
    keys, next_chars, counts = map(
        np.asarray, table.sort_by([("key", "ascending"), ("follower", "ascending")])
    )
    broadcast_model = windows.sparkSession.sparkContext.broadcast(
        (keys, next_chars, np.append(0, counts.cumsum()))
    )

    @arrow_udf("string")
    def generate_drafts(*random_arrays: pa.Array) -> pa.Array:
        chars = _generate_bytes(
            *broadcast_model.value,
            [column.to_numpy() for column in random_arrays],
            width,
        )
        return pa.array(
            chars.view(f"S{chars.shape[1]}").ravel(), pa.binary(chars.shape[1])
        ).cast(pa.string())

    return generate_drafts(*random_values)


def _generate_bytes(
    keys: np.ndarray,
    next_chars: np.ndarray,
    starts: np.ndarray,
    random_values: list[np.ndarray],
    width: int,
) -> np.ndarray:
    """Generate a byte matrix with one row per draft. ``starts`` is the cumulative window count before each entry."""

    def sample_indices(
        low: np.ndarray, high: np.ndarray, random_value: np.ndarray
    ) -> np.ndarray:
        return (
            starts.searchsorted(
                starts[low] + random_value % (starts[high] - starts[low]), "right"
            )
            - 1
        )

    @lru_cache(2**14)
    def get_cumulative_counts(low: int, high: int) -> np.ndarray:
        return np.bincount(
            next_chars[low:high], np.diff(starts[low : high + 1])
        ).cumsum()

    context = keys[sample_indices(0, len(keys), random_values[0])]
    chars = [(context >> 8 * position) & 0xFF for position in range(width)]
    for random_value in random_values[1:]:
        low, high = np.zeros((2, len(context)), np.intp)
        for num_masked in range(width + 1):
            unmatched = np.flatnonzero(low == high)
            prefix_mask = min(256**num_masked - 1, np.iinfo(np.int64).max)
            low[unmatched] = keys.searchsorted(
                context[unmatched] & ~prefix_mask, "left"
            )
            high[unmatched] = keys.searchsorted(
                context[unmatched] | prefix_mask, "right"
            )
        chars.append(
            next_chars[sample_indices(low, high, random_value)].astype(np.int64)
        )
        # Resample where a shorter suffix spans several contexts, since its next characters are not sorted.
        for draft_index in np.flatnonzero(keys[low] != keys[high - 1]):
            cumulative_counts = get_cumulative_counts(
                low[draft_index], high[draft_index]
            )
            chars[-1][draft_index] = cumulative_counts.searchsorted(
                random_value[draft_index] % int(cumulative_counts[-1]), "right"
            )
        context = (context >> 8) | (chars[-1] << 8 * (width - 1))
    return np.column_stack(chars).astype(np.uint8)


def _init_contexts_by_join(
    draws: DataFrame, windows: DataFrame, bucket_size: int
) -> DataFrame:
    """Select initial contexts with a bucketed range join of each sampled ``number`` to the cumulative window counts."""
    ranges = with_running_total(
        windows, [reverse("context"), "next_char"], "windows", "end"
    )
    bucket_expr = f"explode(sequence((end - windows) div {bucket_size}, (end - 1) div {bucket_size})) AS stretch"
    draws = draws.withColumn("stretch", expr(f"number div {bucket_size}"))
    matched = draws.join(ranges.selectExpr("*", bucket_expr), "stretch").filter(
        "number >= end - windows AND number < end"
    )
    return matched.selectExpr("draft_id", "context AS draft")


def _init_contexts_by_scans(
    draws: DataFrame, windows: DataFrame, width: int
) -> DataFrame:
    """Select the same contexts as ``_init_contexts_by_join`` without sorting the windows.

    Each scan resolves a longer suffix of every context. After a scan, ``number`` is an offset within the windows
    that share the suffix resolved so far.
    """
    draws = draws.withColumn("draft", lit(""))
    start = F.sum("windows").over(
        Window.partitionBy("draft").orderBy(reverse("ending"))
    ) - col("windows")
    for suffix_length in range(0, width, _CHARACTERS_PER_SCAN):
        suffix_exprs = (
            f"right(context, {suffix_length}) AS draft",
            f"right(context, {suffix_length + _CHARACTERS_PER_SCAN}) AS ending",
        )
        candidates = windows.selectExpr(*suffix_exprs, "windows").join(
            broadcast(draws), "draft", "left_semi"
        )
        ranges = (
            candidates.groupBy("draft", "ending")
            .agg(F.sum("windows").alias("windows"))
            .withColumn("start", start)
        )
        matched = ranges.join(broadcast(draws), "draft").filter(
            "number >= start AND number < start + windows"
        )
        draws = materialize(
            matched.selectExpr(
                "draft_id", "number - start AS number", "ending AS draft"
            )
        )
    return draws.drop("number")


def _extend_by_scans(
    drafts: DataFrame, windows: DataFrame, random_values: list[Column], width: int
) -> DataFrame:
    """Extend the drafts, broadcasting them to avoid shuffling the windows.

    Each step shuffles only the next-character counts for the drafts' suffixes.
    """
    short_length = min(_SHORT_SUFFIX_LENGTH, width)
    short_suffix_counts = materialize(count_next_chars(windows, short_length))
    long_suffixes = explode(
        F.slice(text_suffixes("context", width), short_length + 2, width)
    ).alias("context")
    same_suffix = expr(
        f"right(context, {short_length + 1}) = right(draft, {short_length + 1})"
    )
    for random_value in random_values:
        candidates = windows.join(broadcast(drafts), same_suffix, "left_semi")
        next_char_counts = short_suffix_counts.union(
            candidates.select(long_suffixes, "next_char", "windows")
        )
        draft_suffixes = broadcast(
            drafts.withColumn("context", explode(text_suffixes("draft", width)))
        )
        counts = next_char_counts.join(draft_suffixes, "context", "left_semi").groupBy(
            "context", "next_char"
        )
        matched = _collect_next_char_options(
            counts.agg(F.sum("occurrences").alias("occurrences"))
        ).join(draft_suffixes, "context")
        extended_draft = max_by(
            _append_sampled_char(random_value), length("context")
        ).alias("draft")
        drafts = materialize(matched.groupBy("draft_id").agg(extended_draft))
    return drafts


def _extend_by_joins(
    drafts: DataFrame, windows: DataFrame, random_values: list[Column], width: int
) -> DataFrame:
    """Extend the drafts by joining on the full context. Only the few unmatched drafts back off to shorter suffixes."""
    contexts = materialize(_collect_next_char_options(count_next_chars(windows, width)))
    is_full_width = length("context") == width
    full_lookup, backoff_lookup = (
        Lookup(contexts.filter(condition), ["context"], uses="total")
        for condition in (is_full_width, ~is_full_width)
    )
    for random_value in random_values:
        extended_draft = _append_sampled_char(random_value)
        joined = materialize(
            full_lookup.attach(drafts.withColumn("context", right("draft", lit(width))))
        )
        unmatched = joined.filter(isnull("total")).select("draft_id", "draft")
        backoff_matches = backoff_lookup.attach(
            unmatched.withColumn("context", explode(text_suffixes("draft", width - 1))),
            "inner",
            sparse=True,
        )
        backoff_drafts = backoff_matches.groupBy("draft_id").agg(
            max_by(extended_draft, length("context"))
        )
        drafts = (
            joined.dropna(subset="total")
            .select("draft_id", extended_draft.alias("draft"))
            .union(backoff_drafts)
        )
    return drafts


def _collect_next_char_options(counts: DataFrame) -> DataFrame:
    """Collect each context's next characters into ``options`` and sum their occurrences into ``total``."""
    options = sort_array(collect_list(struct("next_char", "occurrences"))).alias(
        "options"
    )
    return counts.groupBy("context").agg(options, F.sum("occurrences").alias("total"))


def _append_sampled_char(random_value: Column) -> Column:
    return concat(
        "draft", _weighted_choice(col("options"), random_value % col("total"))
    )


def _weighted_choice(options: Column, random_value: Column) -> Column:
    """Return the character whose range of cumulative occurrences contains ``random_value``."""

    def merge(acc: Column, option: Column) -> Column:
        choice = when(acc["left"] >= 0, option["next_char"]).otherwise(acc["choice"])
        return struct(
            (acc["left"] - option["occurrences"]).alias("left"), choice.alias("choice")
        )

    return aggregate(
        options, struct(random_value.alias("left"), lit("").alias("choice")), merge
    )["choice"]
