"""Training word embeddings and converting token lists to vectors.

Vector tables have a unique ``word`` and its ``embedding``; text tables have a ``tokens`` column.
"""

import math

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.operators.lookups import (
    BROADCAST_BYTES_CONF,
    Lookup,
    get_broadcast_threshold,
)
from sluicebox.operators.translation import ArrayLookup
from sluicebox.scratch import materialize

VECTOR_SIZE = 100
CONTEXT_WINDOW = 20
MIN_COUNT = 200
# In-vocabulary token occurrences per skip-gram task. Limits how much text each task holds.
SKIPGRAM_USES_PER_TASK = 2_000_000
# Scalar weight updates per skip-gram task. Large enough to train effectively while bounding task runtime.
SKIPGRAM_UPDATES_PER_TASK = 5_000_000_000

# Spark uses codegen for an aggregation with this many sums; with 100 it falls back to interpreted execution.
_SUMS_PER_BLOCK = 25
_FLOAT_BYTES = 4
_MIN_SKIPGRAM_TASKS = 2


def train_word_vectors(
    texts_df: DataFrame,
    size: int = VECTOR_SIZE,
    window: int = CONTEXT_WINDOW,
    min_count: int = MIN_COUNT,
    seed: int = DEFAULT_SEED,
    skipgram: bool = False,
    skipgram_tasks: int | None = None,
) -> DataFrame:
    """Return ``occurrences``, ``in_vocabulary`` and ``embedding`` (null if out of vocabulary) per distinct ``token``.

    By default, vectors come from co-occurrence counts, which need no shared model and scale to any vocabulary.
    ``skipgram`` trains Word2Vec instead, and fails if its two weight matrices exceed the broadcast threshold. It
    averages the results of ``skipgram_tasks`` tasks, so keep that low enough for each to have sufficient training
    data. The default task count scales with the training workload and is independent of the cluster.
    """
    texts_df = materialize(
        texts_df.select(monotonically_increasing_id().alias("text_id"), "tokens")
    )
    counts_df = (
        texts_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )
    counts_df = materialize(
        counts_df.withColumn("in_vocabulary", col("occurrences") >= min_count)
    )
    vocab_df = counts_df.filter("in_vocabulary")
    vocab_size, total_occurrences = vocab_df.agg(
        count("*"), F.sum("occurrences")
    ).first()
    if vocab_size == 0:
        return counts_df.withColumn("embedding", lit(None).cast("array<float>"))
    if skipgram and 2 * _FLOAT_BYTES * size * vocab_size > get_broadcast_threshold(
        texts_df.sparkSession
    ):
        raise ValueError(
            f"Skip-gram weights for {vocab_size} words exceed {BROADCAST_BYTES_CONF}; raise that or min_count"
        )
    if skipgram:
        num_tasks = skipgram_tasks or _skipgram_task_count(
            texts_df, vocab_df, total_occurrences, size, window
        )
        vectors_df = _train_skipgram_vectors(
            texts_df, num_tasks, size, window, min_count, seed
        )
    else:
        vectors_df = _apply_random_projection(
            _compute_ppmi(texts_df, vocab_df.select("token"), window), size, seed
        )
    return counts_df.join(vectors_df, "token", "left")


def build_padded_sequences(texts_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Replace ``tokens`` with a ``known_tokens`` count and their vectors in ``padded``, left-padded with zeros.

    All sequences have the same length. The other columns must form a unique key. ``texts_df`` is scanned twice.
    """
    # Count in a separate pass to avoid materializing all the vectors just to find the maximum length.
    known_flags_df = ArrayLookup(vectors_df.select("word", lit(True))).apply(
        texts_df, "tokens"
    )
    known_count = F.size("tokens")
    max_length = known_flags_df.agg(F.max(known_count)).first()[0] or 0
    zero_vector = array_repeat(lit(0.0).cast("float"), _infer_vector_size(vectors_df))
    sequences_df = ArrayLookup(vectors_df.select("word", "embedding")).apply(
        texts_df, "tokens"
    )
    padded = concat(array_repeat(zero_vector, max_length - known_count), "tokens")
    return sequences_df.withColumns(
        {"known_tokens": known_count, "padded": padded}
    ).drop("tokens")


def compute_mean_vectors(
    texts_df: DataFrame, vectors_df: DataFrame, size: int | None = None
) -> DataFrame:
    """Replace ``tokens`` with ``known_tokens`` and ``unknown_tokens`` counts and the known tokens' ``mean_vector``.

    ``size`` is the output dimension and defaults to that of the longest embedding. The other columns must form
    a unique key. Partial aggregation means only one row per text is shuffled.
    """
    lookup = Lookup(
        vectors_df.select("word", "embedding", lit(True).alias("listed")), ["word"]
    )
    id_columns = [name for name in texts_df.columns if name != "tokens"]
    indices = range(size or _infer_vector_size(vectors_df))
    means_sql = ", ".join(
        f"coalesce(try_divide(sum(get(embedding, {i})), count(listed)), 0D)"
        for i in indices
    )
    return (
        lookup.attach_to_elements(texts_df, "tokens")
        .groupBy(*id_columns)
        .agg(
            count("listed").cast("int").alias("known_tokens"),
            (count("position") - count("listed")).cast("int").alias("unknown_tokens"),
            expr(f"array({means_sql})").cast("array<double>").alias("mean_vector"),
        )
    )


def _infer_vector_size(vectors_df: DataFrame) -> int:
    return vectors_df.agg(F.max(array_size("embedding"))).first()[0] or 0


def _skipgram_task_count(
    texts_df: DataFrame, vocab_df: DataFrame, uses: int, size: int, window: int
) -> int:
    """Return the number of tasks needed to bound both tokens and weight updates per task.

    Each (word, context) pair updates ``size`` weights per bit of the word's Huffman code, so the cost per token
    grows with text length and vocabulary size.
    """
    known_flags_df = ArrayLookup(vocab_df.select("token", lit(True))).apply(
        texts_df, "tokens"
    )
    known_count = F.size("tokens").cast("long")
    # Each token's window radius is sampled from 1 to ``window``, giving ``window + 1`` context words on average.
    num_pairs = known_flags_df.agg(
        F.sum(known_count * least(known_count - 1, lit(window + 1)))
    ).first()[0]
    # The mean Huffman code length is within one bit of the entropy of the word distribution.
    probability = col("occurrences") / uses
    code_length = max(
        vocab_df.agg(F.sum(-probability * log2(probability))).first()[0], 1
    )
    tasks_for_updates = math.ceil(
        num_pairs * code_length * size / SKIPGRAM_UPDATES_PER_TASK
    )
    return max(
        tasks_for_updates, math.ceil(uses / SKIPGRAM_USES_PER_TASK), _MIN_SKIPGRAM_TASKS
    )


def _train_skipgram_vectors(
    texts_df: DataFrame, tasks: int, size: int, window: int, min_count: int, seed: int
) -> DataFrame:
    word2vec = Word2Vec(
        inputCol="tokens",
        vectorSize=size,
        windowSize=window,
        minCount=min_count,
        numPartitions=tasks,
        seed=seed,
    )
    vectors_df = word2vec.fit(texts_df).getVectors()
    return vectors_df.select(
        col("word").alias("token"),
        vector_to_array("vector", "float32").alias("embedding"),
    )


def _compute_ppmi(texts_df: DataFrame, vocab_df: DataFrame, window: int) -> DataFrame:
    """Compute positive pointwise mutual information (PPMI) for word pairs within ``window`` positions.

    This is the matrix that skip-gram factorises (Levy and Goldberg, NIPS 2014), computed with aggregations only.
    """
    in_vocab_df = ArrayLookup(vocab_df.select("token", "token")).apply(
        texts_df, "tokens"
    )
    exploded_df = in_vocab_df.selectExpr(
        "tokens", "posexplode(tokens) AS (place, token)"
    )
    right_context_df = exploded_df.selectExpr(
        "token", f"explode(slice(tokens, place + 2, {window})) AS context"
    )
    symmetric_pairs_sql = "stack(2, token, context, context, token) AS (token, context)"
    pairs_df = (
        right_context_df.groupBy("token", "context")
        .count()
        .selectExpr(symmetric_pairs_sql, "count")
    )
    pairs_df = materialize(
        pairs_df.groupBy("token", "context").agg(F.sum("count").alias("together"))
    )
    marginals_df = materialize(
        pairs_df.groupBy("token").agg(F.sum("together").alias("token_pairs"))
    )
    total_pairs = marginals_df.agg(F.sum("token_pairs")).first()[0] or 0
    pairs_df = Lookup(marginals_df, ["token"], uses="token_pairs").attach(pairs_df)
    pairs_df = Lookup(
        marginals_df.toDF("context", "context_pairs"), ["context"], uses="context_pairs"
    ).attach(pairs_df)
    pmi = log(col("together") / col("token_pairs") * total_pairs / col("context_pairs"))
    ppmi_df = pairs_df.select("token", "context", pmi.alias("weight")).filter(
        "weight > 0"
    )
    # Give each word a unique dummy context with a small weight to avoid zero vectors.
    return ppmi_df.union(vocab_df.selectExpr("token", "' ' || token", "0.001D"))


def _apply_random_projection(weights: DataFrame, size: int, seed: int) -> DataFrame:
    """Reduce each word's weights to ``size`` dimensions with a random sign projection, roughly preserving angles."""
    block_id = explode(lit(list(range(math.ceil(size / _SUMS_PER_BLOCK)))))
    sign_bits = random_key("context signs", seed, "block", "context")
    sums_sql = ", ".join(
        f"sum(weight * (2 * getbit(signs, {bit}) - 1))"
        for bit in range(_SUMS_PER_BLOCK)
    )
    blocks_df = (
        weights.withColumn("block", block_id)
        .withColumn("signs", sign_bits)
        .groupBy("token", "block")
        .agg(
            expr(f"array({sums_sql}) AS sums"),
            expr(f"sqrt({size} * sum(weight * weight)) AS scale"),
        )
        .selectExpr("token", "block", "transform(sums, x -> float(x / scale)) AS part")
    )
    embedding = flatten(sort_array(collect_list(struct("block", "part")))["part"])
    return blocks_df.groupBy("token").agg(
        F.slice(embedding, 1, size).alias("embedding")
    )
