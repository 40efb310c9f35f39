"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word-level tags. When only document labels are available, ``tag_passages`` derives weak labels
by tagging words in toxic documents that are far more frequent there than in clean ones. A document's score is a
logistic function of its words' marginal probabilities, so an isolated word has less effect on a long document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrow_udf,
    col,
    concat,
    count_if,
    exp,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    rpad,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.functions.arrays import let
from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.functions.evaluation import evaluate_once
from sluicebox.llm.batches import limit_batch_bytes, slice_texts_by_bytes
from sluicebox.llm.crf import STEM_LENGTHS, Tagger, split_words
from sluicebox.llm.optimize import minimize
from sluicebox.llm.sampling import sample_per_label
from sluicebox.operators.lookups import Lookup
from sluicebox.scratch import materialize
from sluicebox.sources.tables import load_table, save_table

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_PASSAGE_PATTERN = rf"(?:[{_WORD_CHARS}]++[^{_WORD_CHARS}]*+){{1,32}}"
_TAGGER_SCHEMA = (
    "slots array<int>, weights array<float>, bias double, stickiness double"
)
_EVIDENCE_SCHEMA = "words bigint, mass double, peak double, spans array<struct<start: bigint, end: bigint>>"
# Initial value and regularization target for calibration: the odds equal the toxic-word ``mass``.
_DEFAULT_COEFFICIENTS = (0.0, 1.0, 0.0, 0.0)
_BYTES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    coefficients: Sequence[float] = _DEFAULT_COEFFICIENTS

    def save(self, spark: SparkSession, path: str) -> None:
        row = _tagger_to_arrow(self.tagger).append_column(
            "coefficients", [[list(self.coefficients)]]
        )
        save_table(spark.createDataFrame(row), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        *tagger_params, coefficients = load_table(spark, path).first()
        return cls(Tagger(*tagger_params), coefficients)


def fit_toxicity(
    labeled: DataFrame, documents_per_class: int = 4000, seed: int = DEFAULT_SEED
) -> ToxicityModel:
    """Train on the ``text`` and ``toxic`` (1 or 0) columns, sampling about ``documents_per_class`` texts per class.

    Rows with a null text or label are ignored, and duplicates count once. Without toxic examples, all scores are low.
    """
    labeled = labeled.select("text", (col("toxic").cast("int") > 0).alias("toxic"))
    sample = sample_per_label(labeled, "toxic", documents_per_class, seed)
    tagger = fit_tagger(
        materialize(tag_passages(sample, find_cue_words(sample))), seed=seed
    )
    return ToxicityModel(tagger, _calibrate(sample, tagger))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``spans``, using only each row's full text.

    ``spans`` holds the (start, end) code point offsets, end exclusive, of each run of words with toxic probability
    above 0.5. Null texts and texts without words score 0. Preserves all rows, including duplicates, with no shuffle.
    """
    limit_batch_bytes(docs.sparkSession)
    evidence = _compute_evidence(col("text"), model.tagger)
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.coefficients, _calibration_features(evidence))
    )
    score = when(evidence["words"] > 0, F.round(1 / (1 + exp(-log_odds)), 9)).otherwise(
        0.0
    )
    return docs.withColumns(
        {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "spans": evidence["spans"],
        }
    )


def find_cue_words(
    labeled: DataFrame,
    min_ratio: float = 8.0,
    min_llr: float = 10.0,
    limit: int = 20_000,
) -> list[str]:
    """Return up to ``limit`` words that are indicative of toxic texts, most frequent first.

    The word or one of its stems must occur in multiple toxic texts, at ``min_ratio`` or more times its rate in clean
    texts, with a log-likelihood ratio of at least ``min_llr`` against equal rates. Occurrences with the same two
    neighbors count once; otherwise every rare word in a toxic text with many near-duplicates would be selected.
    """

    def with_context(words: Column) -> Column:
        def to_occurrence(word: Column, index: Column) -> Column:
            context_hash = xxhash64(get(words, index - 1), get(words, index + 1))
            return struct(word.alias("word"), context_hash.alias("context"))

        return transform(words, to_occurrence)

    toxic, word = col("toxic"), col("word")
    occurrences = labeled.select(
        toxic, evaluate_once(when(toxic, xxhash64("text"))).alias("owner"), "text"
    )
    occurrences = occurrences.select(
        toxic, "owner", inline(let(_words(col("text")), with_context))
    )
    occurrences = occurrences.groupBy(toxic, word, "context").agg(
        F.min("owner").alias("owner")
    )
    aggregates = count_if(toxic), count_if(~toxic), F.min("owner"), F.max("owner")
    word_stats = materialize(
        occurrences.groupBy(word)
        .agg(*aggregates)
        .toDF("word", "hits", "misses", "first", "last")
    )
    total_toxic, total_clean = word_stats.agg(F.sum("hits"), F.sum("misses")).first()
    if not total_toxic or not total_clean:
        return []

    n_toxic = col("hits")
    n_clean = col("misses")
    prior = total_toxic / (total_toxic + total_clean)
    is_enriched = n_toxic / total_toxic >= min_ratio * n_clean / total_clean
    llr_terms = [
        when(n > 0, n * log(n / (n_toxic + n_clean) / p))
        for n, p in ((n_toxic, prior), (n_clean, 1 - prior))
    ]
    stems = array(
        concat(word, lit(" ")), *(rpad(word, length, " ") for length in STEM_LENGTHS)
    )
    stemmed = word_stats.withColumn("stem", explode(array_distinct(stems)))
    stem_stats = stemmed.groupBy("stem").agg(
        F.sum(n_toxic), F.sum(n_clean), F.min("first") != F.max("last")
    )
    stem_stats = stem_stats.toDF("stem", "hits", "misses", "is_shared").filter(
        col("is_shared") & is_enriched
    )
    cue_stems = materialize(
        stem_stats.filter(sum(map(zeroifnull, llr_terms)) >= min_llr).select("stem")
    )
    cues = (
        Lookup(cue_stems, ["stem"])
        .attach(stemmed.filter(is_enriched), "inner")
        .select(word, n_toxic)
        .distinct()
    )
    return [
        cue.word for cue in cues.orderBy(n_toxic.desc(), word).limit(limit).collect()
    ]


def tag_passages(labeled: DataFrame, cue_words: Sequence[str]) -> DataFrame:
    """Split texts into passages of ``words``, with ``tags`` set to true for cue words in toxic texts.

    Passages are deduplicated per class so that texts with many near-duplicates do not dominate the training data.
    """

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cue_array = pa.array(cue_words, pa.string())
        for batch in batches:
            words = batch["words"]
            tags = pc.and_(
                pc.is_in(words.flatten(), cue_array),
                batch["toxic"].take(words.value_parent_indices()),
            )
            yield pa.record_batch(
                {"words": words, "tags": pa.ListArray.from_arrays(words.offsets, tags)}
            )

    passages = labeled.select(
        "toxic",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("text"),
    )
    passages = passages.distinct().select("toxic", _words(col("text")).alias("words"))
    return passages.mapInArrow(tag_batches, "words array<string>, tags array<boolean>")


def fit_tagger(
    tagged: DataFrame,
    max_passages: int = 8000,
    penalty: float = 0.3,
    iterations: int = 50,
    seed: int = DEFAULT_SEED,
) -> Tagger:
    """Fit the CRF on short passages of ``words`` with aligned boolean ``tags``, either hand-annotated or derived.

    Training runs in a single task, on a random sample of up to ``max_passages`` rows with a toxic word and up to
    ``max_passages`` without. Rows with nulls or mismatched array lengths are dropped.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        words = pc.list_flatten(sample["words"]).combine_chunks().dictionary_encode()
        tags = pc.list_flatten(sample["tags"]).to_numpy()
        row_ids = pc.list_parent_indices(sample["tags"]).to_numpy()
        vocabulary = words.dictionary.to_pylist()
        return _tagger_to_arrow(
            Tagger.fit(
                vocabulary, words.indices.to_numpy(), tags, row_ids, penalty, iterations
            )
        )

    is_valid = (
        (size("words") == size("tags"))
        & forall("words", isnotnull)
        & forall("tags", isnotnull)
    )
    valid_df = tagged.filter(is_valid).select(
        "words", "tags", random_key("passage", seed, "words", "tags").alias("draw")
    )
    has_span = array_contains("tags", True)
    toxic_df, clean_df = (
        valid_df.filter(cond).orderBy("draw").limit(max_passages)
        for cond in (has_span, ~has_span)
    )
    fitted = (
        toxic_df.union(clean_df)
        .repartition(1)
        .groupBy()
        .applyInArrow(fit, _TAGGER_SCHEMA)
        .collect()
    )
    return Tagger(*fitted[0]) if fitted else Tagger.blank()


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(f"[{_WORD_CHARS}]+"), 0)


def _tagger_to_arrow(tagger: Tagger) -> pa.Table:
    return pa.table(
        {
            name: [getattr(tagger, name)]
            for name in ("slots", "weights", "bias", "stickiness")
        }
    )


def _compute_evidence(text: Column, tagger: Tagger) -> Column:
    @arrow_udf(_EVIDENCE_SCHEMA)
    def compute_batch_evidence(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[rows].fill_null("").to_pylist()
            for rows in slice_texts_by_bytes(texts, _BYTES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [_aggregate_marginals(chunk, tagger) for chunk in chunks]
        )

    return compute_batch_evidence(make_valid_utf8(text))


def _aggregate_marginals(texts: Sequence[str], tagger: Tagger) -> pa.StructArray:
    """Aggregate word marginals into a word count, ``mass``, ``peak`` and toxic spans for each text.

    ``mass`` sums squared marginals so that the many low-probability words in a long text contribute little.
    """
    words = split_words(texts)
    marginals = tagger.marginals(words)
    mass, peak = np.zeros((2, len(texts)))
    np.add.at(mass, words.owners, marginals**2)
    np.maximum.at(peak, words.owners, marginals)

    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | (
        np.diff(words.owners[toxic_indices], prepend=-1) > 0
    )
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    flat_spans = pa.StructArray.from_arrays(
        [words.starts[first], words.ends[last]], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(words.owners[first], np.arange(len(texts) + 1)), flat_spans
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [word_counts, mass, peak, spans], ["words", "mass", "peak", "spans"]
    )


def _calibration_features(evidence: Column) -> list[Column]:
    return [
        lit(1.0),
        log(evidence["mass"] + 0.01),
        evidence["peak"],
        log((evidence["words"] + 100) / 400),
    ]


def _calibrate(sample: DataFrame, tagger: Tagger) -> list[float]:
    """Fit a logistic regression on the calibration features, reweighting each class to its distinct text count."""
    features = _calibration_features(_compute_evidence(col("text"), tagger))
    rows = np.array(
        sample.select("toxic", "weight", *features).collect(), float
    ).reshape(-1, len(features) + 2)
    rows = rows[np.lexsort(rows.T)]
    labels = rows[:, 0].astype(int)
    feature_matrix = rows[:, 2:]
    prior = np.array(_DEFAULT_COEFFICIENTS)
    weights = rows[:, 1] * len(rows) / max(rows[:, 1].sum(), 1)

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = feature_matrix @ coefficients
        softplus = np.logaddexp(0, log_odds)
        loss = (
            weights @ (softplus - labels * log_odds)
            + (coefficients - prior) @ (coefficients - prior) / 2
        )
        return (
            loss,
            (weights * (np.exp(log_odds - softplus) - labels)) @ feature_matrix
            + coefficients
            - prior,
        )

    return minimize(loss_and_gradient, prior, iterations=200).round(6).tolist()
