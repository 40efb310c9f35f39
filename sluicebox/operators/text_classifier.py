"""Linear text classifiers for DataFrames with ``tokens`` and a ``label`` of 0 or 1.

Feature hashing maps terms to a fixed number of buckets. This bounds both the model size and the data
collected to the driver during training, regardless of vocabulary size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    log,
)

from sluicebox.functions.numbers import logistic
from sluicebox.operators.metrics import predicted_class
from sluicebox.scratch import materialize

EPOCHS = 10
MAX_BUCKETS = 2**22

# Smoothing pseudocount per term, split across classes like the observed counts, so rare terms get small weights.
_PRIOR_TERM_COUNT = 5.0
_CALIBRATION_ITERATIONS = 100
# Priors: the identity scale, weight offset and intercept shift, and the label noise rate over 50 pseudo-observations.
_IDENTITY_CALIBRATION = np.array([1.0, 0.0, 0.0])
_ASSUMED_LABEL_NOISE = 0.02
# Each epoch overestimates the curvature, so a step larger than the Newton step is safe.
_STEP_SIZE = 1.8


@dataclass(frozen=True)
class TermHasher:
    """Feature hasher for tokens and, if ``subword_size`` is set, their lowercased character n-grams.

    ``pairs`` adds token bigrams, including boundary bigrams for the first and last tokens.
    """

    buckets: int = 2**18
    subword_size: int | None = None
    pairs: bool = False

    def __post_init__(self):
        if not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"A model has 1 to {MAX_BUCKETS} buckets, not {self.buckets}"
            )

    def hashed(self) -> Column:
        """Return the distinct bucket indices of a row's terms, plus a final intercept bucket shared by all rows."""
        terms_sql = "tokens"
        if self.subword_size:
            delimited_sql = "lower('<' || array_join(tokens, '> <') || '>')"
            terms_sql = f"tokens || regexp_extract_all({delimited_sql}, '(?=([^ ]{{{self.subword_size}}})).', 1)"
        if self.pairs:
            terms_sql += " || zip_with(array('<') || tokens, tokens || array('>'), (one, next) -> one || ' ' || next)"
        hashes_sql = f"transform({terms_sql}, term -> pmod(hash(term), {self.buckets}))"
        return expr(f"array_union({hashes_sql}, array({self.buckets}))")


UNIGRAM_HASHER = TermHasher()


@dataclass(frozen=True)
class TextModel:
    """Linear model of the log-odds of class 1, with one weight per bucket. The last weight is the intercept.

    ``noise`` is the label noise rate; predicted probabilities lie in ``[noise, 1 - noise]``.
    """

    terms: TermHasher
    weights: np.ndarray
    noise: float = 0.0

    def with_predictions(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``prediction``."""
        probability = logistic(log_odds([self])[0]) * (1 - 2 * self.noise) + self.noise
        return df.withColumn("probability", probability).withColumn(
            "prediction", predicted_class()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be saved as a table."""
        subword_size = pa.array([self.terms.subword_size], pa.int32())
        hasher_params = {"subword_size": subword_size, "pairs": [self.terms.pairs]}
        return spark.createDataFrame(
            pa.table(hasher_params | {"noise": [self.noise], "weights": [self.weights]})
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "TextModel":
        arrow_table = df.toArrow()
        weights = arrow_table["weights"][0].values.to_numpy()
        subword_size, pairs, noise = (
            arrow_table[name][0].as_py() for name in ("subword_size", "pairs", "noise")
        )
        return cls(TermHasher(len(weights) - 1, subword_size, pairs), weights, noise)


def log_odds(models: Sequence[TextModel], hashed_terms: Column | None = None) -> Column:
    """Return an array column of each model's log-odds of class 1. The models must use the same hasher settings."""
    broadcast_weights = SparkSession.active().sparkContext.broadcast(
        [model.weights for model in models]
    )

    @arrow_udf("array<double>")
    def score(buckets: pa.Array) -> pa.Array:
        logits = np.column_stack(
            [_sum_term_weights(weights, buckets) for weights in broadcast_weights.value]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * logits.shape[1], logits.ravel()
        )

    return score(models[0].terms.hashed() if hashed_terms is None else hashed_terms)


def fit_naive_bayes(
    train_df: DataFrame, hasher: TermHasher = UNIGRAM_HASHER
) -> TextModel:
    """Fit naive Bayes log-count ratios in a single pass. The result is independent of partitioning."""
    occurrences_df = train_df.select("label", explode(hasher.hashed()).alias("bucket"))
    counts_df = occurrences_df.groupBy("bucket").agg(*_class_counts())
    counts = _collect_bucket_matrix(counts_df, hasher.buckets + 1)
    term_counts = counts[:, :-1]
    row_counts = counts[:, -1:]
    # Exclude very rare terms, such as made-up words, which would deflate the other term frequencies in their class.
    totals = term_counts[:, term_counts.sum(axis=0) > 2].sum(axis=1, keepdims=True) + 1
    log_counts = np.log(
        np.hstack(
            [term_counts * totals.sum() / totals + _PRIOR_TERM_COUNT, row_counts + 1]
        )
    )
    return TextModel(hasher, log_counts[1] - log_counts[0])


def calibrate(model: TextModel, validation_df: DataFrame) -> TextModel:
    """Calibrate the weight scale, weight offset and intercept on held-out data.

    Naive Bayes treats correlated terms as independent, which makes it overconfident. Unrepresentative training
    data also biases every weight. A regression on each row's log-odds and term count estimates both effects.
    It is regularized towards the identity, so a small validation set has little effect on the model.
    """
    scored_df = _featurize(validation_df, model.terms).select(
        "label",
        log_odds([model], col("hashed"))[0].alias("log_odds"),
        F.size("hashed").alias("terms"),
    )
    # Bin both features on a log scale, so the number of bins is bounded regardless of row count.
    bins = scored_df.groupBy(
        "label", F.round(asinh("log_odds") * 32), F.round(log("terms") * 16)
    )
    bins = bins.agg(
        count("*").alias("rows"),
        avg("log_odds").alias("log_odds"),
        avg("terms").alias("terms"),
    )
    labels, counts, *features = map(
        np.asarray, bins.select("label", "rows", "log_odds", "terms").toArrow().columns
    )
    (scale, weight_offset, intercept_shift), noise = _fit_logistic_with_label_noise(
        np.column_stack([*features, np.ones(len(counts))]), labels, counts
    )
    weights = model.weights * scale + weight_offset
    weights[-1] += intercept_shift
    return TextModel(model.terms, weights, noise)


def train_epochs(
    train_df: DataFrame, epochs: int = EPOCHS, hasher: TermHasher = UNIGRAM_HASHER
) -> Iterator[TextModel]:
    """Train logistic regression with one full-batch update per epoch, yielding the model after each.

    MLlib does not expose weights between iterations, so it cannot produce a validation curve.
    """
    examples_df = materialize(_featurize(train_df, hasher))
    num_negatives, num_positives = examples_df.agg(*_class_counts()).first()
    weights = np.zeros(hasher.buckets + 1)
    weights[-1] = np.log((num_positives + 1) / (num_negatives + 1))
    for _ in range(epochs):
        gradient, curvature = _compute_loss_derivatives(examples_df, weights)
        weights = weights - _STEP_SIZE * gradient / (curvature + 1)
        yield TextModel(hasher, weights)


def _fit_logistic_with_label_noise(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Jointly fit logistic coefficients and the label noise rate. Ignoring noise would shrink the coefficients."""
    signs = 2.0 * labels - 1
    coefficients = np.zeros(features.shape[1])
    noise = _ASSUMED_LABEL_NOISE
    for _ in range(_CALIBRATION_ITERATIONS):
        label_prob = _sigmoid(signs * (features @ coefficients))
        clean_posterior = (
            (1 - noise) * label_prob / (noise + (1 - 2 * noise) * label_prob)
        )
        gradient = (
            features.T @ (counts * signs * (clean_posterior - label_prob))
            + _IDENTITY_CALIBRATION
            - coefficients
        )
        hessian = (
            features.T * counts * label_prob * (1 - label_prob)
        ) @ features + np.eye(len(coefficients))
        coefficients += np.linalg.solve(hessian, gradient)
        noise = (counts @ (1 - clean_posterior) + 1) / (
            counts.sum() + 1 / _ASSUMED_LABEL_NOISE
        )
    return coefficients, float(noise)


def _compute_loss_derivatives(
    examples_df: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Compute the per-bucket gradient of the total cross-entropy, and its curvature for a simultaneous update."""
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient, curvature = np.zeros((2, len(broadcast_weights.value)))
        for batch in batches:
            buckets = batch["hashed"].flatten().to_numpy()
            lengths = batch["hashed"].value_lengths().to_numpy()
            probability = _sigmoid(
                _sum_term_weights(broadcast_weights.value, batch["hashed"])
            )
            error = probability - batch["label"].to_numpy()
            # Floor the curvature: it is near zero for a confident misclassification, but grows as the step corrects it.
            row_curvature = (
                np.maximum(probability * (1 - probability), np.abs(error) / 4) * lengths
            )
            gradient += np.bincount(buckets, error.repeat(lengths), len(gradient))
            curvature += np.bincount(
                buckets, row_curvature.repeat(lengths), len(gradient)
            )
        nonzero = np.flatnonzero(curvature)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "slope": gradient[nonzero],
                "curvature": curvature[nonzero],
            }
        )

    partial_sums_df = examples_df.mapInArrow(
        compute_partial_sums, "bucket bigint, slope double, curvature double"
    )
    return _collect_bucket_matrix(
        partial_sums_df.groupBy("bucket").sum("slope", "curvature"), len(weights)
    )


def _class_counts() -> list[Column]:
    return [count_if(col("label") == label) for label in (0, 1)]


def _featurize(df: DataFrame, hasher: TermHasher) -> DataFrame:
    return df.select("label", hasher.hashed().alias("hashed"))


def _collect_bucket_matrix(sums_df: DataFrame, size: int) -> np.ndarray:
    """Collect per-bucket sums into a dense matrix with one row per aggregate and one column per bucket."""
    buckets, *columns = (column.to_numpy() for column in sums_df.toArrow().columns)
    matrix = np.zeros((len(columns), size))
    matrix[:, buckets] = columns
    return matrix


def _sum_term_weights(weights: np.ndarray, hashed_terms: pa.ListArray) -> np.ndarray:
    row_indices = np.arange(len(hashed_terms)).repeat(
        hashed_terms.value_lengths().to_numpy()
    )
    return np.bincount(
        row_indices, weights[hashed_terms.flatten().to_numpy()], len(hashed_terms)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
