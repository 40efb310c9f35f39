"""Train and evaluate the spam classifiers. Messages are assigned to splits before any model is fitted."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    posexplode,
    reverse,
    struct,
    when,
)

from sluicebox.functions.numbers import logistic
from sluicebox.operators import metrics, text_classifier
from sluicebox.operators.lookups import broadcast_if_small
from sluicebox.operators.splits import filter_by_split, with_split
from sluicebox.operators.text_classifier import (
    EPOCHS,
    UNIGRAM_HASHER,
    TermHasher,
    TextModel,
)
from sluicebox.operators.word_vectors import (
    VECTOR_SIZE,
    train_word_vectors,
    compute_mean_vectors,
)
from sluicebox.plans.messages import intake
from sluicebox.plans.messages.classifiers import Classifier
from sluicebox.plans.messages.rebalancing import rebalance
from sluicebox.plans.messages.tokens import normalize
from sluicebox.scratch import materialize
from sluicebox.session import run_concurrently
from sluicebox.sources.tables import save_table, save_tables

BIGRAM_HASHER = TermHasher(buckets=2**19, pairs=True)
# Synthetic words are out of vocabulary, so only their subword features carry a useful spam signal.
BIGRAM_SUBWORD_HASHER = replace(BIGRAM_HASHER, subword_size=4)


class TrainingResult(NamedTuple):
    """A trained classifier and its scored messages (``tokens``, ``split_name``, ``probability``, ``prediction``)."""

    classifier: Classifier
    predictions: DataFrame


def train_model(
    tokenized_df: DataFrame,
    train_df: DataFrame | None = None,
    terms: TermHasher = UNIGRAM_HASHER,
) -> TextModel:
    """Fit naive Bayes on the training split, or on ``train_df`` if given, and calibrate on the validation split."""
    model = text_classifier.fit_naive_bayes(
        filter_by_split(tokenized_df, "train") if train_df is None else train_df, terms
    )
    return text_classifier.calibrate(model, filter_by_split(tokenized_df, "validation"))


def learn_plain(messages: DataFrame, lexicon: DataFrame) -> TrainingResult:
    """Train on the lowercased training split without rebalancing, and score all messages."""
    tokenized_df = materialize(with_split(normalize(messages, lexicon), "msg_id"))
    model = train_model(tokenized_df, terms=BIGRAM_HASHER)
    return TrainingResult(
        Classifier(model, lexicon, keep_case=False),
        model.with_predictions(tokenized_df),
    )


def learn_rebalanced(
    messages: DataFrame, lexicon: DataFrame, output: str
) -> TrainingResult:
    """Train on the rebalanced training split with case preserved, and score all messages.

    ``dropped`` flags training messages removed by downsampling. Rebalancing tables are written to ``output``.
    """
    tokenized_df = materialize(
        with_split(normalize(messages, lexicon, keep_case=True), "msg_id")
    )
    rebalanced = rebalance(filter_by_split(tokenized_df, "train"), output)
    model = train_model(tokenized_df, rebalanced.kept, BIGRAM_SUBWORD_HASHER)
    dropped_flags_df = broadcast_if_small(
        rebalanced.dropped_ids.withColumn("dropped", lit(True))
    )
    flagged_df = tokenized_df.join(dropped_flags_df, "msg_id", "left").fillna(
        {"dropped": False}
    )
    return TrainingResult(
        Classifier(model, lexicon, keep_case=True), model.with_predictions(flagged_df)
    )


def classify_by_mean_vector(
    tokenized_df: DataFrame, max_iter: int = EPOCHS, min_count: int = 10
) -> DataFrame:
    """Classify messages by mean-pooled vectors, learned for words with at least ``min_count`` training occurrences."""
    tokenized_df = materialize(with_split(tokenized_df, "msg_id"))
    vectors_df = train_word_vectors(
        filter_by_split(tokenized_df, "train"), min_count=min_count
    ).filter("in_vocabulary")
    pooled_df = compute_mean_vectors(
        tokenized_df,
        materialize(vectors_df.withColumnRenamed("token", "word")),
        VECTOR_SIZE,
    )
    pooled_df = materialize(
        pooled_df.withColumn("features", array_to_vector("mean_vector"))
    )
    # Add one zero-vector row per class so the model can be fitted even when a class is absent.
    zero_vector = array_to_vector(array_repeat(lit(0.0), VECTOR_SIZE))
    placeholders_df = tokenized_df.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("int"), zero_vector
    )
    estimator = LogisticRegression(maxIter=max_iter, regParam=0.001)
    model = estimator.fit(
        filter_by_split(pooled_df, "train")
        .select("label", "features")
        .union(placeholders_df)
    )
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.transform(pooled_df).select(
        "msg_id", "label", "split_name", probability
    )
    return scored_df.withColumn("prediction", metrics.predicted_class())


def train_plain(raw: DataFrame, lexicon: DataFrame, output: str) -> DataFrame:
    """Train the plain classifier from raw rows, and write its test reports and ``model`` to ``output``.

    Returns the predictions.
    """
    classifier, predictions = learn_plain(
        intake.validate_and_save_messages(raw, output), lexicon
    )
    return _save_training_outputs(classifier, predictions.drop("tokens"), output)


def train_rebalanced(raw: DataFrame, lexicon: DataFrame, output: str) -> DataFrame:
    """Run the same pipeline as ``train_plain`` for the rebalanced classifier."""
    classifier, predictions = learn_rebalanced(
        intake.validate_and_save_messages(raw, output), lexicon, output
    )
    return _save_training_outputs(classifier, predictions.drop("tokens"), output)


def train_sequence(raw: DataFrame, lexicon: DataFrame, output: str) -> DataFrame:
    """Run the same pipeline as ``train_plain`` and measure the classifier's sensitivity to word order.

    ``reversed_probability`` is the spam probability for the same ``tokens`` in reverse order.
    """
    classifier, predictions = learn_plain(
        intake.validate_and_save_messages(raw, output), lexicon
    )
    reversed_df = predictions.select(
        struct("*").alias("forwards"), reverse("tokens").alias("tokens")
    )
    scored_df = classifier.model.with_predictions(reversed_df).selectExpr(
        "forwards.*", "probability AS reversed_probability"
    )
    columns = [
        "msg_id",
        "label",
        "tokens",
        "split_name",
        "probability",
        "reversed_probability",
        "prediction",
    ]
    return _save_training_outputs(classifier, scored_df.select(*columns), output)


def compare_versions(raw: DataFrame, lexicon: DataFrame, output: str) -> DataFrame:
    """Compare per-class precision, recall and F1 of the plain and rebalanced classifiers on the same test set.

    Both models are saved to the paths from ``get_version_folders`` so that the better one can be deployed.
    """
    messages = materialize(intake.deduplicate_messages(raw))

    def train_and_evaluate(
        version: str, train_fn: Callable[[DataFrame, DataFrame], TrainingResult]
    ) -> DataFrame:
        classifier, predictions = train_fn(messages, lexicon)
        classifier.save(get_version_folders(output)[version])
        metrics_df = metrics.per_class_metrics(
            metrics.evaluate(filter_by_split(predictions, "test"))
        )
        return metrics_df.select(lit(version).alias("model_version"), "*")

    plain_metrics_df, rebalanced_metrics_df = run_concurrently(
        raw.sparkSession,
        partial(train_and_evaluate, "plain", learn_plain),
        partial(
            train_and_evaluate, "rebalanced", partial(learn_rebalanced, output=output)
        ),
    )
    return save_table(
        plain_metrics_df.union(rebalanced_metrics_df), f"{output}/comparison"
    )


def get_version_folders(output: str) -> dict[str, str]:
    return {
        version: f"{output}/models/{version}" for version in ("plain", "rebalanced")
    }


def compute_training_history(
    tokenized_df: DataFrame, epochs: int = EPOCHS
) -> DataFrame:
    """Compute loss and accuracy on the training and validation splits after each epoch."""
    split_names = ("train", "validation")
    tokenized_df = materialize(
        filter_by_split(with_split(tokenized_df, "msg_id"), *split_names)
    )
    models = list(
        text_classifier.train_epochs(filter_by_split(tokenized_df, "train"), epochs)
    )
    log_odds_by_epoch = posexplode(text_classifier.log_odds(models)).alias(
        "place", "log_odds"
    )
    scored_df = tokenized_df.select("split_name", "label", log_odds_by_epoch)
    scored_df = scored_df.withColumns(
        {"epoch": col("place") + 1, "probability": logistic(col("log_odds"))}
    )
    metrics_df = metrics.evaluate(scored_df, ["epoch", "split_name"])
    agg_exprs = [
        F.max(when(col("split_name") == split_name, col(metric_col))).alias(
            f"{split_name}_{suffix}"
        )
        for split_name in split_names
        for metric_col, suffix in (("log_loss", "loss"), ("accuracy", "accuracy"))
    ]
    epochs_df = tokenized_df.sparkSession.range(1, epochs + 1, 1, 1).selectExpr(
        "int(id) AS epoch"
    )
    return epochs_df.join(metrics_df, "epoch", "left").groupBy("epoch").agg(*agg_exprs)


def compute_spam_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix counts, accuracy and cross-entropy of the scored messages."""
    column_mapping = {
        "row_count": "messages",
        "true_positives": "true_spam",
        "false_positives": "false_spam",
        "true_negatives": "true_ham",
        "false_negatives": "false_ham",
    }
    return metrics.evaluate(scored_df).withColumnsRenamed(column_mapping)


def _save_training_outputs(
    classifier: Classifier, predictions: DataFrame, output: str
) -> DataFrame:
    jobs = partial(_write_report, predictions, output), partial(
        classifier.save, f"{output}/model"
    )
    return run_concurrently(predictions.sparkSession, *jobs)[0]


def _write_report(predictions: DataFrame, output: str) -> DataFrame:
    saved_df = save_table(predictions, f"{output}/predictions")
    test_df = filter_by_split(saved_df, "test")
    class_report_df = metrics.class_report(metrics.evaluate(test_df))
    save_tables(
        {
            "test_metrics": compute_spam_metrics(test_df),
            "test_class_report": class_report_df,
        },
        output,
    )
    return saved_df
