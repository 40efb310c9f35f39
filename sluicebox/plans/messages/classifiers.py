"""Persistence of trained classifiers with their preprocessing settings, and batch inference on new exports."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sluicebox.operators import metrics
from sluicebox.operators.text_classifier import TextModel
from sluicebox.plans.messages import intake
from sluicebox.plans.messages.tokens import normalize
from sluicebox.session import run_concurrently
from sluicebox.sources.tables import load_table, save_table, save_tables
from sluicebox.sources.versions import get_current_version_path, new_version


@dataclass(frozen=True)
class Classifier:
    """A text model bundled with the preprocessing settings used to train it."""

    model: TextModel
    lexicon: DataFrame
    keep_case: bool

    def score(self, messages: DataFrame) -> DataFrame:
        """Replace ``message`` with ``tokens``, ``probability`` and ``prediction``.

        The remaining columns must uniquely identify a row.
        """
        return self.model.with_predictions(
            normalize(messages, self.lexicon, self.keep_case)
        )

    def save(self, folder: str) -> None:
        """Save this classifier as the new current version in ``folder``."""
        spark = self.lexicon.sparkSession
        weights = self.model.to_table(spark).withColumn(
            "keep_case", lit(self.keep_case)
        )
        with new_version(spark, folder) as version_path:
            save_tables({"weights": weights, "lexicon": self.lexicon}, version_path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        version_path = get_current_version_path(spark, folder)
        weights, lexicon = (
            load_table(spark, f"{version_path}/{name}")
            for name in ("weights", "lexicon")
        )
        return cls(
            TextModel.from_table(weights),
            lexicon,
            weights.select("keep_case").first().keep_case,
        )


def classify_records(
    records: DataFrame, model_paths: Mapping[str, str], output: str
) -> DataFrame:
    """Score records with a non-null message using each saved classifier; ``model_paths`` maps names to folders.

    Writes and returns the ``scored`` table in ``output``. Also writes ``class_report`` for the labelled records.
    """
    spark = records.sparkSession
    label = intake.encode_label(col("label_name")).alias("label")
    messages = records.dropna(subset="message").select(
        "file_id", "record_no", label, "message"
    )

    def score_with_model(name: str) -> DataFrame:
        scored = (
            Classifier.load(spark, model_paths[name])
            .score(messages)
            .withColumn("model_version", lit(name))
        )
        return scored.select(
            "file_id",
            "record_no",
            "model_version",
            "label",
            "tokens",
            "probability",
            "prediction",
        )

    def build_class_report(name: str) -> DataFrame:
        labelled = predictions.filter(col("model_version") == name).dropna(
            subset="label"
        )
        return metrics.class_report(metrics.evaluate(labelled)).select(
            lit(name).alias("model_version"), "*"
        )

    scored_dfs = run_concurrently(
        spark, *[partial(score_with_model, name) for name in model_paths]
    )
    predictions = save_table(reduce(DataFrame.union, scored_dfs), f"{output}/scored")
    save_table(
        reduce(DataFrame.union, map(build_class_report, model_paths)),
        f"{output}/class_report",
    )
    return predictions
