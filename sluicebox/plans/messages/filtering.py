"""Spam filter training, batch scoring and streaming message routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.partitioning import spread
from sluicebox.operators.splits import with_split
from sluicebox.operators.text_classifier import TextModel
from sluicebox.plans.messages import intake
from sluicebox.plans.messages.tokens import Tokenizer
from sluicebox.plans.messages.training import train_model
from sluicebox.scratch import materialize
from sluicebox.sources.tables import Table, load_table, save_table, save_tables
from sluicebox.sources.versions import get_current_version_path, new_version
from sluicebox.streaming.runner import (
    AVAILABLE_NOW,
    StreamConfig,
    start_foreach_batch_query,
)


def train_spam_filter(raw: DataFrame, lexicon: DataFrame, folder: str) -> None:
    """Train a classifier on the training split and save it as the new current version in ``folder``.

    The stop words are saved with the model so that tokenization is the same for training and inference. Each
    message's split assignment is also saved.
    """
    spark = raw.sparkSession
    tokenized = (
        Tokenizer(lexicon).token_lists(intake.deduplicate_messages(raw)).drop("message")
    )
    tokenized = materialize(with_split(tokenized, "msg_id"))
    artifacts = {
        "model": train_model(tokenized).to_table(spark),
        "stop_words": lexicon.filter("is_stop"),
        "splits": tokenized.select("msg_id", "split_name"),
    }
    with new_version(spark, folder) as version_path:
        save_tables(artifacts, version_path)


class SpamFilter:
    """Loads and applies the current classifier saved in ``folder`` by ``train_spam_filter``."""

    def __init__(self, spark: SparkSession, folder: str):
        version_path = get_current_version_path(spark, folder)
        self.model = TextModel.from_table(load_table(spark, f"{version_path}/model"))
        self.tokenizer = Tokenizer(load_table(spark, f"{version_path}/stop_words"))
        self.splits = Table(spark, f"{version_path}/splits")

    def score(self, raw: DataFrame) -> DataFrame:
        """Parse each row that has message text, labelled or not, and add ``probability`` and ``prediction``."""
        return self.model.with_predictions(
            self.tokenizer.token_lists(spread(intake.parse_messages(raw)))
        ).drop("tokens")

    def with_training_split(self, scored: DataFrame) -> DataFrame:
        """Add the ``split_name`` assigned to each message at training time, or null if it had none."""
        return scored.join(self.splits.read(), "msg_id", "left")


def score_messages(raw: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score all messages with a saved classifier. Overwrites and returns the table at ``output``."""
    spam_filter = SpamFilter(raw.sparkSession, model_folder)
    scored = spam_filter.with_training_split(spam_filter.score(raw))
    return save_table(
        scored.select("msg_id", "label", "split_name", "probability", "prediction"),
        output,
    )


class MessageRouter:
    """Appends each incoming message to the ``inbox`` or ``spam`` table in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, spam_filter: SpamFilter):
        self.spam_filter = spam_filter
        self.routes = {
            name: Table(spark, f"{folder}/{name}") for name in ("inbox", "spam")
        }
        self.progress = f"{folder}/progress"

    def start(
        self, raw: DataFrame, pace: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch_query(
            raw, self.spam_filter.score, self._route, self.progress, pace
        )

    def routed(self) -> DataFrame:
        """Return all messages routed so far, each with its ``route``."""
        inbox, spam = (
            table.read().withColumn("route", lit(name))
            for name, table in self.routes.items()
        )
        return inbox.union(spam)

    def _route(self, scored: DataFrame, commit_id: str) -> None:
        for prediction, table in enumerate(self.routes.values()):
            route_messages = scored.filter(col("prediction") == prediction)
            table.append(
                route_messages.select("msg_id", "message", "probability"), commit_id
            )
