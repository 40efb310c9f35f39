"""CLI commands for the message jobs. Inputs are Parquet files or tables written by another job."""

from typing import Literal

from pyspark.sql import SparkSession

from sluicebox.plans.messages import (
    classifiers,
    exploration,
    filtering,
    intake,
    terms,
    training,
)
from sluicebox.sources.catalog import SCHEMAS
from sluicebox.sources.tables import stream_table, load_table, save_table
from sluicebox.streaming.runner import StreamConfig, await_all


def ingest(
    spark: SparkSession, folder: str, output: str, pattern: str = "*.csv"
) -> None:
    """Ingest a folder of CSV exports in any encoding. The 'raw' output table is the input to the other commands."""
    save_table(
        intake.to_raw_rows(intake.ingest_folder(spark, folder, output, pattern)),
        f"{output}/raw",
    )


def explore(spark: SparkSession, raw: str, output: str) -> None:
    """Write the column profile, class balance and text feature distributions."""
    exploration.write_exploration_report(load_table(spark, raw), output)


def train(
    spark: SparkSession,
    raw: str,
    lexicon: str,
    output: str,
    version: Literal["plain", "rebalanced", "sequence"] = "plain",
) -> None:
    """Train and save a spam classifier, and evaluate it on the test set."""
    trainers = {
        "plain": training.train_plain,
        "rebalanced": training.train_rebalanced,
        "sequence": training.train_sequence,
    }
    trainers[version](load_table(spark, raw), load_table(spark, lexicon), output)


def compare(spark: SparkSession, raw: str, lexicon: str, output: str) -> None:
    """Evaluate the plain and rebalanced classifiers on the same test set, and save both."""
    training.compare_versions(
        load_table(spark, raw), load_table(spark, lexicon), output
    ).show()


def classify(
    spark: SparkSession, model: str, folder: str, output: str, pattern: str = "*.csv"
) -> None:
    """Classify the messages in a folder of CSV exports using a classifier saved by train or compare."""
    classifiers.classify_records(
        intake.ingest_folder(spark, folder, output, pattern), {model: model}, output
    )


def learn(spark: SparkSession, raw: str, lexicon: str, model: str) -> None:
    """Train and save a spam filter."""
    filtering.train_spam_filter(
        load_table(spark, raw), load_table(spark, lexicon), model
    )


def score(spark: SparkSession, raw: str, model: str, output: str) -> None:
    """Score all messages with a saved filter."""
    filtering.score_messages(load_table(spark, raw), model, output)


def stream_route(
    spark: SparkSession, raw: str, model: str, output: str, every: str | None = None
) -> None:
    """Route incoming messages to the inbox or spam table using a saved filter."""
    router = filtering.MessageRouter(spark, output, filtering.SpamFilter(spark, model))
    raw_stream = stream_table(spark, raw, SCHEMAS["sms_messages"], f"{output}/progress")
    await_all(router.start(raw_stream, StreamConfig(every)))


def stream_merge(
    spark: SparkSession, raw: str, output: str, every: str | None = None
) -> None:
    """Merge incoming messages into a deduplicated table."""
    raw_stream = stream_table(spark, raw, SCHEMAS["sms_messages"], f"{output}/progress")
    await_all(
        *intake.MessageMergeStream(spark, output).start(raw_stream, StreamConfig(every))
    )


def stream_terms(
    spark: SparkSession, raw: str, lexicon: str, output: str, every: str | None = None
) -> None:
    """Update the token counts per class as messages arrive."""
    job = terms.TermCountStream(spark, output, load_table(spark, lexicon))
    raw_stream = stream_table(spark, raw, SCHEMAS["sms_messages"], f"{output}/progress")
    await_all(job.start(raw_stream, StreamConfig(every)))
