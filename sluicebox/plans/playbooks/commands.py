"""CLI commands for the question-answering jobs. Pass a model as an endpoint URL, or 'stand-in' for a dry run."""

from pyspark.sql import SparkSession

from sluicebox.plans.playbooks import advice, embeddings
from sluicebox.plans.playbooks.documents import ID_FIELD, answer_from_documents
from sluicebox.sources.catalog import SCHEMAS
from sluicebox.sources.models import open_embedding_model, open_language_model
from sluicebox.sources.tables import stream_table, load_table
from sluicebox.streaming.runner import StreamConfig, await_all


def answer(
    spark: SparkSession,
    questions: str,
    playbooks: str,
    language_model: str,
    output: str,
    tasks: int | None = None,
) -> None:
    """Answer questions that have precomputed embeddings."""
    model = open_language_model(language_model)
    advice.answer_questions(
        load_table(spark, questions), load_table(spark, playbooks), model, output, tasks
    )


def answer_documents(
    spark: SparkSession,
    questions: str,
    documents: str,
    language_model: str,
    output: str,
    id_field: str = ID_FIELD,
    source_format: str = "json",
    tasks: int | None = None,
) -> None:
    """Answer questions from a document store export whose playbooks have string IDs."""
    questions_df = load_table(spark, questions)
    model = open_language_model(language_model)
    answer_from_documents(
        questions_df,
        documents,
        model,
        output,
        id_field,
        tasks,
        source_format=source_format,
    )


def answer_texts(
    spark: SparkSession,
    questions: str,
    playbooks: str,
    embedding_model: str,
    language_model: str,
    output: str,
    reembed_playbooks: bool = True,
    tasks: int | None = None,
) -> None:
    """Embed questions and answer them."""
    tables = load_table(spark, questions), load_table(spark, playbooks)
    models = open_embedding_model(embedding_model), open_language_model(language_model)
    advice.answer_from_text(*tables, *models, output, reembed_playbooks, tasks)


def embed(
    spark: SparkSession, texts: str, column: str, embedding_model: str, output: str
) -> None:
    """Embed one text column of any table."""
    embeddings.embed_texts(
        load_table(spark, texts), column, open_embedding_model(embedding_model), output
    )


def stream_answers(
    spark: SparkSession,
    questions: str,
    playbooks: str,
    language_model: str,
    output: str,
    every: str | None = None,
    tasks: int | None = None,
) -> None:
    """Answer questions from a streaming file source."""
    job = advice.AnswerStream(
        load_table(spark, playbooks), open_language_model(language_model), output, tasks
    )
    question_stream = stream_table(
        spark, questions, SCHEMAS["questions"], f"{output}/progress"
    )
    await_all(job.start(question_stream, StreamConfig(every)))
