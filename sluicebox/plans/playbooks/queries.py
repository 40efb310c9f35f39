"""Question-answering jobs exposed as queries over a directory of input tables. Writes go to a scratch directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, size

from sluicebox.plans.playbooks import advice, embeddings, knowledge
from sluicebox.scratch import create_scratch_folder
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.sources.models import (
    EchoLanguageModel,
    HostedEmbeddingModel,
    HostedLanguageModel,
    WordHashEmbedding,
)
from sluicebox.streaming.runner import await_all

logger = logging.getLogger(__name__)

EMBEDDING_URL_SETTING = "spark.sluicebox.embeddingUrl"
LANGUAGE_URL_SETTING = "spark.sluicebox.languageUrl"


def playbook_vector_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dimensions, status and norm of each playbook's stored embedding."""
    return knowledge.build_embedding_report(read_table(spark, sf_dir, "playbooks"))


def playbook_top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four nearest playbooks for each question, with their titles."""
    return knowledge.find_top_matches(*_questions_and_playbooks(spark, sf_dir))


def playbook_top_matches_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return four playbooks for each question using approximate nearest neighbour search."""
    return knowledge.find_approx_matches(*_questions_and_playbooks(spark, sf_dir))


def playbook_nearest_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six nearest logged questions for each playbook."""
    questions, playbooks = _questions_and_playbooks(spark, sf_dir)
    return knowledge.find_nearest_questions(playbooks, questions)


def playbook_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each playbook is retrieved for the logged questions."""
    return knowledge.count_retrievals(*_questions_and_playbooks(spark, sf_dir))


def question_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the language model prompt for each question that has text and at least one match."""
    questions, playbooks = _questions_and_playbooks(spark, sf_dir)
    prompts = (
        advice.QuestionAnswerer(playbooks)
        .with_prompts(questions.drop("asked_at"))
        .filter(isnull("obstacle"))
    )
    return prompts.select(
        "question_id", size("kb_ids").alias("hits"), "context", "model_prompt"
    )


def embed_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each question's embedding or failure reason, using the stub embedding model."""
    texts = read_table(spark, sf_dir, "questions").select("question_id", "prompt")
    return embeddings.embed_texts(
        texts, "prompt", WordHashEmbedding(), create_scratch_folder(spark)
    ).drop("error")


def playbook_reembed_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the four nearest playbooks for each question after re-embedding both with the stub model."""
    questions, playbooks = _questions_and_playbooks(spark, sf_dir)
    return embeddings.reembed_and_search(
        questions, playbooks, WordHashEmbedding(), create_scratch_folder(spark)
    )


def answer_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each question's answer or failure reason, using the stub language model."""
    questions, playbooks = _questions_and_playbooks(spark, sf_dir)
    answers = advice.answer_questions(
        questions, playbooks, EchoLanguageModel(), create_scratch_folder(spark)
    )
    return answers.select("question_id", "status", "kb_ids", "answer", "elapsed_s")


def question_stream_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all questions as a stream and return the resulting answers table."""
    job = advice.AnswerStream(
        read_table(spark, sf_dir, "playbooks"),
        EchoLanguageModel(),
        create_scratch_folder(spark),
    )
    await_all(job.start(stream_table(spark, sf_dir, "questions")))
    return job.answers.read().select(
        "question_id", "asked_at", "status", "kb_ids", "answer"
    )


def answer_questions_hosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed and answer each question using the two hosted model URLs in the session config.

    If neither URL is set, performs a dry run with the stub models; the ``models`` column records the mode.
    Raises ``ValueError`` if only one URL is set.
    """
    embedding_url = spark.conf.get(EMBEDDING_URL_SETTING, None)
    language_url = spark.conf.get(LANGUAGE_URL_SETTING, None)
    if embedding_url and language_url:
        mode = "hosted"
        models = (
            HostedEmbeddingModel(embedding_url),
            HostedLanguageModel(language_url),
        )
    elif embedding_url or language_url:
        raise ValueError(
            f"Set both {EMBEDDING_URL_SETTING} and {LANGUAGE_URL_SETTING}, or neither for a dry run"
        )
    else:
        logger.warning(
            "%s and %s are not set; using stand-in models",
            EMBEDDING_URL_SETTING,
            LANGUAGE_URL_SETTING,
        )
        mode = "stand-in"
        models = (WordHashEmbedding(), EchoLanguageModel())
    answers = advice.answer_from_text(
        *_questions_and_playbooks(spark, sf_dir), *models, create_scratch_folder(spark)
    )
    return answers.withColumn("models", lit(mode))


def _questions_and_playbooks(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "questions"), read_table(
        spark, sf_dir, "playbooks"
    )
