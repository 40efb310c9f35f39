"""Answer incident questions with retrieval-augmented generation (RAG) over playbooks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.vectors import is_usable
from sluicebox.operators.inference import EmbeddingModel, LanguageModel, complete
from sluicebox.operators.neighbours import CosineSearch
from sluicebox.operators.translation import ArrayLookup
from sluicebox.plans.playbooks.embeddings import (
    embed_playbooks,
    embed_texts,
    build_playbook_search,
)
from sluicebox.plans.playbooks.knowledge import (
    PLAYBOOKS_PER_QUESTION,
    QUESTION_VECTOR_COLUMN,
    playbook_vectors,
)
from sluicebox.sources.tables import Table, save_table
from sluicebox.streaming.runner import AVAILABLE_NOW, StreamConfig, start_append_query

# Templates for each playbook's context line (incident, steps) and for the full prompt (question, context).
PLAYBOOK_LINE_TEMPLATE = (
    "For the considered incident %s it is recommended to do the following: %s"
)
PROMPT_TEMPLATE = """Answer this question:
%s
by analyzing and synthesizing the following information:
%s
and justify your choice of recommendation briefly after you give the recommendations."""

# Sampling parameters for the language model.
GENERATION_PARAMETERS = {
    "temperature": 0.8,
    "top_p": 0.9,
    "top_k": 50,
    "max_new_tokens": 250,
    "repetition_penalty": 1.0,
    "return_full_text": False,
}


class QuestionAnswerer:
    """Answers questions from a knowledge base that is prepared once and reused across tables or micro-batches.

    Searches the playbooks' stored embeddings by default; pass ``search`` to use different ones.
    """

    def __init__(self, playbooks: DataFrame, search: CosineSearch | None = None):
        self.search = search or CosineSearch(
            playbook_vectors(playbooks), PLAYBOOKS_PER_QUESTION
        )
        text_cols = [
            coalesce(name, lit("None"))
            for name in ("incident", "incident_response_steps")
        ]
        self.lines = ArrayLookup(
            playbooks.select("kb_id", format_string(PLAYBOOK_LINE_TEMPLATE, *text_cols))
        )

    def with_prompts(self, questions: DataFrame) -> DataFrame:
        """Replace the embedding column with ``kb_ids``, ``context``, ``model_prompt`` and ``obstacle``.

        When ``model_prompt`` is null, ``obstacle`` holds the reason: 'no_prompt', 'no_embedding' or 'no_match'.
        """
        masked = questions.withColumn(
            QUESTION_VECTOR_COLUMN,
            when(isnotnull("prompt"), col(QUESTION_VECTOR_COLUMN)),
        )
        skip_reason = (
            when(isnull("prompt"), "no_prompt")
            .when(~is_usable(QUESTION_VECTOR_COLUMN), "no_embedding")
            .when(size("matches") == 0, "no_match")
        )
        matched = self.search.with_matches(
            masked, "question_id", QUESTION_VECTOR_COLUMN
        )
        match_ids = col("matches.id")
        matched = matched.withColumns(
            {"obstacle": skip_reason, "kb_ids": match_ids, "context": match_ids}
        )
        with_context = self.lines.apply(
            matched.drop(QUESTION_VECTOR_COLUMN, "matches"), "context"
        )
        context = array_join("context", "\n")
        model_prompt = when(
            isnull("obstacle"), format_string(PROMPT_TEMPLATE, "prompt", context)
        )
        return with_context.withColumns(
            {"context": context, "model_prompt": model_prompt}
        )

    def answers(
        self, questions: DataFrame, model: LanguageModel, tasks: int | None = None
    ) -> DataFrame:
        """Replace the prompt and embedding with ``status``, ``kb_ids``, ``answer``, ``error`` and ``elapsed_s``.

        ``tasks`` sets how many tasks call the model, to stay within a service's rate limit.
        """
        prompts = self.with_prompts(questions)
        prompts = prompts.repartition(tasks, "question_id") if tasks else prompts
        responses = prompts.withColumn(
            "_call", complete("model_prompt", model, GENERATION_PARAMETERS)
        )
        call_status = when(isnull("_call.error"), "ok").otherwise("model_error")
        return responses.select(
            *[
                name
                for name in questions.columns
                if name not in ("prompt", QUESTION_VECTOR_COLUMN)
            ],
            coalesce("obstacle", call_status).alias("status"),
            "kb_ids",
            col("_call.output").alias("answer"),
            "_call.error",
            "_call.elapsed_s",
        )


def answer_questions(
    questions: DataFrame,
    playbooks: DataFrame,
    model: LanguageModel,
    output: str,
    tasks: int | None = None,
) -> DataFrame:
    """Answer questions that have precomputed embeddings. Overwrites and returns the table at ``output``."""
    return save_table(
        QuestionAnswerer(playbooks).answers(questions, model, tasks), output
    )


def answer_from_text(
    questions: DataFrame,
    playbooks: DataFrame,
    embedding_model: EmbeddingModel,
    language_model: LanguageModel,
    output: str,
    reembed_playbooks: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Embed each question, retrieve its playbooks and answer it, recording the latency of both model calls.

    Questions and playbooks must share an embedding space, so pass ``reembed_playbooks=False`` only if the stored
    embeddings came from ``embedding_model``. Returns the ``answers`` table; the embeddings are saved alongside it.
    """
    search = None
    if reembed_playbooks:
        search = build_playbook_search(
            embed_playbooks(playbooks, embedding_model, f"{output}/playbook_vectors")
        )
    texts = questions.select("question_id", "prompt", col("prompt").alias("text"))
    embedded = embed_texts(
        texts, "text", embedding_model, f"{output}/question_vectors"
    ).selectExpr(
        "question_id",
        "prompt",
        f"embedding AS {QUESTION_VECTOR_COLUMN}",
        "error AS embedding_error",
        "elapsed_s AS embedding_elapsed_s",
    )
    return save_table(
        QuestionAnswerer(playbooks, search).answers(embedded, language_model, tasks),
        f"{output}/answers",
    )


class AnswerStream:
    """Streaming job that appends each question's answer or failure reason to the ``answers`` table."""

    def __init__(
        self,
        playbooks: DataFrame,
        model: LanguageModel,
        job_dir: str,
        tasks: int | None = None,
    ):
        self.adviser = QuestionAnswerer(playbooks)
        self.model = model
        self.tasks = tasks
        self.answers = Table(playbooks.sparkSession, f"{job_dir}/answers")
        self.progress = f"{job_dir}/progress"

    def start(
        self, questions: DataFrame, pace: StreamConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        answer_batch = partial(self.adviser.answers, model=self.model, tasks=self.tasks)
        return start_append_query(
            questions, self.answers, self.progress, pace, answer_batch
        )
