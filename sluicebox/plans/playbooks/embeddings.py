"""Generate text embeddings for questions and playbooks with any embedding model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from sluicebox.operators.inference import EmbeddingModel, embed
from sluicebox.operators.neighbours import CosineSearch, select_valid_vectors
from sluicebox.operators.partitioning import spread
from sluicebox.plans.playbooks.knowledge import (
    PLAYBOOKS_PER_QUESTION,
    QUESTION_VECTOR_COLUMN,
    hits,
    validate_playbook_ids,
)
from sluicebox.sources.tables import save_table

# Bag-of-words models produce many equal cosine similarities; round so floating-point error does not break ties.
SIMILARITY_DECIMALS = 9


def embed_texts(
    df: DataFrame, text_col: str, model: EmbeddingModel, output: str
) -> DataFrame:
    """Save and return ``df`` with ``text_col`` replaced by ``status``, ``embedding``, ``error`` and ``elapsed_s``.

    ``status`` is 'ok', 'model_error', or 'no_<text_col>' when the text is null.
    """
    responses = spread(df).withColumn("_call", embed(text_col, model))
    status = (
        when(isnull(text_col), f"no_{text_col}")
        .when(isnotnull("_call.error"), "model_error")
        .otherwise("ok")
    )
    result_cols = [
        status.alias("status"),
        col("_call.output").alias("embedding"),
        "_call.error",
        "_call.elapsed_s",
    ]
    return save_table(
        responses.select(
            *[name for name in df.columns if name != text_col], *result_cols
        ),
        output,
    )


def embed_playbooks(
    playbooks: DataFrame, model: EmbeddingModel, output: str
) -> DataFrame:
    """Embed each playbook's description, then save and return the embeddings keyed by ``kb_id``."""
    descriptions = validate_playbook_ids(playbooks).select(
        "kb_id", "response_description"
    )
    return embed_texts(descriptions, "response_description", model, output)


def build_playbook_search(
    embedded_playbooks: DataFrame, k: int = PLAYBOOKS_PER_QUESTION
) -> CosineSearch:
    """Build a cosine similarity search over the output of ``embed_playbooks``."""
    return CosineSearch(
        select_valid_vectors(embedded_playbooks, "kb_id", "embedding"),
        k,
        SIMILARITY_DECIMALS,
    )


def reembed_and_search(
    questions: DataFrame,
    playbooks: DataFrame,
    model: EmbeddingModel,
    output: str,
    k: int = PLAYBOOKS_PER_QUESTION,
) -> DataFrame:
    """Re-embed questions and playbooks with the same model and return each question's ``k`` nearest playbooks.

    Overwrites the ``playbook_vectors``, ``question_vectors`` and ``not_embedded`` tables in ``output``.
    """
    playbook_embeddings = embed_playbooks(
        playbooks, model, f"{output}/playbook_vectors"
    )
    question_embeddings = embed_texts(
        questions.select("question_id", "prompt"),
        "prompt",
        model,
        f"{output}/question_vectors",
    )
    statuses = playbook_embeddings.selectExpr(
        "'playbook' AS kind", "kb_id AS id", "status", "error"
    ).union(
        question_embeddings.selectExpr("'question'", "question_id", "status", "error")
    )
    save_table(statuses.filter(col("status") != "ok"), f"{output}/not_embedded")
    return hits(
        question_embeddings.withColumnRenamed("embedding", QUESTION_VECTOR_COLUMN),
        build_playbook_search(playbook_embeddings, k),
    )
