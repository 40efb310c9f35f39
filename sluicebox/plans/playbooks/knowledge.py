"""The incident playbook knowledge base, with similarity searches between playbooks and logged questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    when,
)

from sluicebox.functions.vectors import is_usable, norm, vector_status
from sluicebox.operators.cell_learning import fit_cells
from sluicebox.operators.lookups import Lookup, broadcast_if_small
from sluicebox.operators.neighbours import (
    CosineSearch,
    search_large_corpus,
    select_valid_vectors,
)
from sluicebox.scratch import materialize
from sluicebox.sources.catalog import SCHEMAS

PLAYBOOK_VECTOR_COLUMN = "embedded_response_description"
QUESTION_VECTOR_COLUMN = "prompt_embedding"

PLAYBOOKS_PER_QUESTION = 4
QUESTIONS_PER_PLAYBOOK = 6
TARGET_RECALL = 0.97


def read_playbooks(
    spark: SparkSession, source_format: str, path: str | None = None, **options
) -> DataFrame:
    """Read playbooks from any Spark source, such as 'parquet' or 'json', that has an integer ``kb_id``."""
    return spark.read.load(path, source_format, SCHEMAS["playbooks"], **options)


def build_embedding_report(playbooks: DataFrame) -> DataFrame:
    """Report which stored embeddings are valid for search. Reads only the ID and embedding columns."""
    vector = col(PLAYBOOK_VECTOR_COLUMN)
    return playbooks.select(
        "kb_id",
        array_size(vector).alias("dimensions"),
        vector_status(vector).alias("status"),
        when(is_usable(vector), norm(vector)).alias("norm"),
    )


def validate_playbook_ids(playbooks: DataFrame) -> DataFrame:
    """Raise ``ValueError`` if any ``kb_id`` is null or duplicated, since a match must identify one playbook."""
    row_count, id_count = playbooks.agg(count("*"), count_distinct("kb_id")).first()
    if id_count < row_count:
        raise ValueError(
            f"{row_count} playbooks have only {id_count} distinct kb_id; for ids that are text, see read_documents"
        )
    return playbooks


def playbook_vectors(playbooks: DataFrame) -> DataFrame:
    return select_valid_vectors(
        validate_playbook_ids(playbooks), "kb_id", PLAYBOOK_VECTOR_COLUMN
    )


def question_vectors(questions: DataFrame) -> DataFrame:
    return select_valid_vectors(questions, "question_id", QUESTION_VECTOR_COLUMN)


def hits(questions: DataFrame, search: CosineSearch, *extra_cols: str) -> DataFrame:
    """Return one row per match: ``question_id``, ``hit_rank``, ``kb_id``, ``similarity`` and any ``extra_cols``."""
    matched = search.with_matches(questions, "question_id", QUESTION_VECTOR_COLUMN)
    exploded = matched.select(
        "question_id", *extra_cols, posexplode("matches").alias("place", "hit")
    )
    return exploded.selectExpr(
        "question_id",
        "place + 1 AS hit_rank",
        "hit.id AS kb_id",
        "hit.similarity",
        *extra_cols,
    )


def find_top_matches(
    questions: DataFrame, playbooks: DataFrame, k: int = PLAYBOOKS_PER_QUESTION
) -> DataFrame:
    """Return each question's ``k`` nearest playbooks, with their titles."""
    matches = hits(questions, CosineSearch(playbook_vectors(playbooks), k))
    titles = Lookup(playbooks.select("kb_id", "incident"), ["kb_id"])
    return titles.attach(titles.steady(matches)).select(*matches.columns, "incident")


def find_approx_matches(
    questions: DataFrame,
    playbooks: DataFrame,
    k: int = PLAYBOOKS_PER_QUESTION,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return each question's ``k`` approximate nearest playbooks, probing just enough cells to reach ``recall``."""
    corpus = playbook_vectors(playbooks)
    cells = fit_cells(corpus, question_vectors(questions), k, recall)
    return hits(questions, CosineSearch(corpus, k, cells=cells))


def find_nearest_questions(
    playbooks: DataFrame, questions: DataFrame, k: int = QUESTIONS_PER_PLAYBOOK
) -> DataFrame:
    """Return each playbook's ``k`` nearest logged questions, with their text."""
    matches = search_large_corpus(
        playbook_vectors(playbooks), question_vectors(questions), k
    )
    matches = materialize(
        matches.selectExpr(
            "query AS kb_id", "hit_rank", "id AS question_id", "similarity"
        )
    )
    return questions.join(broadcast_if_small(matches), "question_id").select(
        *matches.columns, "prompt"
    )


def count_retrievals(
    questions: DataFrame, playbooks: DataFrame, k: int = PLAYBOOKS_PER_QUESTION
) -> DataFrame:
    """Count retrievals per playbook, including playbooks that are never retrieved."""
    matches = hits(questions, CosineSearch(playbook_vectors(playbooks), k), "asked_at")
    stats = matches.groupBy("kb_id").agg(
        count("*").alias("times_retrieved"),
        count_if(col("hit_rank") == 1).alias("times_first"),
        avg("similarity").alias("mean_similarity"),
        F.max("asked_at").alias("last_asked_at"),
    )
    return (
        playbooks.select("kb_id")
        .join(stats, "kb_id", "left")
        .fillna(0, ["times_retrieved", "times_first"])
    )
