"""Load and query a playbook knowledge base from a document store with string IDs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, when

from sluicebox.operators.inference import LanguageModel
from sluicebox.operators.lookups import Lookup
from sluicebox.operators.ordering import with_row_number
from sluicebox.operators.translation import ArrayLookup
from sluicebox.plans.playbooks.advice import QuestionAnswerer
from sluicebox.scratch import materialize, store
from sluicebox.sources.catalog import SCHEMAS
from sluicebox.sources.tables import save_tables

ID_FIELD = "_id"


class DocumentValidationResult(NamedTuple):
    playbooks: DataFrame
    rejected: DataFrame


def read_documents(
    spark: SparkSession,
    path: str | None,
    id_field: str = ID_FIELD,
    source_format: str = "json",
    **options,
) -> DataFrame:
    """Read playbooks from a document store export or connector, renaming ``id_field`` to ``document_id``."""
    schema = SCHEMAS["playbooks"].replace("kb_id bigint", f"`{id_field}` string")
    return spark.read.load(path, source_format, schema, **options).withColumnRenamed(
        id_field, "document_id"
    )


def validate_documents(documents: DataFrame) -> DocumentValidationResult:
    """Assign the surrogate key ``kb_id`` in code point order of ``document_id``, so ties resolve to the lowest ID.

    Documents with a null ID, and all that share an ID, are rejected with ``reason`` 'no_id' or 'repeated_id'.
    """
    documents = store(documents)
    id_counts = documents.groupBy("document_id").agg(count("*").alias("uses"))
    duplicate_ids = Lookup(
        materialize(id_counts.filter("uses > 1").dropna()), ["document_id"], uses="uses"
    )
    reason = when(isnull("document_id"), "no_id").when(isnotnull("uses"), "repeated_id")
    validated = (
        duplicate_ids.attach(documents).withColumn("reason", reason).drop("uses")
    )
    playbooks = with_row_number(
        validated.filter(isnull("reason")).drop("reason"), ["document_id"], "kb_id"
    )
    return DocumentValidationResult(playbooks, validated.filter(isnotnull("reason")))


def answer_from_documents(
    questions: DataFrame,
    documents_path: str,
    model: LanguageModel,
    output: str,
    id_field: str = ID_FIELD,
    tasks: int | None = None,
    **read_options,
) -> DataFrame:
    """Answer questions from the documents at ``documents_path``, passing ``read_options`` to ``read_documents``.

    Returns the ``answers`` table in ``output``, where ``document_ids`` lists the matches in rank order.
    The ``rejected_documents`` table is saved alongside it.
    """
    playbooks, rejected = validate_documents(
        read_documents(questions.sparkSession, documents_path, id_field, **read_options)
    )
    answers = QuestionAnswerer(playbooks).answers(questions, model, tasks)
    with_doc_ids = ArrayLookup(playbooks.select("kb_id", "document_id")).apply(
        answers, "kb_ids"
    )
    tables = {
        "answers": with_doc_ids.withColumnRenamed("kb_ids", "document_ids"),
        "rejected_documents": rejected,
    }
    return save_tables(tables, output)["answers"]
