"""Queries that run each operator with its production settings on a folder of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from sluicebox.llm import (
    credentials,
    impact_search,
    language,
    mixing,
    simhash,
    token_shards,
    toxicity,
    two_fit,
    warc,
)
from sluicebox.llm.tables import read_corpus_table
from sluicebox.operators.lookups import Lookup
from sluicebox.operators.partitioning import spread
from sluicebox.scratch import materialize, create_scratch_folder


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strong match counts by kind, their digest, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return credentials.scan_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    is_held_out = _in_fold(2, folds=4)
    model = language.fit_language_model(
        read_corpus_table(spark, folder, "documents").filter(~is_held_out)
    )
    predictions = language.identify_languages(_read_texts(spark, folder), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the toxicity score and toxic spans of every document, holding out a fifth of the labels from training.

    A document with multiple labels is treated as toxic if any of them is toxic.
    """
    is_held_out = _in_fold(0, folds=5)
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    labels = Lookup(
        materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))),
        ["doc_id"],
    )
    model = toxicity.fit_toxicity(
        labels.attach(read_corpus_table(spark, folder, "documents"), "inner")
    )
    predictions = toxicity.score_toxicity(_read_texts(spark, folder), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "spans"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of every document piece."""
    return two_fit.plan_packing(read_corpus_table(spark, folder, "documents"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by integer inner product for each vector whose id is divisible by 100."""
    vectors = impact_search.quantise(read_corpus_table(spark, folder, "embeddings"))
    return impact_search.search(
        impact_search.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as training shards, and read back each sequence with its segments.

    ``input_ids`` and ``position_ids`` each hold 2,048 little-endian 16-bit integers, of which ``n_tokens`` are used.
    """
    output_folder = create_scratch_folder(spark)
    token_shards.write_token_shards(
        read_corpus_table(spark, folder, "documents"), output_folder
    )
    return token_shards.read_token_shards(spark, output_folder).withColumn(
        "n_tokens", array_max("cu_seqlens")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files, and read back the metadata of each record."""
    output_folder = create_scratch_folder(spark)
    warc.write_warc(read_corpus_table(spark, folder, "pages"), output_folder)
    return warc.read_warc(spark, output_folder).drop("record_id", "url", "payload")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    return mixing.mix_report(
        mixing.plan_mix(read_corpus_table(spark, folder, "documents"))
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
