"""CLI commands for the corpus operators. Inputs are Parquet files or tables written by another command."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import inline

from sluicebox.llm import (
    credentials,
    impact_search,
    language,
    mixing,
    simhash,
    toxicity,
    two_fit,
)
from sluicebox.llm.fingerprints import (
    SCALE,
    estimate_containment,
    fingerprint_documents,
)
from sluicebox.llm.token_shards import write_token_shards
from sluicebox.llm.tokens import SEQUENCE_LENGTH
from sluicebox.llm.warc import fetch_pages, read_warc, resolve_revisits, write_warc
from sluicebox.sources.tables import load_table, save_table, save_tables


def fingerprint(
    spark: SparkSession, documents: str, output: str, scale: int = SCALE
) -> None:
    """Compute a sketch of each document, sampling shingles at a rate of 1/scale."""
    save_table(
        fingerprint_documents(load_table(spark, documents), scale).select(
            "doc_id", "sketch"
        ),
        output,
    )


def overlap(
    spark: SparkSession, sketches: str, collection: str, output: str, scale: int = SCALE
) -> None:
    """Estimate each document's containment in a collection. Both inputs must be sketches at this scale or smaller."""
    save_table(
        estimate_containment(
            load_table(spark, sketches), load_table(spark, collection), scale
        ),
        output,
    )


def deduplicate(
    spark: SparkSession, documents: str, output: str, radius: int = simhash.RADIUS
) -> None:
    """Keep one document from each near-duplicate cluster."""
    save_table(
        simhash.drop_near_duplicates(load_table(spark, documents), radius), output
    )


def scan(
    spark: SparkSession,
    documents: str,
    output: str,
    reach: int = credentials.MAX_LINK_DISTANCE,
) -> None:
    """List the document id, kind and offsets of every secret and linked credential component, omitting its text."""
    scanned_df = credentials.scan_secrets(load_table(spark, documents), reach)
    save_table(scanned_df.select("doc_id", inline("spans")), output)


def redact(
    spark: SparkSession,
    documents: str,
    output: str,
    reach: int = credentials.MAX_LINK_DISTANCE,
) -> None:
    """Replace secrets and their linked credential components with a placeholder."""
    save_table(credentials.redact_secrets(load_table(spark, documents), reach), output)


def learn_languages(spark: SparkSession, labelled: str, model: str) -> None:
    """Train a language ID model on the text and lang columns and save it."""
    save_table(language.fit_language_model(load_table(spark, labelled)), model)


def identify_languages(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Add each document's predicted language and confidence using a saved model."""
    save_table(
        language.identify_languages(
            load_table(spark, documents), load_table(spark, model)
        ),
        output,
    )


def learn_toxicity(spark: SparkSession, labelled: str, model: str) -> None:
    """Train a toxicity model on the text and toxic columns and save it."""
    toxicity.fit_toxicity(load_table(spark, labelled)).save(spark, model)


def score_toxicity(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Add each document's toxicity score and toxic spans using a saved model."""
    save_table(
        toxicity.score_toxicity(
            load_table(spark, documents), toxicity.ToxicityModel.load(spark, model)
        ),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1,
    max_repeats: int = 2,
) -> None:
    """Mix sources by weight (e.g. web=5,books=2) and write the documents and report tables."""
    source_weights = {
        source: float(weight)
        for source, weight in (entry.rsplit("=", 1) for entry in weights.split(","))
    }
    docs = load_table(spark, documents)
    plan = mixing.plan_mix(docs, source_weights, share, max_repeats)
    save_tables(
        {"documents": mixing.apply_mix(docs, plan), "report": mixing.mix_report(plan)},
        output,
    )


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> None:
    """Pack documents into sequences with best-two-fit bin packing and write a table of their token ids."""
    save_table(
        two_fit.pack_documents(load_table(spark, documents), tokenizer, length), output
    )


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> None:
    """Write documents as NumPy matrices of packed token ids, with their segments and positions."""
    write_token_shards(load_table(spark, documents), output, tokenizer, length)


def search(
    spark: SparkSession, embeddings: str, queries: str, output: str, k: int = 10
) -> None:
    """Run an exact top-k maximum inner product search for each query."""
    corpus_df, queries_df = (
        impact_search.quantise(load_table(spark, path))
        for path in (embeddings, queries)
    )
    save_table(
        impact_search.search(impact_search.build_index(corpus_df), queries_df, k),
        output,
    )


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write web pages as seekable WARC files with an index."""
    write_warc(load_table(spark, pages), output)


def extract(spark: SparkSession, folder: str, output: str) -> None:
    """Read all records of a WARC archive into a table, resolving revisit records to their full payloads."""
    save_table(resolve_revisits(read_warc(spark, folder)), output)


def fetch(spark: SparkSession, folder: str, wanted: str, output: str) -> None:
    """Use the archive index to read only the pages whose page_id appears in the given table."""
    save_table(fetch_pages(load_table(spark, wanted), folder), output)
