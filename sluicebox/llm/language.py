"""Language identification by cross-parsing (Ziv and Merhav 1993).

A text is greedily parsed into the longest phrases that occur in each language's reference text. Encoding a phrase
costs the logarithm of the reference length, so the phrase count scaled by that cost estimates the cross entropy.
The language with the lowest encoding cost is predicted.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.llm.batches import limit_batch_bytes, slice_texts_by_bytes
from sluicebox.llm.sampling import sample_per_label
from sluicebox.llm.suffix_automaton import (
    PADDING,
    build_suffix_automaton,
    count_phrases,
)
from sluicebox.operators.lookups import BROADCAST_BYTES_CONF, fits_broadcast
from sluicebox.operators.ordering import top_n_per_group
from sluicebox.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.2
_MODEL_SCHEMA = "lang string, population bigint, reference_bytes bigint, edges binary"
_PASSAGE_LENGTH = 256
# Texts are split into lanes of this many bytes for vectorised parsing; phrases never cross a lane boundary.
_LANE_BYTES = 512
_BYTES_PER_CHUNK = 8 * 2**20


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    reference_bytes: int = 2**16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model on the ``text`` and ``lang`` columns, returning a table with one suffix automaton per language.

    Each language's reference text holds up to ``reference_bytes`` of random passages from a sample of about
    ``documents_per_language`` texts. Rows with a null language or no letters are ignored. Both texts and passages
    are deduplicated.
    """

    def build_model_row(passages: pa.Table) -> pa.Table:
        reference = " ".join(passages.sort_by("rank")["passage"].to_pylist())
        reference = (
            b" %b " % b" ".join(reference.encode().split())[: reference_bytes - 2]
        )
        model = (
            passages.select(["lang", "population"])
            .slice(0, 1)
            .append_column("reference_bytes", [[len(reference)]])
        )
        return model.append_column(
            "edges", [[build_suffix_automaton(reference).tobytes()]]
        )

    sample = sample_per_label(labelled_docs, "lang", documents_per_language, seed)
    passages = regexp_extract_all(
        _normalize_text(col("text")), lit(rf"\S.{{0,{_PASSAGE_LENGTH}}}\S{{0,32}}"), 0
    )
    passages = sample.select(
        "lang", "population", explode(passages).alias("passage")
    ).distinct()
    order_by = [random_key("passage", seed, "passage"), "passage"]
    sampled_passages = top_n_per_group(
        passages, ["lang"], order_by, 3 * reference_bytes // _PASSAGE_LENGTH + 1, "rank"
    )
    return materialize(
        sampled_passages.groupBy("lang").applyInArrow(build_model_row, _MODEL_SCHEMA)
    )


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score``, using only the full text of each row. Preserves all rows, without a shuffle.

    ``score`` is the probability of the predicted language relative to all other languages and a raw-byte baseline, so
    it is near 0 for unknown scripts and gibberish. Ties are broken by language frequency, then by name. Null texts
    and texts without letters get 'und' with score 0, as do all texts if the model is empty.
    """
    if not fits_broadcast(model):
        raise ValueError(
            f"The language model exceeds {BROADCAST_BYTES_CONF}; raise that or lower reference_bytes"
        )
    languages_by_frequency = sorted(
        model.collect(), key=lambda language: (-language.population, language.lang)
    )
    broadcast_languages = docs.sparkSession.sparkContext.broadcast(
        languages_by_frequency
    )

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice].fill_null(b"").to_pylist()
            for chunk_slice in slice_texts_by_bytes(texts, _BYTES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [_predict_languages(chunk, broadcast_languages.value) for chunk in chunks]
        )

    limit_batch_bytes(docs.sparkSession)
    prediction = identify(_normalize_text(col("text")).cast("binary"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_known_languages(
    docs: DataFrame, model: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, unchanged.

    If the model is empty, return all rows whose text contains a letter.
    """
    if model.isEmpty():
        return docs.filter(_has_letter(col("text")))
    predictions = identify_languages(
        docs.select(struct("*").alias("document"), "text"), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("document.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Return the lower-cased words, separated and surrounded by single spaces, or null if there are no letters."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return when(_has_letter(text), regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def _predict_languages(
    texts: Sequence[bytes], languages: Sequence[Row]
) -> pa.StructArray:
    lengths = np.array([len(text) for text in texts])
    lane_counts = -(-lengths // _LANE_BYTES)
    padded = b"".join(
        text.ljust(num_lanes * _LANE_BYTES, PADDING)
        for text, num_lanes in zip(texts, lane_counts.tolist())
    )
    lanes = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T
    )
    text_indices = np.repeat(np.arange(len(texts)), lane_counts)

    # A phrase is encoded as a reference offset or one of 256 literal bytes. The last row represents 'und'.
    bits = np.full((len(languages) + 1, len(texts)), np.inf)
    for costs, language in zip(bits, languages):
        phrase_counts = count_phrases(
            np.frombuffer(language.edges, "<i4").reshape(-1, 3), lanes
        )
        costs[:] = np.bincount(text_indices, phrase_counts, len(texts)) * np.log2(
            language.reference_bytes + 256
        )
    scores = np.exp2(-bits.min(axis=0) - np.logaddexp2.reduce([*-bits, -8.0 * lengths]))
    labels = pa.array([*(language.lang for language in languages), UNDETERMINED])
    predictions = labels.take(
        np.where(lengths > 0, bits.argmin(axis=0), len(languages))
    )
    return pa.StructArray.from_arrays(
        [predictions, np.where(lengths > 0, scores, 0.0)], ["lang_pred", "score"]
    )
