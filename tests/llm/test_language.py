"""Tests for cross-parsing against a naive substring search, and for its accuracy on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from sluicebox.llm import queries
from sluicebox.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from sluicebox.llm.suffix_automaton import build_suffix_automaton, count_phrases
from sluicebox.operators.lookups import BROADCAST_BYTES_CONF
from tests.helpers import collect_by_key, run_sql
from tests.llm.corpora import (
    SYLLABLES,
    write_tables,
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(8)
    languages = ["xa"] * 60 + ["xb"] * 20 + ["xc"] * 2
    return documents(
        spark,
        [(None, generate_text(rng, 80, lang), lang) for lang in languages]
        + make_edge_case_rows(),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled))


def count_reference_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = 0
    while text:
        longest_match = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        text, num_phrases = text[max(longest_match, 1) :], num_phrases + 1
    return num_phrases


@pytest.mark.parametrize("length", [0, 1, 7, 400])
def test_phrase_counts_match_greedy_longest_match_parsing(length):
    rng = Random(length)
    reference = bytes(rng.choices(b"aab\xff", k=length))
    texts = [bytes(rng.choices(b"aaabb\xffz", k=size)) for size in range(60)] + [
        reference[:60]
    ]
    byte_matrix = np.array([list(text.ljust(60, b"\0")) for text in texts], np.uint8).T
    expected = [count_reference_phrases(text, reference) for text in texts]
    assert (
        count_phrases(build_suffix_automaton(reference), byte_matrix).tolist()
        == expected
    )


def test_accuracy_on_held_out_documents(spark, tables):
    predictions = collect_by_key(queries.document_languages(spark, tables), "doc_id")
    docs = run_sql(tables, "SELECT doc_id, lang, text FROM documents")
    assert {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in docs
    } == {doc_id: row["held_out"] for doc_id, row in predictions.items()}
    held_out_docs = [
        doc
        for doc in docs
        if doc["lang"] and doc["text"] and predictions[doc["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in held_out_docs
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = Random(9)
    languages = [
        "xb" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "xa" for doc_id in range(40)
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(rng, 50, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )
    predictions_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=docs_df)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"xa"}


def test_prediction_uses_full_text_regardless_of_reference_size(spark, model):
    rng = Random(10)
    rows = [
        (None, generate_text(rng, 6, lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    rows.append(
        (
            None,
            f"{generate_text(rng, 5000, 'xa')} {generate_text(rng, 20_000, 'xb')}",
            "xb",
        )
    )
    for row in identify_languages(documents(spark, rows), model).collect():
        assert row.lang_pred == row.lang and row.score > 0.99


def test_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (8, "これはどの言語にも似ていない")])
    )
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions[:-1]] == [
        *["und"] * 4,
        *["xa"] * 4,
        "xb",
        "xa",
        "xa",
        "und",
        "xa",
        "xa",
    ]
    assert (
        all(row.score == 0 for row in predictions if row.lang_pred == "und")
        and predictions[-1].score < 0.01
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [
        5,
        6,
        7,
        7,
        7,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]


def test_model_is_bounded_and_independent_of_partitioning(labelled, model):
    assert sort_rows(
        fit_language_model(labelled.repartition(7)).collect()
    ) == sort_rows(model.collect())
    assert {
        row.reference_bytes
        for row in fit_language_model(labelled, reference_bytes=500).collect()
    } == {500}


def test_rejects_model_over_broadcast_limit(labelled, model, configure):
    configure(BROADCAST_BYTES_CONF, 1000)
    with pytest.raises(ValueError, match=BROADCAST_BYTES_CONF):
        identify_languages(labelled, model)


def test_empty_inputs(spark, model):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "ka ri"), (2, "42")])
    assert identify_languages(empty_df, model).collect() == []
    empty_model = fit_language_model(empty_df)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_known_languages(docs_df, empty_model).collect()
    ] == [1]


def test_near_duplicates_do_not_dominate_reference_text(spark):
    rng = Random(31)
    distinct_texts = [generate_text(rng, 40) for _ in range(40)]
    boilerplate = generate_text(rng, 800)

    def fit_automaton_edges(num_copies: int) -> bytes:
        texts = [*distinct_texts, *(f"{boilerplate} {i}" for i in range(num_copies))]
        docs_df = documents(
            spark, [(doc_id, text, "xa") for doc_id, text in enumerate(texts)]
        )
        return fit_language_model(docs_df, reference_bytes=4096).first().edges

    is_unchanged = fit_automaton_edges(300) == fit_automaton_edges(1)
    assert is_unchanged
