"""Test the CRF against brute-force enumeration of tag sequences and check its accuracy. The insults are synthetic."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from sluicebox.llm import queries
from sluicebox.llm.crf import forward_backward, split_words
from sluicebox.llm.toxicity import (
    ToxicityModel,
    find_cue_words,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
    tag_passages,
)
from tests.helpers import collect_by_key, frame, get_physical_plan, run_sql
from tests.llm.corpora import (
    write_tables,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grolbwit", "grolbface", "zärp"]


def generate_toxic_text(rng: Random) -> str:
    return " ".join(
        f"{generate_text(rng, 15)} {rng.choice(INSULTS)}," for _ in range(3)
    )


def make_training_rows() -> list[tuple]:
    rng = Random(11)
    rows = [(generate_toxic_text(rng), 1) for _ in range(40)] + [
        (generate_text(rng, 45), 0) for _ in range(200)
    ]
    return [*rows, (None, 1), ("", 0), ("zärp", None), *[rows[0]] * 50]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        with_conflicting_columns(
            frame(spark, "text string, toxic int", make_training_rows())
        )
    )


@pytest.mark.parametrize("stickiness", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(stickiness):
    has_previous = np.array([0, 1, 1, 1, 1, 0, 0, 1, 1, 1, 1], bool)
    log_odds = np.random.default_rng(12).normal(0, 3, len(has_previous))
    tag_sequences = np.array(list(product((0, 1), repeat=len(has_previous))))
    adjacent_pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ log_odds + stickiness * adjacent_pairs.sum(axis=1))
    posterior = forward_backward(log_odds, has_previous, stickiness)
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.inside_with_previous == pytest.approx(
        weights @ adjacent_pairs / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_word_features_are_independent_of_position():
    isolated = split_words(["Grolbwit"])
    in_context = split_words(["", "😀 é-x", "so GROLBWIT!"])
    assert (in_context.slots[:, -1] == isolated.slots[:, 0]).all()
    assert np.stack(in_context[:3], axis=1).tolist() == [
        [1, 2, 3],
        [1, 4, 5],
        [2, 0, 2],
        [2, 3, 11],
    ]


def test_neighbouring_tags_disambiguate_word(spark):
    rng = Random(13)
    passages = [(None, None), (["ka"], []), (["ka", None], [True, True])]
    for phrase, is_toxic in [(["grolb", "head"], True), (["ka", "head"], False)] * 60:
        words = [
            *generate_text(rng, 4).split(),
            *phrase,
            *generate_text(rng, 4).split(),
        ]
        passages.append((words, [False] * 4 + [is_toxic] * 2 + [False] * 4))
    tagger = fit_tagger(
        frame(spark, "words array<string>, tags array<boolean>", passages)
    )
    scored_df = score_toxicity(
        documents(spark, [(1, "mu grolb head to"), (2, "mu ri head to")]),
        ToxicityModel(tagger),
    )
    assert [list(map(tuple, row.spans)) for row in scored_df.collect()] == [
        [(3, 13)],
        [],
    ]


def test_toxic_near_duplicates_add_no_spurious_cue_words(spark):
    rng = Random(23)
    repeated_text = generate_toxic_text(rng)
    rows = [(generate_toxic_text(rng), True) for _ in range(30)] + [
        (f"{repeated_text} {i}", True) for i in range(100)
    ]
    rows += [(generate_text(rng, 45), False) for _ in range(200)]
    assert sorted(
        find_cue_words(frame(spark, "text string, toxic boolean", rows))
    ) == sorted(INSULTS)


def test_deduplicates_passages_shared_by_near_duplicates(spark):
    repeated_text = generate_text(Random(24), 64)
    rows = [(f"{repeated_text} {i}", True) for i in range(100)]
    assert tag_passages(
        frame(spark, "text string, toxic boolean", rows), INSULTS
    ).count() == 2 + len(rows)


def test_duplicate_training_rows_do_not_change_scores(spark, model):
    rows = make_training_rows()
    model_with_duplicates = fit_toxicity(
        frame(spark, "text string, toxic int", rows + [rows[0]] * 20_000)
    )
    docs_df = documents(
        spark,
        [
            (1, generate_toxic_text(Random(15))),
            (2, "ka ri zärp"),
            (3, generate_text(Random(15), 45)),
        ],
    )
    expected, actual = (
        [row.score for row in score_toxicity(docs_df, fitted).collect()]
        for fitted in (model, model_with_duplicates)
    )
    assert actual == pytest.approx(expected)


def test_span_offsets_locate_toxic_words_in_full_text(spark, model):
    texts = [
        "😀 karito GROLBWIT! mune Zärp.",
        f"{generate_text(Random(14), 80_000)} grolbface",
    ]
    short_doc, long_doc = score_toxicity(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert [short_doc.text[start:end] for start, end in short_doc.spans] == [
        "GROLBWIT",
        "Zärp",
    ] and short_doc.predicted == 1
    assert [long_doc.text[start:end] for start, end in long_doc.spans] == ["grolbface"]


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    result = scored_df.collect()
    assert [(row.doc_id, row.predicted, row.spans) for row in result] == [
        (row[0], 0, []) for row in make_edge_case_rows()
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0]


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    docs_df = documents(spark, [(1, generate_toxic_text(Random(15))), (2, "ka ri")])
    model.save(spark, str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    assert (
        score_toxicity(docs_df, loaded_model).collect()
        == score_toxicity(docs_df, model).collect()
    )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in result.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result.values()
    )
    labels = [
        label
        for label in run_sql(data_dir, "FROM labels")
        if result[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], result[label["doc_id"]]["predicted"]) for label in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = Random(16)
    labels = [
        (doc_id, int(zlib.crc32(b"%d" % doc_id) % 5 == 0)) for doc_id in range(150)
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, generate_toxic_text(rng) if toxic else generate_text(rng, 45))
            for doc_id, toxic in labels
        ],
    )
    data_dir = write_tables(
        tmp_path,
        documents=docs_df,
        labels=frame(spark, "doc_id bigint, toxic int", labels * 2),
    )
    assert [
        row.predicted for row in queries.toxicity_scores(spark, data_dir).collect()
    ] == [0] * 150


def test_fit_and_score_handle_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    untrained_model = fit_toxicity(frame(spark, "text string, toxic int", []))
    assert (
        score_toxicity(documents(spark, [(1, "zärp")]), untrained_model)
        .first()
        .predicted
        == 0
    )
