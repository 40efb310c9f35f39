"""Tests for tokenization, spelling correction, lemmatization, term counts and word vectors. All texts are synthetic."""

import random
from collections import Counter
from functools import partial
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from sluicebox.operators import spelling, word_vectors
from sluicebox.operators.lemmas import with_lemmas
from sluicebox.operators.lookups import BROADCAST_BYTES_CONF
from sluicebox.operators.spelling import correct_words
from sluicebox.plans.messages import queries, terms, tokens
from sluicebox.scratch import materialize
from sluicebox.sources.catalog import stream_table
from sluicebox.streaming.runner import await_all
from tests.helpers import (
    collect_by_key,
    crash_after_write,
    deliver,
    frame,
    make_table,
    get_physical_plan,
    collect_rows,
    run_sql,
    run_reference_sql,
)

TOKENS_SCHEMA = "msg_id bigint, label int, tokens array<string>"


@pytest.fixture(scope="module")
def lexicon(spark):
    nouns = [
        "prize",
        "box",
        "glass",
        "glasses",
        "leaf",
        "leave",
        "man",
        "mouse",
        "city",
        "the",
        "new",
        "amen",
        "aman",
    ]
    entries = {word: {"frequency": 5, "is_noun": True} for word in nouns}
    entries |= {word: {"frequency": 9} for word in ("win", "prizes", "thes")}
    entries |= {
        "mice": {"frequency": 1, "irregular_base": "mouse"},
        "news": {"irregular_base": "absent"},
    }
    entries["the"] |= {"is_stop": True, "frequency": 50}
    defaults = {"is_stop": False, "is_noun": False}
    return make_table(
        spark,
        "lexicon",
        [defaults | entry | {"word": word} for word, entry in entries.items()],
    )


def make_messages(spark, *texts):
    return frame(
        spark,
        "msg_id bigint, label int, message string",
        [(i, 0, text) for i, text in enumerate(texts)],
    )


def token_lists(df) -> list[list[str]]:
    return [row.tokens for row in df.orderBy("msg_id").collect()]


@pytest.mark.parametrize("literal_limit", [0, 10])
def test_removes_stop_words_by_literal_or_join(spark, lexicon, literal_limit):
    tokenizer = tokens.Tokenizer(lexicon, literal_limit)
    messages = make_messages(spark, "The Café e-mail é WIN win £50 théhe", "the", "")
    assert token_lists(tokenizer.token_lists(messages)) == [
        ["caf", "win", "win", "50", "thhe"],
        [],
        [],
    ]
    assert sorted(row.token for row in tokenizer.token_uses(messages).collect()) == [
        "50",
        "caf",
        "thhe",
        "win",
        "win",
    ]


def one_edit_from(word: str) -> set[str]:
    variants = set()
    for position in range(len(word) + 1):
        head, tail = word[:position], word[position:]
        variants |= {
            head + char + tail[skip:] for char in ("", *"abcd") for skip in (0, 1)
        }
        variants.add(head + tail[1:2] + tail[:1] + tail[2:])
    return variants


def test_spelling_correction_matches_brute_force(spark):
    rng = random.Random(0)
    dictionary = {
        "".join(rng.choices("abcd", k=rng.randint(2, 7))): rng.randint(1, 3)
        for _ in range(25)
    }
    words = {
        "".join(letters)
        for size in range(1, 5)
        for letters in product("abcd山", repeat=size)
    }
    for word in [*dictionary] * 40:
        for _ in range(rng.randint(1, 3)):
            word = rng.choice(sorted(one_edit_from(word) - {""}))
        words.add(word)

    def correct_brute_force(word: str) -> tuple:
        if word in dictionary or len(word) == 1:
            return word, word, 0
        candidates = {word}
        for edit_distance in (1, 2):
            candidates = set().union(*map(one_edit_from, candidates))
            if matches := candidates & dictionary.keys():
                return (
                    word,
                    max(
                        matches,
                        key=lambda candidate: (dictionary[candidate], candidate),
                    ),
                    edit_distance,
                )
        return word, word, None

    dictionary_df = frame(spark, "word string, frequency bigint", dictionary.items())
    result = correct_words(
        frame(spark, "word string", [(word,) for word in words]), dictionary_df
    )
    assert sorted(result.collect()) == sorted(map(correct_brute_force, words))


def test_variant_joins_broadcast_when_dictionary_fits_threshold(
    spark, tables, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        spelling,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    queries.sms_spell_corrections(spark, tables)
    join_plans = [plan for plan in plans if "levenshtein" in plan]
    assert len(join_plans) == 2
    assert all(
        "BroadcastHashJoin [variant" in plan and "hashpartitioning(variant" not in plan
        for plan in join_plans
    )


def test_spelling_correction_edge_cases(spark):
    expected = {
        "caxb": ("cba", 2),
        "ac": ("cba", 2),
        "12": ("12", 0),
        "z" * 5000: ("z" * 5000, None),
    }
    words = frame(spark, "word string", [(word,) for word in expected])
    dictionary = frame(spark, "word string, frequency bigint", [("cba", 1)])
    assert {
        word: tuple(rest) for word, *rest in correct_words(words, dictionary).collect()
    } == expected
    assert correct_words(words, dictionary.limit(0)).filter(
        "word = corrected"
    ).count() == len(expected)


def test_lemmatization(spark, lexicon):
    expected = {
        "boxes": "box",
        "glasses": "glass",
        "leaves": "leaf",
        "men": "man",
        "cities": "city",
        "mice": "mouse",
    }
    expected |= {token: token for token in ("news", "amen", "wins", "s", "Boxes")}
    tokens_df = frame(spark, "token string", [(token,) for token in expected])
    assert dict(with_lemmas(tokens_df, lexicon).collect()) == expected


@pytest.mark.usefixtures("either_join")
def test_normalize_corrects_spelling_before_filtering_and_lemmatizing(spark, lexicon):
    messages = make_messages(spark, "Wni teh PRIZES thes mcie 100 山川山川山", "")
    assert token_lists(tokens.normalize(messages, lexicon)) == [
        ["win", "prize", "the", "mouse", "100"],
        [],
    ]


def test_normalize_with_keep_case(spark, lexicon):
    normalized = tokens.normalize(
        make_messages(spark, "Win The the PRIZES Prizes wIN"), lexicon, keep_case=True
    )
    assert token_lists(normalized) == [["Win", "The", "PRIZES", "Prizes", "win"]]


def test_top_terms_break_ties_by_first_occurrence(spark):
    df = frame(
        spark, TOKENS_SCHEMA, [(2**62, 0, ["a", "b", "b"]), (-(2**62), 0, ["d", "c"])]
    )
    assert [
        row.word for row in terms.get_top_terms(df, 3).orderBy("term_rank").collect()
    ] == ["b", "d", "c"]


def test_approx_top_terms_are_accurate_and_complete_with_long_tail(spark):
    token_expr = "if(id % 3 = 0, 'common' || id % 5, 'rare' || id) AS token"
    top = (
        terms.estimate_top_terms(
            spark.range(150_000).selectExpr("0 AS label", token_expr)
        )
        .orderBy("term_rank")
        .collect()
    )
    assert [row.term_rank for row in top] == list(range(1, 31)) and len(
        {row.token for row in top}
    ) == 30
    assert [row.estimate for row in top] == pytest.approx(
        [10_000] * 5 + [1] * 25, abs=0.0005 * 150_000
    )


def test_approx_counts_match_exact_counts_on_message_table(spark, tables):
    shares = run_reference_sql(queries.sms_term_shares, tables)
    counts = {(row["label"], row["token"]): row["occurrences"] for row in shares}
    top = queries.sms_top_terms_approx(spark, tables).collect()
    assert len(top) == 60 and all(
        row.estimate == counts[row.label, row.token] for row in top
    )

    distinct_tokens = Counter(row["label"] for row in shares)
    counts_sql = "SELECT v1 = 'spam' AS spam, count(v2) AS uses, count(DISTINCT v2) AS texts FROM sms_messages"
    exact = run_sql(tables, f"{counts_sql} WHERE v1 IN ('ham', 'spam') GROUP BY ALL")
    expected = [
        (row["spam"], row["uses"], row["texts"], distinct_tokens[row["spam"]])
        for row in exact
    ]
    assert sorted(queries.sms_distinct_approx(spark, tables).collect()) == sorted(
        expected
    )


def test_term_count_stream_recovers_from_crash(spark, tmp_path, lexicon):
    job = terms.TermCountStream(spark, str(tmp_path / "job"), lexicon)

    def ingest_message(msg_id: int) -> None:
        row = {"msg_id": msg_id, "v1": "spam", "v2": "Win the win"}
        deliver(
            make_table(spark, "sms_messages", [row]), tmp_path / "sms_messages.parquet"
        )
        await_all(job.start(stream_table(spark, str(tmp_path), "sms_messages")))

    crash_after_write(job.counts, lambda: ingest_message(9))
    ingest_message(4)
    assert job.counts.read().collect() == [(1, "win", 4, 4)]


@pytest.mark.usefixtures("either_join")
def test_builds_padded_sequences_and_mean_vectors(spark):
    vectors = frame(
        spark,
        "word string, embedding array<float>",
        [("a", [1.0, 2.0]), ("b", [4.0]), ("c", [None, 3.0])],
    )
    df = frame(
        spark,
        TOKENS_SCHEMA,
        [(1, 0, ["b", "x", "a", "a"]), (2, 1, ["c"]), (3, 0, ["x"]), (4, 0, [])],
    )
    zero = [0.0, 0.0]
    assert sorted(word_vectors.build_padded_sequences(df, vectors).collect()) == [
        (1, 0, 3, [[4.0], [1.0, 2.0], [1.0, 2.0]]),
        (2, 1, 1, [zero, zero, [None, 3.0]]),
        (3, 0, 0, [zero] * 3),
        (4, 0, 0, [zero] * 3),
    ]
    assert sorted(word_vectors.compute_mean_vectors(df, vectors).collect()) == [
        (1, 0, 3, 1, [2.0, 4 / 3]),
        (2, 1, 1, 0, [0.0, 3.0]),
        (3, 0, 0, 1, zero),
        (4, 0, 0, 0, zero),
    ]


@pytest.mark.parametrize(
    ("skipgram", "budget"), [(False, 2**20), (True, 2**20), (False, 150)]
)
def test_words_in_similar_contexts_get_similar_vectors(
    spark, configure, skipgram, budget
):
    configure(BROADCAST_BYTES_CONF, budget)
    rng = random.Random(0)
    topics = [[f"{topic}{index}" for index in range(12)] for topic in "xy"]
    df = frame(
        spark,
        TOKENS_SCHEMA,
        [(i, 0, [*rng.choices(topics[i % 2], k=8), f"rare{i}"]) for i in range(1000)],
    )
    embeddings = collect_by_key(
        word_vectors.train_word_vectors(df, skipgram=skipgram), "token"
    )
    assert embeddings["rare0"] == {
        "token": "rare0",
        "occurrences": 1,
        "in_vocabulary": False,
        "embedding": None,
    }
    vectors = np.array(
        [embeddings[word]["embedding"] for word in topics[0] + topics[1]]
    )
    assert vectors.shape == (24, 100)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit_vectors[:12] @ unit_vectors[:12].T).min() > (
        unit_vectors[:12] @ unit_vectors[12:].T
    ).max()


def test_skipgram_partitions_scale_with_corpus_size_and_preserve_similarity(
    spark, monkeypatch
):
    trainer = Mock(wraps=word_vectors.Word2Vec)
    monkeypatch.setattr(word_vectors, "Word2Vec", trainer)
    monkeypatch.setattr(word_vectors, "SKIPGRAM_USES_PER_TASK", 4000)
    rng = random.Random(0)
    topics = [[f"{topic}{index}" for index in range(12)] for topic in "xy"]
    for num_texts, expected_partitions in ((1000, 2), (10_000, 20)):
        df = frame(
            spark,
            TOKENS_SCHEMA,
            [(i, 0, rng.choices(topics[i % 2], k=8)) for i in range(num_texts)],
        )
        embeddings = collect_by_key(
            word_vectors.train_word_vectors(df, skipgram=True), "token"
        )
        assert trainer.call_args.kwargs["numPartitions"] == expected_partitions
        vectors = np.array(
            [embeddings[word]["embedding"] for word in topics[0] + topics[1]]
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        assert (unit_vectors[:12] @ unit_vectors[:12].T).min() > (
            unit_vectors[:12] @ unit_vectors[12:].T
        ).max()


@pytest.mark.parametrize(
    ("length", "words", "options", "tasks"),
    [
        pytest.param(4, 1000, {}, 2, id="short texts"),
        pytest.param(100, 1000, {}, 5, id="long texts"),
        pytest.param(100, 50, {}, 3, id="few words"),
        pytest.param(100, 1000, {"window": 40}, 9, id="wide window"),
        pytest.param(100, 1000, {"size": 300}, 13, id="long vectors"),
        pytest.param(100, 1000, {"skipgram_tasks": 1}, 1, id="chosen by the caller"),
    ],
)
def test_skipgram_partitions_scale_with_training_cost_at_fixed_corpus_size(
    spark, monkeypatch, length, words, options, tasks
):
    # Only partitioning is under test, so maxIter=0 skips training on the million tokens.
    trainer = Mock(wraps=partial(word_vectors.Word2Vec, maxIter=0))
    monkeypatch.setattr(word_vectors, "Word2Vec", trainer)
    tokens_expr = f"transform(sequence(id, id + {length - 1}), use -> 'w' || use % {words}) AS tokens"
    df = spark.range(0, 1_000_000, length).selectExpr(tokens_expr)
    embeddings = word_vectors.train_word_vectors(df, skipgram=True, **options)
    assert trainer.call_args.kwargs["numPartitions"] == tasks
    assert embeddings.dropna().count() == words


def test_skipgram_raises_instead_of_falling_back_above_broadcast_threshold(
    spark, configure
):
    configure(BROADCAST_BYTES_CONF, 150)
    with pytest.raises(ValueError, match=BROADCAST_BYTES_CONF):
        word_vectors.train_word_vectors(
            frame(spark, TOKENS_SCHEMA, [(1, 0, ["a", "b"])]),
            min_count=1,
            skipgram=True,
        )


def test_spam_word_vectors_are_more_similar_to_each_other_than_to_ham(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = Counter()
    for row in run_reference_sql(queries.sms_term_shares, data_dir):
        counts[row["token"], row["label"]] = row["occurrences"]
    embeddings = (
        queries.sms_word_vectors(spark, data_dir).filter("in_vocabulary").collect()
    )
    ham, spam = (
        np.array(
            [
                row.embedding
                for row in embeddings
                if counts[row.token, label] >= 0.8 * row.occurrences
            ]
        )
        for label in (0, 1)
    )
    ham, spam = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (ham, spam)
    )
    assert (spam @ spam.T)[np.triu_indices(len(spam), 1)].mean() > (
        spam @ ham.T
    ).mean() + 0.1


@pytest.mark.parametrize(
    ("min_count", "skipgram", "vectors"), [(3, False, 1), (3, True, 1), (4, False, 0)]
)
def test_handles_single_word_or_empty_vocabulary(spark, min_count, skipgram, vectors):
    df = frame(spark, TOKENS_SCHEMA, [(i, 0, ["alone"]) for i in range(3)])
    embeddings = collect_rows(
        word_vectors.train_word_vectors(df, min_count=min_count, skipgram=skipgram)
    )
    assert (
        len(embeddings) == 1
        and sum(any(row["embedding"] or []) for row in embeddings) == vectors
    )
