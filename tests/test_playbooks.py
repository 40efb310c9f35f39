"""Tests for every vector search strategy against brute force, and for the related model calls."""

import io
import json
import math
import sys
import urllib.error
import urllib.request
import uuid
import zlib

import numpy as np
import pytest

from sluicebox.operators.cell_learning import fit_cells
from sluicebox.operators.inference import complete, embed
from sluicebox.operators.lookups import BROADCAST_BYTES_CONF
from sluicebox.operators.neighbours import TILE_ELEMENTS_CONF, CosineSearch
from sluicebox.plans.playbooks import advice, embeddings, knowledge, queries
from sluicebox.sources.catalog import read_table, stream_table
from sluicebox.sources.models import (
    EchoLanguageModel,
    HostedEmbeddingModel,
    HostedLanguageModel,
    WordHashEmbedding,
)
from sluicebox.sources.tables import load_table
from sluicebox.streaming.runner import await_all
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    crash_after_write,
    deliver,
    make_table,
    collect_rows,
    run_reference_sql,
)

SAMPLING_PARAMS = {"temperature": 0.8, "top_p": 0.9, "top_k": 50, "max_new_tokens": 250}
SAMPLING_PARAMS |= {"repetition_penalty": 1.0, "return_full_text": False}


@pytest.fixture(params=["broadcast", "tiles"])
def either_search(request, configure):
    if request.param == "tiles":
        configure(BROADCAST_BYTES_CONF, 100)
        configure(TILE_ELEMENTS_CONF, 500)


def make_playbooks(spark, vectors):
    rows = [
        {"kb_id": i, "incident": f"case {i}", "embedded_response_description": v}
        for i, v in enumerate(vectors)
    ]
    return make_table(spark, "playbooks", rows)


def make_questions(spark, vectors, prompts=None):
    prompts = prompts or [f"question {i}" for i in range(len(vectors))]
    rows = [
        {"question_id": i, "prompt": prompts[i], "prompt_embedding": v}
        for i, v in enumerate(vectors)
    ]
    return make_table(spark, "questions", rows)


def generate_edge_case_vectors(count: int, seed: int) -> list:
    """Return random vectors, a third of them identical, plus zero, shorter and invalid vectors."""
    vectors = (
        np.random.default_rng(seed).normal(size=(count, 7)).astype(np.float32).tolist()
    )
    vectors[::3] = [[1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]] * len(vectors[::3])
    collinear = [[1.0, 3.0], [7.0, 21.0], [5.0, 15.0]]
    return [
        *vectors,
        *collinear,
        [0.0] * 7,
        [1.0] * seed,
        None,
        [],
        [math.nan] * 7,
        [None] * 7,
    ]


def search_brute_force(
    query_vectors: dict, corpus: dict, k: int, decimals: int = 12
) -> list[tuple]:
    def filter_valid(vectors: dict) -> dict:
        return {
            key: np.array(v)
            for key, v in vectors.items()
            if v and None not in v and np.isfinite(v).all()
        }

    corpus = {
        key: vector / (np.linalg.norm(vector) or 1)
        for key, vector in filter_valid(corpus).items()
    }
    hits = []
    for query_id, vector in filter_valid(query_vectors).items():
        unit = vector / (np.linalg.norm(vector) or 1)
        scores = [
            (-round(float(unit @ v), decimals), key)
            for key, v in corpus.items()
            if len(v) == len(unit)
        ]
        hits += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], start=1)
        ]
    return hits


def assert_hits(result, expected: list[tuple]) -> None:
    columns = result.columns[:4]
    assert_same_rows(
        result.select(*columns), [dict(zip(columns, hit)) for hit in expected]
    )


@pytest.mark.usefixtures("either_search")
def test_exact_search_matches_brute_force_in_both_directions(spark):
    query_vectors = generate_edge_case_vectors(150, seed=3)
    corpus = generate_edge_case_vectors(200, seed=4)
    questions = make_questions(spark, query_vectors)
    playbooks = make_playbooks(spark, corpus)
    query_vectors = dict(enumerate(query_vectors))
    corpus = dict(enumerate(corpus))
    assert_hits(
        knowledge.find_top_matches(questions, playbooks),
        search_brute_force(query_vectors, corpus, 4),
    )
    assert_hits(
        knowledge.find_nearest_questions(playbooks, questions),
        search_brute_force(corpus, query_vectors, 6),
    )


@pytest.mark.usefixtures("either_search")
def test_approx_search_meets_recall_target_on_unclustered_data(spark):
    query_vectors = generate_edge_case_vectors(150, seed=3)
    corpus = generate_edge_case_vectors(600, seed=4)
    approx = collect_rows(
        knowledge.find_approx_matches(
            make_questions(spark, query_vectors), make_playbooks(spark, corpus)
        )
    )
    exact = search_brute_force(
        dict(enumerate(query_vectors)), dict(enumerate(corpus)), 4
    )
    assert sorted((row["question_id"], row["hit_rank"]) for row in approx) == [
        hit[:2] for hit in exact
    ]
    assert len({(row["question_id"], row["kb_id"]) for row in approx}) == len(approx)
    min_similarity = {query_id: similarity for query_id, _, _, similarity in exact}
    assert (
        np.mean(
            [
                row["similarity"] >= min_similarity[row["question_id"]] - 1e-6
                for row in approx
            ]
        )
        >= 0.95
    )


def test_approx_search_prunes_most_cells_on_clustered_data(spark, tables):
    questions = read_table(spark, tables, "questions")
    playbooks = read_table(spark, tables, "playbooks")
    cells = fit_cells(
        knowledge.playbook_vectors(playbooks),
        knowledge.question_vectors(questions),
        4,
        0.97,
    )
    assert cells.probes[64] < len(cells.centres[64]) / 3
    exact = {
        (row["question_id"], row["kb_id"])
        for row in run_reference_sql(queries.playbook_top_matches, tables)
    }
    approx = {
        (row["question_id"], row["kb_id"])
        for row in collect_rows(queries.playbook_top_matches_approx(spark, tables))
    }
    assert len(approx) == len(exact) and len(approx & exact) >= 0.93 * len(exact)


def test_cells_scale_with_corpus_size_and_are_independent_of_partitioning(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 16))
    vectors = (rng.choice(centroids, 30_300) + rng.normal(0, 0.4, (30_300, 16))).astype(
        np.float32
    )
    playbooks = make_playbooks(spark, vectors[300:].tolist())
    questions = make_questions(spark, vectors[:300].tolist())
    corpus = knowledge.playbook_vectors(playbooks)
    query_vectors = knowledge.question_vectors(questions)
    cells, refit = (
        fit_cells(df, query_vectors, 4, 0.97, trial_queries=100)
        for df in (corpus, corpus.repartition(3))
    )
    assert len(cells.centres[16]) > 256 > 10 * cells.probes[16] and np.array_equal(
        cells.centres[16], refit.centres[16]
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    fourth_best = np.sort(unit_vectors[:300] @ unit_vectors[300:].T)[:, -4]
    hits = knowledge.hits(questions, CosineSearch(corpus, 4, cells=cells)).collect()
    assert (
        len(hits) == 1200
        and np.mean([hit.similarity >= fourth_best[hit[0]] - 1e-6 for hit in hits])
        >= 0.9
    )


@pytest.mark.parametrize("kb_id", [None, 1])
def test_rejects_playbooks_with_null_or_duplicate_id(spark, kb_id):
    rows = [
        {"kb_id": key, "embedded_response_description": [1.0]} for key in (1, kb_id)
    ]
    with pytest.raises(ValueError, match="distinct kb_id"):
        advice.QuestionAnswerer(make_table(spark, "playbooks", rows))


def test_reads_playbooks_from_json(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        '{"_id": "x", "kb_id": 1, "embedded_response_description": [3, 4]}\n'
    )
    playbooks = knowledge.read_playbooks(spark, "json", str(tmp_path))
    assert knowledge.build_embedding_report(playbooks).collect() == [(1, 2, "ok", 5)]


@pytest.mark.usefixtures("either_search")
def test_each_question_gets_answer_or_error_status_with_at_most_one_model_call(
    spark, tmp_path
):
    # Synthetic test questions.
    prompts = ["100% {0} $1 \\", "", "refuse this", None, "no vector", "other length"]
    questions = make_questions(
        spark, [[1.0, 0.0]] * 4 + [[math.inf, 0.0], [1.0]], prompts
    )
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_model(prompt: str, **parameters) -> str:
        (calls_dir / uuid.uuid4().hex).write_text(json.dumps(parameters))
        if "refuse" in prompt:
            raise ValueError("refused")
        return prompt

    playbooks = make_playbooks(spark, [[0.0, 1.0], [2.0, 0.0]])
    answers_df = advice.answer_questions(
        questions, playbooks, fake_model, str(tmp_path / "answers"), tasks=2
    )
    answers = collect_rows(answers_df.orderBy("question_id"))
    assert [row["status"] for row in answers] == [
        "ok",
        "ok",
        "model_error",
        "no_prompt",
        "no_embedding",
        "no_match",
    ]
    assert [row["kb_ids"] for row in answers] == [[1, 0]] * 3 + [[]] * 3
    assert [row["elapsed_s"] is not None for row in answers] == [True] * 3 + [False] * 3
    assert answers[0]["answer"].splitlines()[1:4:2] == [
        "100% {0} $1 \\",
        "For the considered incident case 1 it is recommended to do the following: None",
    ]
    assert (answers[2]["answer"], answers[2]["error"]) == (None, "ValueError: refused")
    assert [json.loads(call.read_text()) for call in calls_dir.iterdir()] == [
        SAMPLING_PARAMS
    ] * 3


def test_answer_stream_has_one_row_per_question_after_crash(spark, tmp_path):
    questions = make_questions(spark, generate_edge_case_vectors(12, seed=3))
    playbooks = make_playbooks(spark, generate_edge_case_vectors(20, seed=4))
    job = advice.AnswerStream(playbooks, EchoLanguageModel(), str(tmp_path / "job"))

    def run_stream() -> None:
        await_all(job.start(stream_table(spark, str(tmp_path), "questions")))

    deliver(questions.filter("question_id >= 10"), tmp_path / "questions.parquet")
    crash_after_write(job.answers, run_stream)
    deliver(questions.filter("question_id < 10"), tmp_path / "questions.parquet")
    run_stream()
    expected = advice.QuestionAnswerer(playbooks).answers(
        questions, EchoLanguageModel()
    )
    assert_same_rows(job.answers.read().drop("elapsed_s"), expected.drop("elapsed_s"))


def test_embed_texts_records_failures_per_row(spark, tmp_path):
    questions = make_questions(
        spark, [None] * 4, ["Ab ab, K9", "9 AB aB", "…", None]
    ).select("question_id", "prompt")
    embedded = embeddings.embed_texts(
        questions, "prompt", WordHashEmbedding(), str(tmp_path)
    )
    rows = collect_rows(embedded.orderBy("question_id"))
    expected = np.zeros(64)
    expected[[zlib.crc32(b"ab") % 64, zlib.crc32(b"9") % 64]] = 2 / 5**0.5, 1 / 5**0.5
    assert [row["status"] for row in rows] == ["ok", "ok", "model_error", "no_prompt"]
    assert [row["embedding"] for row in rows] == [
        pytest.approx(expected.tolist())
    ] * 2 + [None] * 2
    assert [row["elapsed_s"] is None for row in rows] == [False, False, False, True]


def test_transient_failure_affects_only_one_row(spark):
    calls = []

    def flaky_model(text: str) -> list[float]:
        calls.append(text)
        if len(calls) == 1:
            raise TimeoutError("too slow")
        return [len(calls)]

    results = (
        spark.range(0, 1000, 1, 1)
        .selectExpr("'same' AS text")
        .select(embed("text", flaky_model).alias("call"))
    )
    assert [row.call.output for row in results.collect()] == [None] + [[2.0]] * 999


def test_search_after_reembedding_matches_brute_force(spark, tables, tmp_path):
    questions = read_table(spark, tables, "questions")
    playbooks = read_table(spark, tables, "playbooks")
    model = WordHashEmbedding()

    def embed_rows(df, key_col: str, text_col: str) -> dict:
        texts = {row[key_col]: row[text_col] or "" for row in collect_rows(df)}
        return {
            key: model(text)
            for key, text in texts.items()
            if any(c.isascii() and c.isalnum() for c in text)
        }

    query_vectors = embed_rows(questions, "question_id", "prompt")
    corpus = embed_rows(playbooks, "kb_id", "response_description")
    hits = embeddings.reembed_and_search(questions, playbooks, model, str(tmp_path))
    assert_hits(hits, search_brute_force(query_vectors, corpus, 4, decimals=9))
    failure_count = load_table(spark, f"{tmp_path}/not_embedded").count()
    assert failure_count == questions.count() + playbooks.count() - len(
        query_vectors
    ) - len(corpus)


def test_dry_run_reports_stub_models(spark, tables):
    answers = collect_by_key(
        queries.answer_questions_hosted(spark, tables), "question_id"
    )
    assert len(answers) == read_table(spark, tables, "questions").count()
    assert {row["models"] for row in answers.values()} == {"stand-in"}
    assert {
        len(row["kb_ids"]) for row in answers.values() if row["status"] == "ok"
    } == {4}


def test_hosted_models_are_called_through_spark_in_batches(
    spark, tmp_path, configure, monkeypatch
):
    def fake_urlopen(request, timeout):
        body = json.loads(request.data)
        if request.full_url.endswith("/generate"):
            return io.StringIO(
                json.dumps([{"generated_text": json.dumps(body["parameters"])}])
            )
        (tmp_path / f"{uuid.uuid4().hex}.call").write_text(str(len(body["inputs"])))
        if "refuse" in body["inputs"]:
            raise urllib.error.HTTPError(request.full_url, 400, "failed", {}, None)
        return io.StringIO(json.dumps([[1, len(text)] for text in body["inputs"]]))

    prompts = [f"question {i}" for i in range(33)] + ["refuse", None]
    deliver(make_questions(spark, [None] * 35, prompts), tmp_path / "questions.parquet")
    deliver(
        make_table(spark, "playbooks", [{"kb_id": 5, "response_description": "x"}]),
        tmp_path / "playbooks.parquet",
    )
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    configure(queries.EMBEDDING_URL_SETTING, "https://models.example/embed")
    with pytest.raises(ValueError, match="Set both"):
        queries.answer_questions_hosted(spark, str(tmp_path))
    configure(queries.LANGUAGE_URL_SETTING, "https://models.example/generate")

    answers = (
        queries.answer_questions_hosted(spark, str(tmp_path))
        .orderBy("question_id")
        .collect()
    )
    assert [row.status for row in answers] == ["ok"] * 33 + [
        "no_embedding",
        "no_prompt",
    ]
    assert all(
        (row.models, row.kb_ids, json.loads(row.answer))
        == ("hosted", [5], SAMPLING_PARAMS)
        for row in answers[:33]
    )
    assert sorted(int(call.read_text()) for call in tmp_path.glob("*.call")) == [
        1,
        1,
        1,
        2,
        32,
    ]


@pytest.fixture
def service(monkeypatch):
    """Provide a function that mocks urlopen with the given responses and returns the list of captured requests."""

    def mock_responses(*responses) -> list[urllib.request.Request]:
        requests = []

        def fake_urlopen(request, timeout):
            response = responses[len(requests)]
            requests.append(request)
            if isinstance(response, int):
                raise urllib.error.HTTPError(
                    request.full_url, response, "failed", {}, None
                )
            return io.StringIO(json.dumps(response))

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return mock_responses


def test_hosted_model_retries_when_unavailable_or_throttled(service, monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv("SLUICEBOX_MODEL_TOKEN", "not-a-token")
    requests = service(503, 429, [{"generated_text": "Isolate the host."}])
    assert (
        HostedLanguageModel("https://models.example", first_pause_s=0)(
            "Help?", top_k=50
        )
        == "Isolate the host."
    )
    assert json.loads(requests[-1].data)["parameters"] == {"top_k": 50}
    assert requests[-1].get_header("Authorization") == "Bearer not-a-token"


@pytest.mark.parametrize(
    ("reply", "error"),
    [(401, urllib.error.HTTPError), ({"error": "too long"}, RuntimeError)],
)
def test_rejected_request_is_not_retried(service, reply, error):
    requests = service(reply)
    with pytest.raises(error):
        HostedEmbeddingModel("https://models.example")("text")
    assert len(requests) == 1


def test_completion_uses_bounded_memory_per_task(spark):
    def count_allocated_blocks(prompt: str) -> str:
        return f"{prompt} {sys.getallocatedblocks()}"

    prompts = spark.range(0, 10_000, 1, 1).selectExpr("string(id) AS prompt")
    rows = collect_rows(
        prompts.select(
            "prompt", complete("prompt", count_allocated_blocks, {}).alias("call")
        )
    )
    echoed, block_counts = zip(*(row["call"]["output"].split() for row in rows))
    assert (
        list(echoed)
        == [row["prompt"] for row in rows]
        == [str(i) for i in range(10_000)]
    )
    assert max(map(int, block_counts)) - int(block_counts[0]) < 10_000


def test_answers_are_independent_of_arrow_batch_size(spark, configure):
    answerer = advice.QuestionAnswerer(
        make_playbooks(spark, generate_edge_case_vectors(30, 1))
    )
    questions = make_questions(spark, generate_edge_case_vectors(2500, 2)).coalesce(1)
    expected = collect_rows(
        answerer.answers(questions, EchoLanguageModel()).drop("elapsed_s")
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    assert_same_rows(
        answerer.answers(questions, EchoLanguageModel()).drop("elapsed_s"), expected
    )
