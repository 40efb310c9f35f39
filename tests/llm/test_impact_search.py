"""Tests for impact-ordered search against a brute-force inner product reference."""

import math

import numpy as np
import pytest

from sluicebox.llm import queries
from sluicebox.llm.impact_search import Block, build_index, quantise, search
from tests.helpers import assert_same_rows, frame, run_reference_sql
from tests.llm.corpora import sort_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_reference_hits(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        (vec_id, tuple(math.floor(1024 * x) for x in vector)) for vec_id, vector in rows
    }
    hits = []
    for query_id, query in vectors:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.top_inner_products(spark, tables),
        run_reference_sql(queries.top_inner_products, tables),
    )


@pytest.mark.parametrize("numbers", [700, 2**19])
def test_handles_ties_and_duplicates_for_any_block_size(spark, numbers):
    rng = np.random.default_rng(18)
    vectors = [
        *rng.normal(size=(200, 6)),
        *rng.integers(-1, 2, (150, 6)),
        *[np.ones(6)] * 150,
        np.zeros(6),
    ]
    rows = [
        (int(vec_id), list(map(float, vector)))
        for vec_id, vector in zip(rng.permutation(501), vectors)
    ]
    quantised_df = quantise(frame(spark, EMBEDDINGS_SCHEMA, rows))
    hits_df = search(
        build_index(quantised_df, numbers), quantised_df, batch_numbers=numbers
    )
    assert sort_rows(hits_df.collect()) == sort_rows(compute_reference_hits(rows, 10))


def test_edge_case_vectors(spark):
    valid = [
        (1, [0.5, -0.0004]),
        (1, [0.5, -0.0004]),
        (1, [-1.0, 2.0]),
        (2, []),
        (3, [1e6, -1e6, 3.0]),
        (4, [9e5]),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e300]),
        (None, [1.0]),
    ]
    vectors_df = quantise(
        with_conflicting_columns(frame(spark, EMBEDDINGS_SCHEMA, valid + invalid))
    )
    assert sort_rows(
        search(build_index(vectors_df), vectors_df).collect()
    ) == sort_rows(compute_reference_hits(valid, 10))


def test_pruning_keeps_top_k_with_few_candidates_to_rescore():
    vectors = np.random.default_rng(19).normal(0, 128, (8000, 64)).astype(np.int64)
    block = Block.of(np.arange(8000), vectors)
    for query_id in range(20):
        candidates = block.possible_members(
            vectors[query_id], query_id, 10, np.zeros(0, np.int64)
        )
        assert (
            set(np.argsort(-vectors @ vectors[query_id])[1:11]) <= set(candidates)
            and len(candidates) <= 260
        )


def test_empty_inputs(spark):
    empty_df, single_df = (
        quantise(frame(spark, EMBEDDINGS_SCHEMA, rows)) for rows in ([], [(0, [1.0])])
    )
    for corpus_df, query_df in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert search(build_index(corpus_df), query_df).collect() == []
