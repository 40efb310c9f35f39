"""Tests for token pieces against direct tokenizer output, and for both packers against reference implementations."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluicebox.llm import queries
from sluicebox.llm.token_shards import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from sluicebox.llm.tokens import default_tokenizer, tokenize_into_pieces
from sluicebox.llm.two_fit import (
    assemble_sequences,
    iter_packing_patterns,
    pack_best_two_fit,
    plan_packing,
)
from tests.helpers import frail, frame, run_sql
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def compute_reference_pieces(
    docs, max_length: int = 2048, tokenizer_path: str | None = None
) -> list[tuple]:
    """Tokenize and split the documents without Spark, returning (doc_id, piece, start, length, ids) rows."""
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer())
    pieces = []
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        bounds = pairwise([0, *reversed(range(len(ids), 0, -max_length))])
        pieces += [
            (doc_id, i, a, b - a, np.array(ids[a:b], "<u4").tobytes())
            for i, (a, b) in enumerate(bounds)
        ]
    return pieces


def pack_reference_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    pending, sequences = sorted(lengths), []
    while pending:
        packed = []
        while candidates := [
            length for length in pending if length <= capacity - sum(packed)
        ]:
            packed.append(pending.pop(pending.index(max(candidates))))
        while True:
            shortest = min(packed)
            pairs = [
                pair
                for pair in combinations(pending, 2)
                if 0 < sum(pair) - shortest <= capacity - sum(packed)
            ]
            if not pairs:
                break
            packed += [
                pending.pop(pending.index(length))
                for length in max(pairs, key=lambda pair: (sum(pair), min(pair)))
            ]
            pending.append(packed.pop(packed.index(shortest)))
        sequences.append(sorted(packed))
    return sequences


def assert_contiguous(placements, capacity: int) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.fixture(scope="module")
def table_pieces(tables):
    return compute_reference_pieces(
        row.values() for row in run_sql(tables, "SELECT doc_id, text FROM documents")
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, vocabulary):
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000é😀。1.",
        " ",
        "  ",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    fragments += [*"'|<%×ßдí\xad", "ll", "re", "e\u0301"]
    rng = Random(17)
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(1, 60))))
        for i in range(1500)
    ] + make_edge_case_rows()
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path, length=32
    )
    assert sort_rows(pieces_df.collect()) == sort_rows(
        compute_reference_pieces(rows, 32, tokenizer_path)
    )


def test_only_blank_documents(spark):
    rows = [(1, None), (2, "")]
    assert sort_rows(
        tokenize_into_pieces(documents(spark, rows)).collect()
    ) == sort_rows(compute_reference_pieces(rows))


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_reference(seed):
    rng = Random(seed)
    capacity = rng.choice([10, 31, 100])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 12)), k=70
    )
    sequences = [
        sorted(pattern.elements())
        for pattern, count in iter_packing_patterns(Counter(lengths), capacity)
        for _ in range(count)
    ]
    assert sequences == pack_reference_two_fit(lengths, capacity)


def test_swap_uses_fewer_sequences_than_greedy_packing():
    assert list(iter_packing_patterns({4: 2, 3: 4}, 10)) == [(Counter({4: 1, 3: 2}), 2)]


def test_layout_is_complete_with_low_padding(spark, tables, table_pieces):
    layout = queries.packed_pieces(spark, tables).collect()
    assert sort_rows(row[:5] for row in layout) == sort_rows(
        (*row[:4], zlib.crc32(row[4])) for row in table_pieces
    )
    num_sequences = assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in layout], 2048
    )
    assert num_sequences <= 1.005 * sum(row.length for row in layout) / 2048


def test_duplicate_and_invalid_length_pieces(spark):
    rows = (
        [(1, 7)] * 3000
        + [(doc_id, doc_id % 20 + 1) for doc_id in range(300)]
        + [(2, None), (3, 0), (4, 21)]
    )
    pieces_df = with_conflicting_columns(
        frame(spark, "doc_id bigint, length int", rows)
    )
    first, second = (
        sort_rows(
            pack_best_two_fit(df, 20)
            .select("sequence_id", "offset", "length", "doc_id")
            .collect()
        )
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert first == second and sort_rows(
        (row[3], row[2]) for row in first
    ) == sort_rows(rows)
    assert {row[2] for row in first if row[0] is None} == {None, 0, 21}
    assert_contiguous([row[:3] for row in first if row[0] is not None], 20)


def test_pieces_round_trip_through_assembled_sequences(spark):
    packed_df = pack_best_two_fit(
        tokenize_into_pieces(documents(spark, make_edge_case_rows()), length=512), 512
    )
    actual = [
        (doc_id, start, length, row.ids[4 * offset : 4 * (offset + length)])
        for row in assemble_sequences(packed_df).collect()
        for offset, length, doc_id, start in row.segments
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *rest)
        for doc_id, _, *rest in compute_reference_pieces(make_edge_case_rows(), 512)
    )


@pytest.mark.parametrize("capacity", [1, 16, 17, 100])
def test_segment_tree_best_fit_matches_reference(capacity):
    lengths = Random(capacity).choices(range(1, capacity + 1), k=400)
    free_space = []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
    assert_contiguous(zip(sequence_ids, offsets, lengths), capacity)
    assert sorted(capacity - np.bincount(sequence_ids, lengths)) == sorted(free_space)


def test_shards_round_trip_despite_task_failures(spark, tmp_path):
    rows = make_edge_case_rows() * 3
    output_dir = str(tmp_path / "with space")
    write_token_shards(documents(spark, [(99, "replaced")]), output_dir)
    docs_df = with_conflicting_columns(frail(documents(spark, rows)))
    manifest = write_token_shards(
        docs_df, output_dir, length=256, pad_id=7, shard_tokens=50_000
    ).collect()
    actual = []
    for row in read_token_shards(spark, output_dir).collect():
        ids, positions = (
            np.frombuffer(buffer, "<u2") for buffer in (row.input_ids, row.position_ids)
        )
        assert len(ids) == 256 and set(ids[row.cu_seqlens[-1] :]) <= {7}
        for doc_id, start, (a, b) in zip(
            row.doc_ids, row.starts, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[a:b].tolist() == list(range(b - a))
            actual.append((doc_id, start, b - a, ids[a:b].astype("<u4").tobytes()))
    assert sort_rows(actual) == sort_rows(
        (doc_id, *rest) for doc_id, _, *rest in compute_reference_pieces(rows, 256)
    )
    for entry in manifest:
        matrix = np.load(f"{output_dir}/shards/{entry.shard}.ids.npy", mmap_mode="r")
        assert (matrix.shape, matrix.dtype) == (
            (entry.sequences, 256),
            entry.id_type,
        ) and entry.tokens < 50_256


def test_shards_are_complete_with_low_padding(spark, tables, table_pieces):
    sequences = queries.token_sequences(spark, tables).collect()
    actual = [
        (
            doc_id,
            start,
            np.frombuffer(row.input_ids, "<u2")[a:b].astype("<u4").tobytes(),
        )
        for row in sequences
        for doc_id, start, (a, b) in zip(
            row.doc_ids, row.starts, pairwise(row.cu_seqlens)
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, start, ids) for doc_id, _, start, _, ids in table_pieces
    )
    assert len(sequences) == len({row.sequence_id for row in sequences})
    assert len(sequences) <= 1.02 * sum(row.n_tokens for row in sequences) / 2048


def test_empty_inputs(spark, tmp_path):
    assert plan_packing(documents(spark, [])).collect() == []
    assert write_token_shards(documents(spark, []), str(tmp_path)).collect() == []
    assert read_token_shards(spark, str(tmp_path)).collect() == []
