"""Test SimHash grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from sluicebox.llm import queries
from sluicebox.llm.graph import label_connected_components
from sluicebox.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    simhash,
)
from tests.helpers import frame, run_sql
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def direct_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = "".join(
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    )
    return sum(
        (2 * hash_bits[position::64].count("1") > len(shingles)) << 63 - position
        for position in range(64)
    )


def compute_reference_groups(
    fingerprints: set[int], radius: int = 2
) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and b not in groups[a]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def compute_expected_rows(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, direct_simhash(text)) for doc_id, text, *_ in docs]
    groups = compute_reference_groups({value for _, value in fingerprints})
    ids = {
        group: [doc_id for doc_id, value in fingerprints if value in group]
        for group in set(groups.values())
    }
    min_ids = {
        group: min(set(members) - {None}, default=None)
        for group, members in ids.items()
    }
    return [
        (doc_id, value, min_ids[groups[value]], len(ids[groups[value]]))
        for doc_id, value in fingerprints
    ]


def collect_clusters(df) -> set[frozenset]:
    return {
        frozenset(row[1])
        for row in df.groupBy("label").agg({"fingerprint": "collect_list"}).collect()
    }


def test_query_matches_brute_force_reference(spark, tables):
    docs = [
        tuple(row.values())
        for row in run_sql(tables, "SELECT doc_id, text FROM documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", *group)
        for doc_id, value, *group in compute_expected_rows(docs)
    ]
    assert sort_rows(queries.simhash_groups(spark, tables).collect()) == sort_rows(
        expected
    )


def test_edge_case_rows_match_reference(spark):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, *group) for doc_id, value, *group in groups
    ]
    assert sort_rows(unsigned_rows) == sort_rows(
        compute_expected_rows(make_edge_case_rows())
    )


def test_shingling_handles_long_words_and_whitespace_runs(spark):
    gap, word = " " * 200_000, "x" * 200_000
    texts = [
        gap,
        word,
        f"ka{gap}ri",
        f"ka{gap}ri{gap}to{gap}mu",
        f"ka {word}\t{word} RI to\n",
    ]
    fingerprints = (
        frame(spark, "text string", zip(texts)).select(simhash(col("text"))).collect()
    )
    assert [value % 2**64 for (value,) in fingerprints] == list(
        map(direct_simhash, texts)
    )


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    text = generate_text(Random(4), 3000)
    near_duplicates = [(100 + i, f"{text.upper()} page {i}") for i in range(20)]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + near_duplicates)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip([1, 4, 5, 6, 7, 7, None, -(2**63), 2**63 - 1, 100])
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 1024), (2, 12), (3, 100)])
def test_splitting_oversized_buckets_preserves_clusters(spark, radius, bucket_size):
    rng = Random(5)
    bits = [1 << bit for bit in rng.sample(range(63), 22)] + [-(2**63)]
    fingerprints = {
        0x1234_5678_9ABC_DEF0 ^ sum(rng.sample(bits, rng.randint(1, 7)))
        for _ in range(700)
    }
    df = frame(spark, "fingerprint bigint", zip(fingerprints))
    labelled_df = label_connected_components(
        df, "fingerprint", find_hamming_edges(df, radius, bucket_size), "label"
    )
    assert collect_clusters(labelled_df) == set(
        compute_reference_groups(fingerprints, radius).values()
    )


def test_connected_components_merge_long_chains_and_hubs_across_tasks(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    chain, spokes = range(1500), range(2000, 3000)
    edges_df = frame(
        spark,
        "a bigint, b bigint",
        [*pairwise(chain), *((2999, spoke) for spoke in spokes)],
    )
    nodes_df = frame(spark, "fingerprint bigint", zip([*chain, *spokes, -1]))
    assert collect_clusters(
        label_connected_components(nodes_df, "fingerprint", edges_df, "label")
    ) == {*map(frozenset, (chain, spokes, [-1]))}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
