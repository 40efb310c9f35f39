"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh 2016).

Fingerprints are bucketed by a family of bit masks, built so that any set of up to ``radius`` differing bits is
cleared by at least one mask. Every pair within the Hamming radius shares a bucket, so there are no false negatives.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)

from sluicebox.llm.batches import limit_batch_bytes, slice_by_size
from sluicebox.llm.copies import apply_copy_counts
from sluicebox.llm.graph import EDGE_SCHEMA, label_connected_components, to_star_edges
from sluicebox.operators.lookups import Lookup
from sluicebox.operators.partitioning import spread
from sluicebox.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_SIZE = 1024
_HASH_SEED = 42
_MEMBERS_PER_CHUNK = 2**15
_BYTES_PER_CHUNK = 2**16
_WHITESPACE_PATTERN = re.compile(rb"\s")


def find_near_duplicate_groups(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the smallest id in
    the connected component, or null if all its ids are null. Null and blank texts have fingerprint 0 and are matched
    normally. Duplicate rows are counted individually, and sharing an id does not connect two rows.
    """
    grouped = _assign_duplicate_groups(docs, radius, shingle_words)
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all columns: the one with the smallest id (nulls last)."""
    duplicates = _assign_duplicate_groups(docs, radius, shingle_words).filter(
        "component_size > 1"
    )
    copies = (col("key") == col("keeper")).cast("bigint").alias("copies")
    return apply_copy_counts(
        docs,
        _row_key(),
        duplicates.groupBy("key", copies).agg(F.count("*").alias("rows")),
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bitwise strict majority of the shingles' XXH64 hashes, including repeats.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks that include ``fixed_bits``, such that some mask clears any ``radius`` other bits.

    Each free bit gets a non-zero label of ``radius + 1`` bits, and mask v keeps the bits whose label has an odd dot
    product with v. ``radius`` labels cannot span the vector space, so some v is orthogonal to all of them.
    """
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(63)), -(1 << 63)]
        if not fixed_bits & bit
    ]
    return [
        fixed_bits
        | sum(
            bit
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & vector).bit_count() % 2
        )
        for vector in labels
    ]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all ``fingerprint`` pairs within ``radius``.

    Buckets with more than ``bucket_size`` distinct values are split recursively, using another covering family over
    the bits in which their members can still differ. This bounds the size of compared buckets without losing pairs.
    """
    members = materialize(fingerprints.select("fingerprint").distinct()).withColumn(
        "mask", lit(0).cast("bigint")
    )
    masks, buckets = [0], []
    while masks:
        members = members.select(
            "fingerprint",
            explode(_child_mask_map(masks, radius)[col("mask")]).alias("mask"),
        )
        members = members.withColumn("bits", expr("fingerprint & mask"))
        sizes = members.groupBy("mask", "bits").agg(F.count("*").alias("crowd"))
        oversized_buckets = materialize(
            sizes.filter(col("crowd") > max(bucket_size, 2**radius))
        )
        members = Lookup(oversized_buckets, ["mask", "bits"], uses="crowd").attach(
            members
        )
        small_buckets = members.filter(isnull("crowd")).groupBy("mask", "bits")
        buckets.append(
            small_buckets.agg(collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        members = members.filter(isnotnull("crowd"))
        masks = oversized_buckets.agg(collect_set("mask")).first()[0]
    candidate_buckets = reduce(DataFrame.union, buckets).filter(size("members") > 1)
    return candidate_buckets.mapInArrow(
        partial(_find_edges_in_buckets, radius=radius), EDGE_SCHEMA
    )


def _child_mask_map(masks: list[int], radius: int) -> Column:
    """Build a map column from each mask to its covering family of child masks."""
    entries = (
        f"{mask}L, array({', '.join(f'{child}L' for child in build_covering_masks(radius, mask))})"
        for mask in masks
    )
    return expr(f"map({', '.join(entries)})")


def _row_key() -> Column:
    """Build a key that distinguishes texts with the same id. The smallest key in a group marks the row to keep."""
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, radius: int, shingle_words: int
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    df = materialize(
        spread(docs.select("doc_id", "text")).select(
            _row_key().alias("key"), fingerprint
        )
    )
    df = label_connected_components(
        df, "fingerprint", find_hamming_edges(df, radius), "label"
    )
    groups = df.groupBy("label").agg(
        F.min("key").alias("keeper"), F.count("*").alias("component_size")
    )
    df = Lookup(
        materialize(groups.filter("component_size > 1")),
        ["label"],
        uses="component_size",
    ).attach(df)
    return df.withColumn("keeper", coalesce("keeper", "key")).fillna(
        {"component_size": 1}
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of one text, accumulating bit counts per chunk to bound memory use on long documents."""
    words, bit_counts, num_shingles = [], 0, 0
    for chunk in _iter_text_chunks(text):
        words += chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
        del words[: len(hashes)]
    if num_shingles:
        return int(np.packbits(bit_counts > num_shingles // 2).view("<i8")[0])
    return (
        int.from_bytes(xxhash.xxh64_digest(b" ".join(words), _HASH_SEED), signed=True)
        if words
        else 0
    )


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive chunks of a text, splitting only at word boundaries."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + _BYTES_PER_CHUNK):
        yield text[start : separator.end()]
        start = separator.end()
    yield text[start:]


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(bucket_sizes, _MEMBERS_PER_CHUNK):
            fingerprints = batch["members"][chunk].flatten().to_numpy()
            yield to_star_edges(
                *_find_pairs_within_radius(fingerprints, bucket_sizes[chunk], radius)
            )


def _find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Find same-bucket pairs within ``radius`` by comparing members ``offset`` apart, vectorized across buckets."""
    indices = np.arange(len(fingerprints))
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    pairs = []
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        if not indices.size:
            return np.hstack(pairs)
        candidates = np.stack([fingerprints[indices], fingerprints[indices + offset]])
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= radius,
            ]
        )
