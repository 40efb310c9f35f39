"""FracMinHash document fingerprints (Irber et al. 2022), implemented with built-in Spark SQL functions only.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-size sketch, it
grows with the text, and all texts sample the same shingles. Sketches can therefore be merged, and can estimate the
containment of a short text in a long one.

Very short texts may have no hash below the threshold, which would make them indistinguishable. A sketch with fewer
than ``min_hashes`` hashes is therefore padded with the next lowest ones. Padding hashes only count in a comparison
if they fall within the hash range that the other sketch covers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sluicebox.functions.arrays import let
from sluicebox.operators.lookups import Lookup
from sluicebox.scratch import materialize

SCALE = 8
SHINGLE_WORDS = 5
MIN_HASHES = 4
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
    min_hashes: int = MIN_HASHES,
) -> Column:
    """Compute the sketch of the full text as a sorted array of distinct shingle hashes.

    The text is lower-cased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null and blank texts have an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(
                    *(get(words, start + offset) for offset in range(shingle_words))
                ),
                1,
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return transform(
            when(size(words) > 0, starts).otherwise(array()), hash_shingle_at
        )

    return downsample_sketch(
        let(regexp_extract_all(lower(text), lit(r"\S+"), 0), hash_shingles),
        scale,
        min_hashes,
    )


def fingerprint_documents(
    docs: DataFrame,
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
    min_hashes: int = MIN_HASHES,
) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``. Preserves all rows, including duplicates, without a shuffle."""
    return docs.withColumn(
        "sketch", sketch(col("text"), scale, shingle_words, min_hashes)
    )


def downsample_sketch(
    hashes: Column, scale: int, min_hashes: int = MIN_HASHES
) -> Column:
    """Downsample a sketch to a larger ``scale`` without rereading the text."""

    def select_hashes(all_hashes: Column) -> Column:
        def pad_to_min_hashes(retained: Column) -> Column:
            return when(size(retained) >= min_hashes, retained).otherwise(
                F.slice(_sorted_distinct(all_hashes), 1, min_hashes)
            )

        return let(
            _sorted_distinct(_filter_hashes_up_to(all_hashes, _hash_threshold(scale))),
            pad_to_min_hashes,
        )

    return let(hashes, select_hashes)


def merge(
    left: Column, right: Column, scale: int = SCALE, min_hashes: int = MIN_HASHES
) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return downsample_sketch(concat(left, right), scale, min_hashes)


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Return the distinct hashes below the threshold for each group.

    The result has one row per group and ``shingle_hash``, since the size of a merged sketch is unbounded.
    """
    retained = _filter_hashes_up_to(col("sketch"), _hash_threshold(scale))
    return sketches.select(*keys, explode(retained).alias("shingle_hash")).distinct()


def containment(
    query: Column, reference: Column, scale: int = SCALE, min_hashes: int = MIN_HASHES
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns 1 for two empty sketches, and otherwise 0 if ``query`` has no hash in the range that ``reference`` covers.
    """
    shared = array_intersect(query, reference)
    comparable = _comparable_hashes(query, reference, scale, min_hashes)
    return coalesce(
        try_divide(size(shared), size(comparable)), (query == reference).cast("double")
    )


def estimate_jaccard(
    left: Column, right: Column, scale: int = SCALE, min_hashes: int = MIN_HASHES
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 for two empty sketches."""
    union = array_union(
        _comparable_hashes(left, right, scale, min_hashes),
        _comparable_hashes(right, left, scale, min_hashes),
    )
    return coalesce(
        try_divide(size(array_intersect(left, right)), size(union)), lit(1.0)
    )


def estimate_containment(
    sketches: DataFrame, collection: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Estimate the containment of each sketched document in a sketched collection, without pairwise comparisons.

    Returns one row per ``doc_id`` with the number of ``hashes`` below the threshold, the number ``shared`` with the
    collection's merged sketch, and their ratio as ``containment`` (0 if there are no hashes). Rows with the same id,
    including null, count as one document. Hashes common to many documents (hot keys) are looked up without shuffling
    their rows, regardless of the collection's size.
    """
    collection_lookup = Lookup(
        materialize(
            merge_sketches(collection, [], scale).withColumn("found", lit(True))
        ),
        ["shingle_hash"],
    )
    doc_hashes = sketches.select(
        "doc_id",
        _filter_hashes_up_to(col("sketch"), _hash_threshold(scale)).alias("sketch"),
    )
    joined = (
        collection_lookup.attach_to_elements(doc_hashes, "sketch")
        .drop("position")
        .distinct()
    )
    counts = joined.groupBy("doc_id").agg(
        count("shingle_hash").alias("hashes"), count("found").alias("shared")
    )
    return counts.withColumn(
        "containment", coalesce(try_divide("shared", "hashes"), lit(0.0))
    )


def serialize_sketch(
    hashes: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Encode a sketch as a string: the settings needed to compare it, followed by 16 hex digits per hash."""
    hex_digits = array_join(
        transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), ""
    )
    return concat(lit(f"w{shingle_words}s{scale}:"), lower(hex_digits))


def _hash_threshold(scale: int) -> Column:
    return lit(_MAX_HASH // scale)


def _filter_hashes_up_to(hashes: Column, bound: Column) -> Column:
    return F.filter(hashes, lambda value: value <= bound)


def _sorted_distinct(hashes: Column) -> Column:
    return sort_array(array_distinct(hashes))


def _comparable_hashes(
    hashes: Column, other: Column, scale: int, min_hashes: int
) -> Column:
    """Filter ``hashes`` to the hash range covered by the sketch ``other``."""
    is_complete = size(other) < min_hashes
    upper_bound = when(is_complete, _MAX_HASH).otherwise(
        greatest(_hash_threshold(scale), array_max(other))
    )
    return let(upper_bound, lambda bound: _filter_hashes_up_to(hashes, bound))
