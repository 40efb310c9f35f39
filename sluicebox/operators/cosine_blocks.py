"""Task-local top-k cosine similarity search between a block of queries and a block of corpus vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HIT_DTYPE = np.dtype(
    [("query", np.int64), ("id", np.int64), ("similarity", np.float64)]
)

# Maximum number of elements in an intermediate matrix.
_MAX_WORKING_ELEMENTS = 2**21


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors, grouped by dimension. Zero vectors stay zero."""
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for dim in np.unique(dims[dims > 0]):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Divide by the largest absolute value first so that scalar multiples of a vector become bitwise identical.
        max_abs = np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.where(max_abs > 0, max_abs, 1.0)
        yield indices, matrix / np.sqrt(
            (matrix * matrix).sum(axis=1, keepdims=True)
        ).clip(min=1.0)


def limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k`` smallest ids per distinct vector, since further duplicates can never rank in the top ``k``."""
    _, group_ids = _distinct_rows(matrix)
    order = np.lexsort((ids, group_ids))
    keep_indices = order[_positions_within_groups(group_ids[order]) < k]
    return ids[keep_indices], matrix[keep_indices]


def find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    corpus_ids: np.ndarray,
    corpus: np.ndarray,
    k: int,
    decimals: int | None = None,
) -> np.ndarray:
    """Return each query's top ``k`` unit vectors in ``corpus``, ranked by similarity rounded to ``decimals``, then id.

    A single-precision matrix product selects every candidate that could be in the top ``k``. Its rounding error
    depends on a row's position in the matrix, so candidates are rescored row by row to make equal vectors tie exactly.
    """
    unique_indices, inverse = _distinct_rows(queries)
    k = min(k, len(corpus_ids))
    margin = 4 * np.finfo(np.float32).eps * (corpus.shape[1] + 2) + (
        0 if decimals is None else 10.0**-decimals
    )
    corpus_f32 = corpus.T.astype(np.float32)
    hit_batches = []
    for query_slice in _chunk_slices(
        len(unique_indices), _MAX_WORKING_ELEMENTS // len(corpus_ids)
    ):
        query_block = queries[unique_indices[query_slice]]
        approx_scores = query_block.astype(np.float32) @ corpus_f32
        threshold = np.partition(approx_scores, -k, axis=1)[:, -k, None] - np.float32(
            margin
        )
        rows, columns = np.divmod(
            np.flatnonzero(approx_scores >= threshold), len(corpus_ids)
        )
        hits = np.empty(len(rows), HIT_DTYPE)
        hits["query"], hits["id"] = rows, corpus_ids[columns]
        for hit_slice in _chunk_slices(
            len(rows), _MAX_WORKING_ELEMENTS // corpus.shape[1]
        ):
            exact_scores = (
                query_block[rows[hit_slice]] * corpus[columns[hit_slice]]
            ).sum(axis=1)
            hits["similarity"][hit_slice] = (
                exact_scores if decimals is None else exact_scores.round(decimals)
            )
        hit_batches.append(merge_top_k([hits], k))
    hits_per_query = np.concatenate(hit_batches).reshape(-1, k)[inverse]
    hits_per_query["query"] = query_ids[:, None]
    return hits_per_query.ravel()


def merge_top_k(hit_batches: Iterable[np.ndarray], k: int) -> np.ndarray:
    """Merge hits into the top ``k`` per query, sorted by query, descending similarity and id."""
    hits = np.concatenate([np.empty(0, HIT_DTYPE), *hit_batches])
    hits = hits[np.lexsort((hits["id"], -hits["similarity"], hits["query"]))]
    return hits[_positions_within_groups(hits["query"]) < k]


def to_arrow(hits: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(hits[name]) for name in HIT_DTYPE.names}
    )


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, and the inverse indices mapping every row to its distinct row."""
    packed = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    return np.unique(packed, return_index=True, return_inverse=True)[1:]


def _chunk_slices(count: int, size: int) -> Iterator[slice]:
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, count, size))
