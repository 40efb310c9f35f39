"""Train an IVF index for approximate nearest-neighbour search with spherical k-means over a full vector table."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, create_map, exists, lit, size

from sluicebox.functions.draws import DEFAULT_SEED, random_key, uniform
from sluicebox.operators.cosine_blocks import normalize_vectors
from sluicebox.operators.neighbours import search_large_corpus
from sluicebox.operators.partitioning import spread
from sluicebox.operators.vector_cells import IvfIndex, iter_similarity_blocks
from sluicebox.scratch import materialize

Centroids = dict[int, np.ndarray]

MAX_CENTROID_ELEMENTS = 2**24
_TIE_TOLERANCE = 1e-9


def fit_cells(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float,
    cells_per_root: float = 2,
    num_iterations: int = 4,
    trial_queries: int = 1024,
    seed: int = DEFAULT_SEED,
) -> IvfIndex:
    """Fit an IVF index with about ``cells_per_root * sqrt(corpus size)`` cells, using every corpus vector.

    Both tables must have an ``id`` and a valid ``vector``. Each k-means iteration is one pass in which tasks compute
    partial sums per cell. The number of probes is then tuned to reach ``target_recall``. The ground truth comes from
    an exact search of the full corpus for ``trial_queries`` random queries; using all would defeat the index's purpose.
    """
    corpus = materialize(spread(corpus))
    centroids = _init_centroids(corpus, cells_per_root, seed)
    for _ in range(num_iterations):
        centroids = {
            dim: _update_centroids(centroids[dim], *sums)
            for dim, sums in _sum_vectors_by_cell(corpus, centroids).items()
        }
    # Drop empty cells so that probing k cells always returns k hits.
    active_centroids = {
        dim: centroids[dim][cells]
        for dim, (cells, _) in _sum_vectors_by_cell(corpus, centroids).items()
        if len(cells) > k
    }
    query_sample = materialize(
        queries.orderBy(random_key("cells", seed, "id")).limit(trial_queries)
    )
    num_probes = _estimate_num_probes(
        active_centroids, corpus, query_sample, k, target_recall
    )
    return IvfIndex({dim: active_centroids[dim] for dim in num_probes}, num_probes)


def _init_centroids(corpus: DataFrame, cells_per_root: float, seed: int) -> Centroids:
    """Sample distinct corpus vectors as the initial centroids."""
    counts_by_dim = dict(corpus.groupBy(size("vector")).count().collect())
    num_elements = sum(
        dim * cells_per_root * math.sqrt(count) for dim, count in counts_by_dim.items()
    )
    if num_elements > MAX_CENTROID_ELEMENTS:
        raise ValueError(
            f"The centres would hold {num_elements:.0f} numbers, too many to broadcast; lower cells_per_root"
        )
    if not counts_by_dim:
        return {}
    fractions = create_map(
        *(
            lit(x)
            for dim, count in counts_by_dim.items()
            for x in (dim, cells_per_root / count**0.5)
        )
    )
    sample = corpus.filter(
        uniform("cells", seed, "id") < fractions[size("vector")]
    ).toArrow()
    return {
        vectors.shape[1]: np.unique(vectors, axis=0)
        for _, vectors in normalize_vectors(sample["vector"])
    }


def _sum_vectors_by_cell(
    corpus: DataFrame, centroids: Centroids
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the non-empty cells and the sums of their unit vectors, keyed by vector dimension.

    Vectors without a unique nearest centroid are skipped.
    """
    broadcast_centroids = corpus.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, vectors in (
            group for batch in batches for group in normalize_vectors(batch["vector"])
        ):
            if (dim := vectors.shape[1]) in broadcast_centroids.value:
                assignments = np.concatenate(
                    list(
                        map(
                            _unique_argmax,
                            iter_similarity_blocks(
                                vectors, broadcast_centroids.value[dim]
                            ),
                        )
                    )
                )
                cells, inverse = np.unique(
                    assignments[assignments >= 0], return_inverse=True
                )
                # Fixed-point sums are order-independent, so the centroids do not depend on partitioning.
                sums = np.zeros((len(cells), dim), np.int64)
                np.add.at(
                    sums, inverse, (vectors[assignments >= 0] * 2**20).astype(np.int64)
                )
                columns = np.broadcast_arrays(dim, cells[:, None], np.arange(dim), sums)
                yield pa.record_batch(
                    [column.ravel() for column in columns],
                    ["length", "cell", "axis", "part"],
                )

    partial_sums = corpus.select("vector").mapInArrow(
        compute_partial_sums, "length bigint, cell bigint, axis bigint, part bigint"
    )
    totals = partial_sums.groupBy("length", "cell", "axis").sum("part").toArrow()
    dims, cells, _, sums = map(
        np.asarray, totals.sort_by([("cell", "ascending"), ("axis", "ascending")])
    )
    return {
        dim: (
            cells[dims == dim][::dim],
            sums[dims == dim].reshape(-1, dim).astype(float),
        )
        for dim in np.unique(dims).tolist()
    }


def _unique_argmax(closeness: np.ndarray) -> np.ndarray:
    num_maxima = (
        closeness >= closeness.max(axis=1, keepdims=True) - _TIE_TOLERANCE
    ).sum(axis=1)
    return np.where(num_maxima == 1, closeness.argmax(axis=1), -1)


def _update_centroids(
    centroids: np.ndarray, cells: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids[cells], where=norms > 0)


def _estimate_num_probes(
    centroids: Centroids,
    corpus: DataFrame,
    query_sample: DataFrame,
    k: int,
    target_recall: float,
) -> dict[int, int]:
    # Small enough to broadcast: there are at most k hits per sampled query.
    hits = search_large_corpus(query_sample, corpus, k).join(
        query_sample.selectExpr("id AS query", "vector AS asked"), "query"
    )
    pairs = (
        corpus.join(broadcast(hits), "id")
        .filter(exists("asked", lambda x: x != 0))
        .toArrow()
    )
    num_probes = {}
    for (_, query_vectors), (_, hit_vectors) in zip(
        normalize_vectors(pairs["asked"]), normalize_vectors(pairs["vector"])
    ):
        if (dim := query_vectors.shape[1]) in centroids:
            blocks = zip(
                iter_similarity_blocks(query_vectors, centroids[dim]),
                iter_similarity_blocks(hit_vectors, centroids[dim]),
            )
            probe_ranks = [
                (
                    query_scores
                    >= np.take_along_axis(
                        query_scores, hit_scores.argmax(axis=1, keepdims=True), 1
                    )
                ).sum(axis=1)
                for query_scores, hit_scores in blocks
            ]
            num_probes[dim] = max(
                k,
                int(
                    np.quantile(
                        np.concatenate(probe_ranks), target_recall, method="higher"
                    )
                ),
            )
    return num_probes
