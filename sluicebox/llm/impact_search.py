"""Exact top-k inner-product search by score-at-a-time evaluation of an impact-ordered index (Anh and Moffat 2006).

Each dimension's postings are sorted by value and split into segments, whose minimum and maximum values serve as
quantised weights. A query accumulates segments from all dimensions in descending order of absolute impact. It
terminates early once the score bounds prune all but a few candidates, which are then rescored exactly.
"""

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from sluicebox.operators.ordering import top_n_per_group
from sluicebox.scratch import materialize

_LEVELS = 64
_RESCORE_FRACTION = 1 / 32
_MAX_SQUARED_NORM = 2.0**62
_HIT_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert (``vec_id``, ``embedding``) to (``vec_id``, ``vector``), mapping each component x to floor(scale * x).

    Drops rows with a null id or embedding, vectors with a null or non-finite component, and vectors large enough
    for their inner products to overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_embeddings.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def build_index(vectors: DataFrame, components_per_block: int = 2**19) -> DataFrame:
    """Index the output of ``quantise`` as a table of blocks of about ``components_per_block`` vector components.

    Rows are deduplicated by id and vector.
    """
    num_blocks = _estimate_num_partitions(vectors, components_per_block)
    deduplicated = vectors.select("vec_id", "vector").distinct()
    partitioned = deduplicated.withColumn(
        "block", pmod(xxhash64("vec_id", "vector"), num_blocks).cast("int")
    )
    partitioned = partitioned.repartitionById(num_blocks, "block")
    return materialize(
        partitioned.groupBy("block").applyInArrow(
            _index_block, "block int, content binary"
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, batch_numbers: int = 2**22
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` is the output of ``quantise``. Ties are broken by ascending id. A query never matches its own id, and
    returns all candidates if there are fewer than ``k``. The shorter of two vectors is zero-padded. Queries are
    deduplicated; different vectors with the same id are ranked separately.

    Each task holds one query batch of about ``batch_numbers`` components in memory and streams its assigned blocks.
    """
    num_batches = _estimate_num_partitions(queries, batch_numbers)
    num_shards = max(
        min(
            index.count(),
            math.ceil(
                2 * index.sparkSession.sparkContext.defaultParallelism / num_batches
            ),
        ),
        1,
    )
    query_rows = (
        queries.select("vec_id", "vector")
        .distinct()
        .withColumn("query_hash", xxhash64("vec_id", "vector"))
    )
    first_task = pmod("query_hash", num_batches).cast("int") * num_shards
    query_rows = query_rows.withColumn(
        "task", explode(sequence(first_task, first_task + num_shards - 1))
    )
    block_tasks = sequence(
        col("block") % num_shards, lit(num_batches * num_shards - 1), lit(num_shards)
    )
    task_inputs = query_rows.unionByName(
        index.select("block", "content", explode(block_tasks).alias("task")), True
    )
    task_inputs = task_inputs.repartitionById(
        num_batches * num_shards, "task"
    ).sortWithinPartitions(asc_nulls_first("block"))
    hits = task_inputs.mapInArrow(partial(_search_blocks, k=k), _HIT_SCHEMA)
    ranked = top_n_per_group(
        hits, ["query_id", "query_hash"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class Block(NamedTuple):
    """One block of the index.

    ``postings[dimension * levels + level]`` lists the rows of a segment, with values from ``low`` to ``high``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        segment_size = math.ceil(len(ids) / _LEVELS)
        padding = ((0, 0), (0, -len(ids) % segment_size))
        order = np.argsort(vectors.T, axis=1)
        values = np.pad(
            np.take_along_axis(vectors.T, order, axis=1), padding, "edge"
        ).reshape(len(order), -1, segment_size)
        postings = np.pad(order, padding, constant_values=len(ids)).astype(
            np.min_scalar_type(len(ids))
        )
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max() - 1)
        )
        return cls(
            ids,
            downcast_vectors,
            postings.reshape(-1, segment_size),
            values[:, :, 0],
            values[:, :, -1],
        )

    def possible_members(
        self, query: np.ndarray, query_id: int, k: int, known_scores: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of the top-``k`` candidates, pruned using the scores of hits in other blocks."""
        rows = np.flatnonzero(self.ids != query_id)
        if len(rows) <= k:
            return rows
        impacts = (
            np.maximum(query[:, None] * self.low, query[:, None] * self.high)
            .astype(float)
            .ravel()
        )
        tolerance = 1e-9 * np.abs(impacts).sum()
        pending = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        accumulators = np.zeros(len(rows))
        while True:
            segments, pending = np.split(pending, [max(len(pending) // 2, _LEVELS)])
            weights = np.repeat(impacts[segments], self.postings.shape[1])
            accumulators += np.bincount(
                self.postings[segments].ravel(), weights, len(self.ids) + 1
            )[rows]
            impacts[segments] = 0
            # A vector is in one segment per dimension, so it gains at most the largest remaining impact in each.
            max_remaining = (
                impacts.reshape(self.low.shape).max(axis=1, initial=0).sum() + tolerance
            )
            top_scores = (
                self.vectors[rows[np.argpartition(accumulators, -k)[-k:]]] @ query
            )
            candidates = rows[
                accumulators + max_remaining
                >= np.sort(np.append(known_scores, top_scores))[-k]
            ]
            if len(candidates) <= k + _RESCORE_FRACTION * len(rows) or not pending.size:
                return candidates


def _estimate_num_partitions(vectors: DataFrame, components_per_partition: int) -> int:
    num_vectors, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return max(
        min(
            math.ceil(num_vectors * (max_dim or 1) / components_per_partition),
            num_vectors,
        ),
        1,
    )


def _index_block(rows: pa.Table) -> pa.Table:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    buffer = io.BytesIO()
    np.savez(buffer, **Block.of(rows["vec_id"].to_numpy(), matrix)._asdict())
    return (
        rows.select(["block"])
        .slice(0, 1)
        .append_column("content", [[buffer.getvalue()]])
    )


class _QueryState:
    """A query and its running top-k hits."""

    def __init__(self, row: dict):
        self.id = row["vec_id"]
        self.hash = row["query_hash"]
        self.vector = np.array(row["vector"], np.int64)
        self.ids = self.scores = np.zeros(0, np.int64)

    def visit(self, block: Block, k: int) -> None:
        vector = np.zeros(block.vectors.shape[1], np.int64)
        vector[: len(self.vector)] = self.vector[: len(vector)]
        candidates = block.possible_members(vector, self.id, k, self.scores)
        ids = np.append(self.ids, block.ids[candidates])
        scores = np.append(self.scores, block.vectors[candidates] @ vector)
        top_k = np.lexsort((ids, -scores))[:k]
        self.ids, self.scores = ids[top_k], scores[top_k]


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    queries = []
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["content"] is None:
            queries.append(_QueryState(row))
            continue
        block = Block(**np.load(io.BytesIO(row["content"])))
        for query in queries:
            query.visit(block, k)
    if queries:
        hits = np.hstack(
            [
                np.broadcast_arrays(query.id, query.hash, query.ids, query.scores)
                for query in queries
            ]
        )
        yield pa.record_batch(list(hits), ["query_id", "query_hash", "vec_id", "score"])
