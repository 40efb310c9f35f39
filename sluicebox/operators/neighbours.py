"""Nearest-neighbour search by cosine similarity, between tables of any size.

Both sides have ``id`` and ``vector`` columns; see ``select_valid_vectors``. Only vectors of equal dimension
are compared, and ties go to the smaller id. Pairs are never materialized as rows: a task multiplies two
blocks and emits each query's top-k hits. A side that fits the broadcast threshold is broadcast; if neither
does, both are partitioned into tiles of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from sluicebox.functions.vectors import is_usable
from sluicebox.operators.cosine_blocks import (
    find_top_k,
    limit_duplicate_vectors,
    merge_top_k,
    to_arrow,
    normalize_vectors,
)
from sluicebox.operators.lookups import broadcast_if_small, fits_broadcast
from sluicebox.operators.ordering import top_n_per_group
from sluicebox.operators.partitioning import spread
from sluicebox.operators.slicing import slice_batches
from sluicebox.operators.vector_cells import IvfIndex
from sluicebox.scratch import materialize

TILE_ELEMENTS_CONF = "spark.sluicebox.tileNumbers"
DEFAULT_TILE_ELEMENTS = 2**22

EXACT_SEARCH = IvfIndex()

_HIT_SCHEMA = "query bigint, id bigint, similarity double"
_MATCHES_TYPE = "array<struct<id: bigint, similarity: double>>"
_QUERY_BATCH_SIZE = 1024

# Maps each IVF cell to its ids and unit vectors.
Index = dict[int, tuple[np.ndarray, np.ndarray]]


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select the rows with a valid vector, as ``id`` and ``vector``. ``id_col`` must hold unique integers."""
    return df.filter(is_usable(vector_col)).selectExpr(
        f"bigint(`{id_col}`) AS id", f"`{vector_col}` AS vector"
    )


class CosineSearch:
    """Finds the ``k`` nearest corpus vectors for each query. Build it once and reuse it across query batches.

    If ``decimals`` is set, similarities are rounded before ranking. Passing a trained IVF index as ``cells``
    makes the search approximate.
    """

    def __init__(
        self,
        corpus_df: DataFrame,
        k: int,
        decimals: int | None = None,
        cells: IvfIndex = EXACT_SEARCH,
    ):
        self.corpus = corpus_df
        self.k = k
        self.decimals = decimals
        self.cells = cells
        self._index = None
        if fits_broadcast(corpus_df):
            self._index = corpus_df.sparkSession.sparkContext.broadcast(
                _build_index(corpus_df.toArrow(), cells, k)
            )

    def with_matches(self, df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """Add ``matches``: each hit's ``id`` and ``similarity``, best first; empty if no vectors are comparable."""
        if self._index is not None:
            return spread(df).withColumn(
                "matches", self._match(when(is_usable(vector_col), col(vector_col)))
            )
        hits_df = _search_tiles(
            select_valid_vectors(df, id_col, vector_col),
            self.corpus,
            self.k,
            self.decimals,
            self.cells,
        )
        ranked = collect_list(
            struct("hit_rank", struct("id", "similarity").alias("hit"))
        )
        matches_df = hits_df.groupBy(col("query").alias(id_col)).agg(
            sort_array(ranked)["hit"].alias("matches")
        )
        return df.join(matches_df, id_col, "left").withColumn(
            "matches", coalesce("matches", array())
        )

    def _match(self, vector: Column) -> Column:
        index = self._index
        cells = self.cells
        k = self.k
        decimals = self.decimals
        # A trained IVF index already splits a batch into small blocks.
        batch_size = None if cells.centres else _QUERY_BATCH_SIZE

        def search_batch(vectors: pa.Array) -> pa.Array:
            hits = _search_index(
                np.arange(len(vectors)), vectors, index.value, cells, k, decimals
            )
            offsets = np.searchsorted(hits["query"], np.arange(len(vectors) + 1))
            return pa.ListArray.from_arrays(
                offsets, to_arrow(hits).select(["id", "similarity"]).to_struct_array()
            )

        @arrow_udf(_MATCHES_TYPE)
        def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(search_batch, slice_batches(batches, batch_size))

        # Mark as nondeterministic so that Spark never duplicates the search in an inferred filter.
        return match.asNondeterministic()(vector)


def search_large_corpus(query_df: DataFrame, corpus_df: DataFrame, k: int) -> DataFrame:
    """Find exact hits for a few queries in one corpus scan, as ``query``, ``id``, ``similarity``, ``hit_rank``."""
    if not fits_broadcast(query_df):
        return _search_tiles(query_df, corpus_df, k, None, EXACT_SEARCH)
    broadcast_queries = corpus_df.sparkSession.sparkContext.broadcast(
        query_df.toArrow().combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = merge_top_k([], k)
        for batch in batches:
            top_hits = merge_top_k(
                [top_hits, _search_block(broadcast_queries.value, batch, k, None)], k
            )
        yield to_arrow(top_hits)

    return _rank_hits(spread(corpus_df).mapInArrow(search_partition, _HIT_SCHEMA), k)


def _search_tiles(
    query_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    decimals: int | None,
    cells: IvfIndex,
) -> DataFrame:
    """Split each cell's query and corpus vectors into blocks, and search each block pair (a tile) independently.

    The number of blocks scales with cell size, so a skewed cell is split into many tiles.
    """
    tile_elements = int(
        corpus_df.sparkSession.conf.get(TILE_ELEMENTS_CONF, str(DEFAULT_TILE_ELEMENTS))
    )
    query_df = _assign_cells(query_df, cells, cells.visits)
    corpus_df = _assign_cells(corpus_df, cells, cells.homes)
    num_blocks = ceil(F.sum(size("vector")) / tile_elements)
    query_blocks_df = query_df.groupBy("cell").agg(num_blocks.alias("query_blocks"))
    corpus_blocks_df = corpus_df.groupBy("cell").agg(num_blocks.alias("corpus_blocks"))
    block_counts_df = broadcast_if_small(
        materialize(query_blocks_df.join(corpus_blocks_df, "cell"))
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated_df = df.join(block_counts_df, "cell").selectExpr(
            "id",
            "vector",
            "cell",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return replicated_df.groupBy("cell", "query_block", "corpus_block")

    def search_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return pa.table(to_arrow(_search_block(query_block, corpus_block, k, decimals)))

    tiles = group_by_tile(query_df, "query", "corpus").cogroup(
        group_by_tile(corpus_df, "corpus", "query")
    )
    return _rank_hits(tiles.applyInArrow(search_tile, _HIT_SCHEMA), k)


def _assign_cells(
    df: DataFrame, cells: IvfIndex, select_cells: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one row for each vector and each ``cell`` that ``select_cells`` assigns to it."""
    if not cells.centres:
        return df.withColumn("cell", size("vector"))

    @arrow_udf("array<bigint>")
    def get_cell_ids(batch: pa.Array) -> pa.Array:
        cells_by_row = {}
        for positions, matrix in normalize_vectors(batch):
            cells_by_row.update(zip(positions.tolist(), select_cells(matrix)))
        return pa.array(
            [cells_by_row.get(position) for position in range(len(batch))],
            pa.list_(pa.int64()),
        )

    return materialize(df.withColumn("cell", get_cell_ids("vector"))).withColumn(
        "cell", explode("cell")
    )


def _rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        hits_df, ["query"], [desc("similarity"), "id"], k, "hit_rank"
    )


def _build_index(corpus: pa.Table | pa.RecordBatch, cells: IvfIndex, k: int) -> Index:
    ids = corpus["id"].to_numpy()
    return {
        cell: limit_duplicate_vectors(ids[positions[rows]], matrix[rows], k)
        for positions, matrix in normalize_vectors(corpus["vector"])
        for cell, rows in _rows_by_cell(cells.homes(matrix))
    }


def _search_index(
    query_ids: np.ndarray,
    vectors: pa.Array,
    index: Index,
    cells: IvfIndex,
    k: int,
    decimals: int | None,
) -> np.ndarray:
    hits_per_cell = (
        find_top_k(query_ids[positions[rows]], matrix[rows], *index[cell], k, decimals)
        for positions, matrix in normalize_vectors(vectors)
        for cell, rows in _rows_by_cell(cells.visits(matrix))
        if cell in index
    )
    return merge_top_k(hits_per_cell, k)


def _search_block(
    queries: pa.Table, corpus: pa.Table | pa.RecordBatch, k: int, decimals: int | None
) -> np.ndarray:
    index = _build_index(corpus, EXACT_SEARCH, k)
    return _search_index(
        queries["id"].to_numpy(), queries["vector"], index, EXACT_SEARCH, k, decimals
    )


def _rows_by_cell(assignments: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct cell id in ``assignments`` with the indices of the rows that contain it."""
    order = np.argsort(assignments, axis=None, kind="stable")
    cell_ids, offsets = np.unique(assignments.ravel()[order], return_index=True)
    return zip(cell_ids.tolist(), np.split(order // assignments.shape[1], offsets[1:]))
