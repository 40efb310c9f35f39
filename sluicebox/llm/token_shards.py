"""Training shards of token ids, packed with best-fit-decreasing bin packing (Ding et al. 2024).

Each task tokenizes, packs and writes its own documents, a bounded number of tokens at a time, so token ids are never
shuffled. A shard consists of two NumPy files in ``<folder>/shards`` and is listed in the ``<folder>/manifest`` table:

* ``<shard>.ids.npy``: the token id matrix, with one padded row per sequence. It can be memory-mapped.
* ``<shard>.segments.npz``: ``position_ids``, a matrix of the same shape that resets to 0 for each segment, and the
  segment metadata. For row r, take ``row_bounds[r]:row_bounds[r + 1]`` of ``cu_seqlens`` (cumulative lengths within
  the row), ``doc_ids``, ``has_doc_id`` and ``starts`` (the segment's token offset within its document).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sluicebox.llm.batches import to_binary_array
from sluicebox.llm.files import generate_file_name, repartition_by_file
from sluicebox.llm.tokens import ID_TYPE, SEQUENCE_LENGTH, PieceTokenizer
from sluicebox.sources.filesystem import create_file, open_file, qualify_path
from sluicebox.sources.tables import load_table, save_table

_MANIFEST_SCHEMA = "shard string, first_sequence_id bigint, sequences bigint, tokens bigint, id_type string"
_SEQUENCE_SCHEMA = """
    sequence_id bigint, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>,
    starts array<bigint>"""
_SEQUENCES_PER_BATCH = 512


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    pad_id: int = 0,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Overwrite the shards in ``folder`` with ``docs``, at about ``shard_tokens`` each, and return the manifest.

    Documents are split without truncation, as in ``tokenize_into_pieces``. All rows are written, including duplicates
    and rows with a null id; a null text produces only ``end_id``. Equal-length pieces are packed in input order. Empty
    input produces an empty manifest. Each sequence contains documents that are close together in ``docs``, so
    repartition input that is sorted by source or length to mix them.
    """
    piece_tokenizer = PieceTokenizer(docs.sparkSession, tokenizer, length, end_id)
    id_type = np.min_scalar_type(max(piece_tokenizer.largest_id, pad_id))
    uri = qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 32
        for pieces in _rebatch_by_tokens(piece_tokenizer.pieces(batches), shard_tokens):
            shard = generate_file_name()
            num_tokens = int(pieces["length"].to_numpy().sum())
            num_sequences = _write_shard(
                f"{uri}/shards/{shard}", pieces, length, id_type.type(pad_id)
            )
            entry = {
                "shard": shard,
                "first_sequence_id": sequence_id,
                "sequences": num_sequences,
                "tokens": num_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry | {"id_type": id_type.name}])
            sequence_id += num_sequences

    return save_table(
        piece_tokenizer.input_of(docs).mapInArrow(write_partition, _MANIFEST_SCHEMA),
        f"{folder}/manifest",
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sequence: token and position ids as bytes, and segment metadata (``cu_seqlens`` starts at 0)."""
    manifest = repartition_by_file(load_table(spark, f"{folder}/manifest"))
    return manifest.mapInArrow(
        partial(_read_shards, uri=qualify_path(spark, folder)), _SEQUENCE_SCHEMA
    )


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's row and offset, packing longest first into the fullest row with enough free space."""
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_rows = _CapacitySegmentTree(capacity)
    row_count = 0
    for piece_index in sorted(
        range(len(lengths)), key=lengths.__getitem__, reverse=True
    ):
        row, free_space = open_rows.pop_tightest(lengths[piece_index]) or (
            row_count,
            capacity,
        )
        row_count = max(row_count, row + 1)
        rows[piece_index], offsets[piece_index] = row, capacity - free_space
        if free_space > lengths[piece_index]:
            open_rows.add(row, free_space - lengths[piece_index])
    return rows, offsets


class _CapacitySegmentTree:
    """Segment tree indexed by free space. Each node stores the maximum free space of any row in its subtree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.rows = defaultdict(list)

    def add(self, row: int, free_space: int) -> None:
        self.rows[free_space].append(row)
        self._refresh(free_space)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the best-fit (row, free space) for ``length``, or None if it fits in no row."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        row = self.rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        value = free_space if self.rows[free_space] else 0
        while node and self.largest[node] != value:
            self.largest[node] = value
            node, value = node // 2, max(value, self.largest[node ^ 1])


def _rebatch_by_tokens(
    batches: Iterator[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.Table]:
    """Buffer consecutive pieces into tables, flushing after the piece that reaches ``target_tokens``."""
    buffer, remaining_tokens = [], target_tokens
    for batch in batches:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["length"].to_numpy())
            num_pieces = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                batch.num_rows,
            )
            buffer.append(batch[:num_pieces])
            batch = batch[num_pieces:]
            remaining_tokens = remaining_tokens - cumulative_tokens[num_pieces - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], target_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_shard(
    uri: str, pieces: pa.Table, capacity: int, pad_id: np.unsignedinteger
) -> int:
    lengths = pieces["length"].to_numpy()
    rows, offsets = best_fit_decreasing(lengths.tolist(), capacity)
    position_range = np.arange(capacity, dtype=np.min_scalar_type(capacity))
    ids = np.full((rows.max() + 1, capacity), pad_id)
    positions = np.zeros(ids.shape, position_range.dtype)
    for piece, row, offset, length in zip(
        pieces["ids"], rows.tolist(), offsets.tolist(), lengths.tolist()
    ):
        ids[row, offset : offset + length] = np.frombuffer(piece.as_buffer(), ID_TYPE)
        positions[row, offset : offset + length] = position_range[:length]

    order = np.lexsort((offsets, rows))
    with create_file(f"{uri}.ids.npy") as file:
        np.save(file, ids)
    with create_file(f"{uri}.segments.npz") as file:
        np.savez_compressed(
            file,
            position_ids=positions,
            row_bounds=np.append(0, np.cumsum(np.bincount(rows))),
            cu_seqlens=(offsets + lengths)[order].astype(np.int32),
            doc_ids=pieces["doc_id"].fill_null(0).to_numpy()[order],
            has_doc_id=pieces["doc_id"].is_valid().to_numpy()[order],
            starts=pieces["start"].to_numpy()[order],
        )
    return len(ids)


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{uri}/shards/{entry['shard']}.ids.npy") as file:
            ids = np.load(file)
        with open_file(f"{uri}/shards/{entry['shard']}.segments.npz") as file:
            segments = dict(np.load(file))
        bounds = segments["row_bounds"]
        columns = {
            "sequence_id": entry["first_sequence_id"] + np.arange(len(ids)),
            "input_ids": _rows_as_bytes(ids),
            "position_ids": _rows_as_bytes(segments["position_ids"]),
            "cu_seqlens": pa.ListArray.from_arrays(
                bounds + np.arange(len(bounds)),
                np.insert(segments["cu_seqlens"], bounds[:-1], 0),
            ),
            "doc_ids": pa.ListArray.from_arrays(
                bounds, pa.array(segments["doc_ids"], mask=~segments["has_doc_id"])
            ),
            "starts": pa.ListArray.from_arrays(bounds, segments["starts"]),
        }
        yield from pa.table(columns).to_batches(_SEQUENCES_PER_BATCH)


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix[0].nbytes)
