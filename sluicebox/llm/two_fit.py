"""Pack pieces into sequences with best-two-fit bin packing (Friesen and Langston 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then replaced with the
best-fitting pair of unpacked pieces, repeating while this reduces the free space.

The algorithm depends only on piece lengths, and there are at most ``capacity`` distinct lengths. It therefore runs
on the length histogram, reusing each packing pattern while enough pieces remain. The result is the same as packing
the whole table at once, but each task processes only its own partition.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from sluicebox.functions.draws import DEFAULT_SEED, random_key
from sluicebox.llm.tokens import SEQUENCE_LENGTH, tokenize_into_pieces
from sluicebox.operators.ordering import with_row_number
from sluicebox.scratch import materialize

_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_best_two_fit(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Equal-length pieces are assigned in a pseudorandom order determined only by their column values and the seed.
    Duplicate rows each get their own slot. Rows with a null or out-of-range length are kept, with both columns null.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Hash binary columns via CRC32 so a piece gets the same slot whether it has token ids or only their checksum.
    dtypes = {
        f"`{name}`": dtype for name, dtype in pieces.dtypes if "map<" not in dtype
    }
    hash_columns = [
        crc32(name) if dtype == "binary" else name for name, dtype in dtypes.items()
    ]
    df = pieces.select(
        struct("*").alias("piece"),
        when(col("length").between(1, capacity), col("length"))
        .cast("bigint")
        .alias("length"),
        random_key("packing", seed, *hash_columns).alias("draw"),
        monotonically_increasing_id().alias("serial"),
    )
    df = materialize(df)
    slots = _build_slot_table(
        dict(df.filter(isnotnull("length")).groupBy("length").count().collect()),
        capacity,
    )
    ranked = with_row_number(df, [asc_nulls_last("length"), "draw", "serial"], "rank")

    # Safe to broadcast: with only a few patterns per length, the slot table is bounded by capacity, not data volume.
    slots = broadcast(pieces.sparkSession.createDataFrame(slots))
    return ranked.join(
        slots,
        expr("length = slot_length AND rank BETWEEN first_rank AND last_rank"),
        "left",
    ).select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * slot_length").alias(
            "offset"
        ),
    )


def plan_packing(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and assign each piece a sequence and offset.

    Token ids are replaced with their checksum, ``ids_crc32``, to avoid shuffling them.
    """
    pieces = tokenize_into_pieces(docs, tokenizer, capacity)
    return pack_best_two_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build the sequences described by ``plan_packing``, in the output format of ``assemble_sequences``."""
    return assemble_sequences(
        pack_best_two_fit(tokenize_into_pieces(docs, tokenizer, capacity), capacity)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids`` and ordered ``segments``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    ).alias("pieces")
    sequences = (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    segments = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select("sequence_id", ids.alias("ids"), segments.alias("segments"))


def iter_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences that use it."""
    remaining = _RemainingPieces(histogram, capacity)
    while remaining.lengths:
        chosen, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            remaining.add(length, -1)
            chosen.append(length)
            free_space -= length
        while free_space and sum(
            pair := remaining.best_pair_within(free_space + min(chosen))
        ) > (shortest := min(chosen)):
            chosen.remove(shortest)
            chosen += pair
            free_space += shortest - sum(pair)
            for length, delta in ((shortest, 1), (pair[0], -1), (pair[1], -1)):
                remaining.add(length, delta)
        pattern = Counter(chosen)
        repeats = min(
            int(remaining.counts[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining.add(length, -count * repeats)
        yield pattern, repeats + 1


class _RemainingPieces:
    """Tracks unpacked pieces: ``counts`` by length, and the sorted ``lengths`` that have a non-zero count."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.lengths = sorted(histogram)
        self.counts = np.array(
            [histogram.get(length, 0) for length in range(capacity + 1)]
        )

    def add(self, length: int, delta: int) -> None:
        if delta and not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if delta and not self.counts[length]:
            self.lengths.remove(length)

    def longest_within(self, free_space: int) -> int:
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        """Return the pair of lengths with the largest sum that fits in ``free_space``, or ``()`` if none fits.

        Ties go to the most balanced pair, which saves short pieces for later sequences.
        """
        lengths = np.flatnonzero(self.counts[:free_space])
        shorter = lengths[lengths <= free_space // 2][::-1]
        longer = lengths[
            np.searchsorted(lengths, free_space - shorter, side="right") - 1
        ]
        sums = (shorter + longer) * ((shorter < longer) | (self.counts[shorter] > 1))
        return (
            (int(shorter[sums.argmax()]), int(longer[sums.argmax()]))
            if sums.any()
            else ()
        )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table from ranges of piece ranks (ordered by length) to sequence ids and offsets."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, np.cumsum([1, *map(histogram.get, lengths)]).tolist())
    )
    slots, sequence_id = [], 0
    for pattern, num_sequences in iter_packing_patterns(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * num_sequences,
            )
            slots.append(
                (length, first_rank, next_rank[length] - 1, sequence_id, count, offset)
            )
            offset += length * count
        sequence_id += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T),
        list(_SLOT_FIELDS),
    )
