"""Arrow batch slicing, to limit task memory when rows expand significantly during processing."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slice_batches(
    batches: Iterable[pa.Array], max_rows: int | None
) -> Iterator[pa.Array]:
    """Yield zero-copy slices of at most ``max_rows`` rows, in order. If it is None, batches are not split."""
    for batch in batches:
        slice_size = max_rows or max(len(batch), 1)
        yield from (
            batch.slice(start, slice_size) for start in range(0, len(batch), slice_size)
        )
