"""Small helpers shared by the operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute

from adlake.session import stored

__all__ = ["stored", "text_slices"]


def text_slices(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of whole rows with about ``max_bytes`` of text each."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_pylist()
        begin = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < batch.num_rows:
            yield batch.slice(begin)
