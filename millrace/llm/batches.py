"""Process Arrow string arrays in slices to limit per-task memory usage."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_ranges(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split an array into row ranges of about ``slice_bytes`` each. It must not contain nulls."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a zero-copy slice of the array for each range from ``slice_ranges``."""
    return (texts[row_range] for row_range in slice_ranges(texts))


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text in order."""
    for chunk in iter_slices(texts):
        yield from chunk.cast(pa.large_binary()).to_pylist()
