"""Task-local best-fit decreasing bin packing: pack pieces into bins and merge underfull bins."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.token_ids import ID_BYTES

PIECE_SCHEMA = """
    doc_id long, piece int, start long, length long, ids binary,
    bin long, offset long, fill long, open boolean
"""
MERGE_SCHEMA = "bin long, parent long, shift long, fill long, open boolean"


class Piece(NamedTuple):
    """The packed token ids of a document, or of one chunk of a long document."""

    doc_id: int | None
    number: int
    ids: bytes


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Assign each item, largest first, to the fullest bin that can hold it.

    Returns three arrays with one entry per item: the index of the first item in its bin, its
    offset within the bin, and the bin's final fill.
    """
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit = bisect_left(open_bins, (size, 0))
        free, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free
        if free > size:
            insort(open_bins, (free - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


@dataclass(frozen=True)
class BinPackingPolicy:
    """Packs bins of ``capacity`` tokens, closing each once its fill ratio reaches ``full_share``.

    Each task packs ``window_tokens`` tokens at a time. A merge group takes about ``group_bins``
    bins and forwards at most ``group_bins / fan_in`` of the emptiest to the next level of the
    merge tree. The remaining bins become sequences as is, so these limits can reduce packing
    efficiency slightly but never drop tokens.
    """

    capacity: int = 2048
    full_share: float = 0.99
    window_tokens: int = 1 << 22
    group_bins: int = 1 << 14
    fan_in: int = 8

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_bins:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and group_bins"
            )

    def cut(self, doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        """Split a document into pieces of ``capacity`` tokens, plus any remainder."""
        stride = self.capacity * ID_BYTES
        for piece_index, start in enumerate(range(0, len(ids), stride)):
            yield Piece(doc_id, piece_index, ids[start : start + stride])

    def pack(
        self, pieces: Iterable[Piece], first_bin_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack pieces into ``PIECE_SCHEMA`` batches, numbering bins from ``first_bin_id``."""
        window, num_tokens = [], 0
        for piece in pieces:
            window.append(piece)
            num_tokens += len(piece.ids) // ID_BYTES
            if num_tokens >= self.window_tokens or len(window) >= self.group_bins:
                yield self._pack_window(window, first_bin_id)
                first_bin_id += len(window)
                window, num_tokens = [], 0
        if window:
            yield self._pack_window(window, first_bin_id)

    def merge(self, group: pa.Table) -> pa.Table:
        """Merge (bin, fill) rows into ``MERGE_SCHEMA`` rows. A parent takes its first bin's id."""
        group = group.sort_by("bin")
        bins = group["bin"].to_numpy()
        parents, shifts, fills = best_fit_decreasing(
            group["fill"].to_numpy(), self.capacity
        )
        underfull = np.flatnonzero((shifts == 0) & self._is_underfull(fills))
        emptiest = underfull[np.argsort(fills[underfull], kind="stable")]
        is_open = np.isin(
            np.arange(len(bins)), emptiest[: self.group_bins // self.fan_in]
        )
        return pa.table(
            {
                "bin": bins,
                "parent": bins[parents],
                "shift": shifts,
                "fill": fills,
                "open": is_open,
            }
        )

    def _is_underfull(self, fills: np.ndarray) -> np.ndarray:
        return fills < self.full_share * self.capacity

    def _pack_window(self, window: list[Piece], first_bin_id: int) -> pa.RecordBatch:
        doc_ids, piece_indices, ids = zip(*window, strict=True)
        lengths = np.fromiter(map(len, ids), np.int64) // ID_BYTES
        local_bin_ids, offsets, fills = best_fit_decreasing(lengths, self.capacity)
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": np.array(piece_indices, np.int64) * self.capacity,
                "length": lengths,
                "ids": pa.array(ids, pa.binary()),
                "bin": first_bin_id + local_bin_ids,
                "offset": offsets,
                "fill": fills,
                "open": self._is_underfull(fills),
            }
        )
