"""Shared executor-side helpers for processing Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of text bytes a task processes at a time. A single longer text is not split.
SLICE_BYTES = 2**20


class Items(NamedTuple):
    """Flattened values extracted from a batch of texts, each paired with the index of its source row."""

    rows: np.ndarray
    values: pa.Array

    @classmethod
    def of(cls, list_array: pa.ListArray) -> "Items":
        return cls(
            np.repeat(
                np.arange(len(list_array)), list_array.value_lengths().to_numpy()
            ),
            list_array.flatten(),
        )

    def where(self, mask: np.ndarray | pa.BooleanArray) -> "Items":
        return Items(self.rows[np.asarray(mask)], self.values.filter(mask))

    def per_row(self, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, minlength=row_count)

    def lists(self, row_count: int) -> pa.ListArray:
        """Group the values into one list per row."""
        sort_indices = np.argsort(self.rows, kind="stable")
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.per_row(row_count)), self.values.take(sort_indices)
        )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose sizes sum to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Items:
    """Split texts on ASCII whitespace into non-empty words, preserving order."""
    words = Items.of(pc.ascii_split_whitespace(texts))
    return words.where(pc.binary_length(words.values).to_numpy() > 0)


def to_numpy_array(values: pa.Array) -> np.ndarray:
    """Convert a numeric, string or binary array to NumPy, which is much faster than building a Python list."""
    return values.to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )
