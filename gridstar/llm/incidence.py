"""Task-local helpers to build rows of the document/n-gram incidence matrix and multiply blocks of those rows."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridstar.llm.batches import (
    Items,
    to_numpy_array,
    sizes_to_offsets,
    chunk_by_size,
    split_words,
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Dense multiplication is cheaper than sparse for columns contributing to more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
_MAX_CELLS_PER_STEP = 2**20


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.dictionary_encode()
    vocabulary = to_numpy_array(encoded.dictionary.cast(pa.binary()))
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    word_counts = words.per_row(len(texts))
    remaining = np.cumsum(word_counts)[words.rows] - np.arange(len(word_hashes))
    window_hashes = np.zeros_like(word_hashes)
    for shift in range(width):
        window_hashes = (
            window_hashes + np.roll(word_hashes, -shift) * (remaining > shift)
        ) * np.uint64(_HASH_MULTIPLIER)
        window_hashes ^= window_hashes >> 32
    shingles = window_hashes[
        remaining >= np.minimum(word_counts, width)[words.rows]
    ].view(np.int64)
    offsets = sizes_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    return [
        _deduplicate_sorted(shingles[start:stop]) for start, stop in pairwise(offsets)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two incidence blocks: the number of columns shared by each pair of rows."""
    (left_rows, left_values), (right_rows, right_values) = Items.of(left), Items.of(
        right
    )
    vocabulary, columns = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_columns = columns[: len(left_rows)]
    right_columns = columns[len(left_rows) :]
    right_freqs = np.bincount(right_columns, minlength=len(vocabulary))
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = (
        np.bincount(left_columns, minlength=len(vocabulary)) * right_freqs
        > _DENSITY_THRESHOLD * counts.size
    )

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    num_dense = int(is_dense.sum())
    chunk_width = _MAX_CELLS_PER_STEP // max(counts.shape) + 1
    for start in range(0, num_dense, chunk_width):
        column_range = range(start, min(start + chunk_width, num_dense))
        left_block = _build_dense_block(
            left_rows, dense_indices[left_columns], len(left), column_range
        )
        right_block = _build_dense_block(
            right_rows, dense_indices[right_columns], len(right), column_range
        )
        counts += (left_block @ right_block.T).astype(np.int64)

    postings = right_rows[np.argsort(right_columns)]
    starts = sizes_to_offsets(right_freqs)
    fan_out = np.where(is_dense, 0, right_freqs)[left_columns]
    for chunk in chunk_by_size(fan_out, _MAX_CELLS_PER_STEP):
        offsets = sizes_to_offsets(fan_out[chunk])
        matched_rows = postings[
            np.arange(offsets[-1])
            + np.repeat(starts[left_columns[chunk]] - offsets[:-1], fan_out[chunk])
        ]
        flat_indices = (
            np.repeat(left_rows[chunk], fan_out[chunk]) * len(right) + matched_rows
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


def _build_dense_block(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, column_range: range
) -> np.ndarray:
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    block = np.zeros((num_rows, len(column_range)), np.float32)
    block[rows[in_range], columns[in_range] - column_range.start] = 1
    return block


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one (root, node) edge per non-root node. The root is a component's smallest node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[roots][is_non_root], nodes[is_non_root]
