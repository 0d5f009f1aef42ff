"""SentencePiece encoding and decoding. Very long texts are encoded across many tasks using a max-plus scan.

A normalized text is split into fixed-size chunks, regardless of token boundaries. The *state* at a chunk boundary is
the piece covering the next character: one of the few vocabulary pieces that match there. A chunk's *transfer matrix*
scores the path from each entry state to each exit state. The max-plus matrix product is associative, so a tree
reduction yields the best path's state at every boundary. Each chunk is then encoded independently between its entry
and exit states.

For a unigram model, the best path is the encoding. A BPE encoding is the unique path in which every subpath is itself
the encoding of its text, so for BPE all other transitions score negative infinity. In both cases the ids match those
of the unsplit text, except that a unigram model may break ties between equally scored paths differently.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from gridstar.llm.batches import (
    SLICE_BYTES,
    Items,
    to_list_array,
    to_numpy_array,
    sizes_to_offsets,
    chunk_by_size,
    split_batches,
)
from gridstar.llm.frames import limit_arrow_batch_size, null_to_empty
from gridstar.storage import materialize

CHUNK_CHARS = 2**15

# Appending this protobuf field to a serialized model disables its character map, dummy prefix and whitespace
# handling, so that it can encode a substring of already normalized text.
_NO_NORMALIZER = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"

# The (start, end) offsets of a piece in a chunk's text. An empty span marks a position that no piece crosses.
State = Sequence[int]


def encode(
    docs: DataFrame,
    model_path: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return each row's ``keep`` columns and the token ``ids`` of its full ``text``. Null or empty texts have no ids.

    A text that fits in one chunk has a single entry and exit state, so it is encoded map-side without a shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = _broadcast_model(docs, model_path)
    if chunk_chars < 2 * _ChunkModel(model.value).reach:
        raise ValueError("a chunk must be at least twice as long as the longest piece")
    texts = docs.select(
        F.struct(*keep).alias("kept"), null_to_empty("text").alias("text")
    )

    def build_schema(fields_ddl: str) -> StructType:
        return StructType(
            [texts.schema["kept"], *StructType.fromDDL(fields_ddl)]
        ).toNullable()

    is_short = F.length("text") <= chunk_chars
    encoded_short = texts.where(is_short).mapInArrow(
        partial(_encode_whole_texts, model), build_schema("ids array<int>")
    )
    chunks = materialize(
        texts.where(~is_short)
        .withColumn("doc", F.monotonically_increasing_id())
        .mapInArrow(
            partial(_split_into_chunks, model, chunk_chars),
            build_schema("doc long, chunk long, text string, last boolean"),
        )
    )
    repartitioned = chunks.drop("kept").repartition("doc", "chunk")
    states = (
        repartitioned.mapInArrow(
            partial(_compute_transfer_matrices, model),
            "doc long, chunk long, matrix array<array<double>>",
        )
        .groupBy("doc")
        .applyInArrow(_scan, "doc long, chunk long, entry long, exit long")
    )
    encoded_long = (
        repartitioned.join(states, ["doc", "chunk"])
        .mapInArrow(
            partial(_encode_chunks, model), "doc long, chunk long, ids array<int>"
        )
        .groupBy("doc")
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).ids).alias(
                "ids"
            )
        )
        .join(chunks.where("chunk = 0").select("doc", "kept"), "doc")
    )
    return encoded_short.unionByName(encoded_long.drop("doc")).select("kept.*", "ids")


def decode(df: DataFrame, model_path: str, output_col: str = "text") -> DataFrame:
    """Decode each row's ``ids`` into ``output_col``, replacing it if present. Null ids and null arrays yield no text.

    With byte fallback and no normalization, texts round-trip exactly, except that U+2581, SentencePiece's
    whitespace marker, decodes to a space.
    """
    limit_arrow_batch_size(df.sparkSession)
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            decoded = []
            for row_slice in chunk_by_size(
                batch.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                ids = Items.of(batch[row_slice])
                ids = ids.where(ids.values.is_valid())
                flat_ids, offsets = ids.values.to_numpy().tolist(), sizes_to_offsets(
                    ids.per_row(row_slice.stop - row_slice.start)
                )
                decoded.append(
                    pa.array(
                        [
                            processor.decode(flat_ids[a:b]) if a < b else ""
                            for a, b in pairwise(offsets)
                        ]
                    )
                )
            yield pa.concat_arrays(decoded)

    return df.withColumn(
        output_col, decode_udf(F.coalesce(F.col("ids").cast("array<int>"), F.array()))
    )


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent segments with the max-plus matrix product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state before each matrix and after the last, starting and ending in state 0.

    Recursing on the products of adjacent pairs gives every second state. Each remaining state is then recovered
    from its two neighbours.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    coarse_path = find_best_path(
        [*(max_plus_product(*pair) for pair in pairs), *matrices[2 * len(pairs) :]]
    )
    path = []
    for (left, right), entry_state, exit_state in zip(
        pairs, coarse_path, coarse_path[1:]
    ):
        path += [entry_state, int(np.argmax(left[entry_state] + right[:, exit_state]))]
    return path + coarse_path[len(pairs) :]


class _ChunkModel:
    """Scores and encodes individual chunks. Each chunk extends ``reach`` characters into its neighbours."""

    def __init__(self, serialized: bytes):
        self._processor = processor = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZER
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = range(processor.get_piece_size())
        self._ids = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self._scores = np.array([processor.get_score(i) for i in piece_ids])
        self.reach = max(map(len, self._ids))

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        return {pair for piece in self._ids for pair in pairwise(piece)}

    @cached_property
    def _merges(self) -> bool:
        """Whether this is a BPE model. Only unigram models support n-best encoding."""
        try:
            self._processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return True
        return False

    def states(
        self, text: str, is_first: bool, is_last: bool
    ) -> tuple[list[State], list[State]]:
        """Return a chunk's candidate entry and exit states."""
        return (
            [(0, 0)] if is_first else self._covering(text, self.reach),
            (
                [(len(text), len(text))]
                if is_last
                else self._covering(text, len(text) - self.reach)
            ),
        )

    def transfer(
        self, text: str, entry_states: list[State], exit_states: list[State]
    ) -> np.ndarray:
        """Compute a chunk's transfer matrix, up to an additive constant.

        All paths coincide between positions that no piece can cross, so that segment is not scored.
        """
        interior = range(
            max(1, *(end for _, end in entry_states)),
            min(start for start, _ in exit_states),
        )
        first_split = self._uncrossed(text, interior)
        last_split = self._uncrossed(text, interior[::-1])
        if first_split is None:
            return self._matrix(text, entry_states, exit_states)
        return max_plus_product(
            self._matrix(text, entry_states, [first_split]),
            self._matrix(text, [last_split], exit_states),
        )

    def trace(self, text: str, entry_state: State, exit_state: State) -> list[int]:
        """Return the ids from ``entry_state`` up to but excluding ``exit_state``, which belongs to the next chunk."""
        head = self._piece(text, entry_state)
        tail = self._piece(text, exit_state)
        middle = self._processor.encode(text[entry_state[1] : exit_state[0]])
        # Consecutive unknown characters collapse to a single id, emitted by the last segment of the run.
        unknown = [self._processor.unk_id()]
        ids = middle if head == middle[:1] == unknown else head + middle
        return ids[:-1] if ids[-1:] == tail == unknown else ids

    def _covering(self, text: str, pos: int) -> list[State]:
        spans = (
            (start, start + size)
            for size in range(2, self.reach + 1)
            for start in range(pos - size + 1, pos + 1)
        )
        return [
            (pos, pos + 1),
            *((start, end) for start, end in spans if text[start:end] in self._ids),
        ]

    def _uncrossed(self, text: str, positions: range) -> State | None:
        return next(
            (
                (pos, pos)
                for pos in positions
                if (text[pos - 1], text[pos]) not in self._neighbours
            ),
            None,
        )

    def _matrix(
        self, text: str, entry_states: list[State], exit_states: list[State]
    ) -> np.ndarray:
        return np.array(
            [
                [
                    self._score(text, entry_state, exit_state)
                    for exit_state in exit_states
                ]
                for entry_state in entry_states
            ]
        )

    def _score(self, text: str, entry_state: State, exit_state: State) -> float:
        ids = self.trace(text, entry_state, exit_state)
        if self._merges and self._processor.encode(
            text[entry_state[0] : exit_state[1]]
        ) != ids + self._piece(text, exit_state):
            return -np.inf
        return self._scores[ids].sum()

    def _piece(self, text: str, state: State) -> list[int]:
        piece = text[state[0] : state[1]]
        return (
            [self._ids[piece]] if piece in self._ids else self._processor.encode(piece)
        )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _split_into_chunks(
    model: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    normalize = SentencePieceProcessor(model_proto=model.value).normalize
    overlap = _ChunkModel(model.value).reach
    for batch in batches:
        for row_index, raw_text in enumerate(batch["text"]):
            text = normalize(raw_text.as_py())
            boundaries = [0, *range(size, len(text) - overlap, size), len(text)]
            chunks = [
                text[max(0, start - overlap) : stop + overlap]
                for start, stop in pairwise(boundaries)
            ]
            chunk_indices = np.arange(len(chunks))
            row_indices = np.full(len(chunks), row_index)
            yield pa.record_batch(
                {
                    "kept": batch["kept"].take(
                        pa.array(row_indices, mask=chunk_indices > 0)
                    ),
                    "doc": batch["doc"].take(row_indices),
                    "chunk": chunk_indices,
                    "text": chunks,
                    "last": chunk_indices == chunk_indices[-1],
                }
            )


def _iter_chunk_states(
    model: _ChunkModel, batch: pa.RecordBatch
) -> Iterator[tuple[str, list[State], list[State]]]:
    for text, chunk_index, is_last in zip(
        *(to_numpy_array(batch[name]) for name in ("text", "chunk", "last"))
    ):
        yield text, *model.states(text, chunk_index == 0, is_last)


def _compute_transfer_matrices(
    serialized: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = _ChunkModel(serialized.value)
    for batch in split_batches(batches):
        matrices = [
            model.transfer(*chunk).tolist()
            for chunk in _iter_chunk_states(model, batch)
        ]
        yield batch.select(["doc", "chunk"]).append_column("matrix", pa.array(matrices))


def _scan(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk")
    path = find_best_path([np.array(matrix) for matrix in chunks["matrix"].to_pylist()])
    return pa.table(
        {
            "doc": chunks["doc"],
            "chunk": chunks["chunk"],
            "entry": path[:-1],
            "exit": path[1:],
        }
    )


def _encode_chunks(
    serialized: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = _ChunkModel(serialized.value)
    for batch in split_batches(batches):
        chunk_paths = zip(
            _iter_chunk_states(model, batch),
            to_numpy_array(batch["entry"]),
            to_numpy_array(batch["exit"]),
        )
        ids = [
            np.int32(model.trace(text, entry_states[i], exit_states[j]))
            for (text, entry_states, exit_states), i, j in chunk_paths
        ]
        yield batch.select(["doc", "chunk"]).append_column("ids", to_list_array(ids))


def _encode_whole_texts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model.value)
    for batch in split_batches(batches):
        ids = [
            np.int32(processor.encode(text)) for text in to_numpy_array(batch["text"])
        ]
        yield batch.select(["kept"]).append_column("ids", to_list_array(ids))
