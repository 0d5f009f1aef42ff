"""Tokenize documents with a ``tokenizers`` file and split the ids into chunks that fit a training sequence."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridstar.llm.batches import (
    to_numpy_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    split_batches,
    split_words,
)
from gridstar.llm.frames import select_id_and_text, limit_arrow_batch_size

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256

# Matches a Latin-1 letter (still a letter after normalization) followed by trailing punctuation, excluding the
# punctuation used in special tokens.
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:;=?]+)$"


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of ``max_tokens``. Only the last may be shorter.

    Each chunk has a ``doc_id``, a zero-based index ``piece``, a ``start`` offset into the document's ids, a
    ``length``, and its ``ids`` as bytes. Null or empty text yields one chunk containing only ``end_id``. The tokenizer
    adds no special tokens. ``by_word`` caches token ids per word instead of re-encoding. This is several times faster,
    and gives the same ids if the tokenizer splits on whitespace, discards it, and splits letters from punctuation.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    limit_arrow_batch_size(docs.sparkSession)
    # Workers reuse broadcast values across tasks, so this list serves as a per-worker word cache.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, []))
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_batches, shared, end_id, max_tokens, by_word),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Encode each text in a batch as token ids packed into bytes."""

    def __init__(self, tokenizer: Tokenizer, known: list[pa.RecordBatch]):
        self._tokenizer, self._known = tokenizer, known

    def by_text(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in to_numpy_array(texts)
        )
        return pa.array(
            [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        def split_and_encode(vocabulary: pa.Array) -> pa.Array:
            return _encode_by_word(
                pc.replace_substring_regex(
                    vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
                ),
                self._recall,
            )

        return _encode_by_word(texts, split_and_encode)

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching the earliest seen, which include the frequent ones."""
        cache = pa.Table.from_batches(
            self._known, pa.schema({"word": vocabulary.type, "ids": pa.binary()})
        )
        entries = cache.filter(pc.is_in(cache["word"], vocabulary))
        misses = vocabulary.filter(pc.invert(pc.is_in(vocabulary, entries["word"])))
        ids = [
            word_ids
            for words in batched(to_numpy_array(misses), _WORDS_PER_CALL)
            for word_ids in self._encode_each(words)
        ]
        new_entries = pa.record_batch([misses, ids], schema=cache.schema)
        if ids and cache.get_total_buffer_size() < _MAX_CACHE_BYTES:
            self._known.append(new_entries)
        entries = pa.concat_batches([*entries.to_batches(), new_entries])
        return entries["ids"].take(pc.index_in(vocabulary, entries["word"]))

    def _encode_each(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode multiple words in one tokenizer call, then split the ids per word using token start offsets."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        data = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        bounds = np.searchsorted(
            [start for start, _ in encoding.offsets],
            sizes_to_offsets([len(word) + 1 for word in words]),
        )
        return [
            data[start:stop]
            for start, stop in pairwise((bounds * TOKEN_ID_DTYPE.itemsize).tolist())
        ]


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Concatenate the token ids of each text's words, encoding each distinct word only once."""
    words = split_words(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(words.per_row(len(texts))), ids), b""
    )


def _tokenize_batches(
    shared: Broadcast,
    end_id: int,
    limit: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(*shared.value)
    encode = encoder.by_word if by_word else encoder.by_text
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches(batches):
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(encode(batch["text"]), end_token, b"")
        )
        token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        chunk_counts = -(-token_counts // limit)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = (
            np.arange(len(row_indices)) - sizes_to_offsets(chunk_counts)[row_indices]
        )
        lengths = np.minimum(token_counts[row_indices] - chunk_indices * limit, limit)
        bounds = sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * limit,
                "length": lengths,
                "ids": [data[start:stop].tobytes() for start, stop in pairwise(bounds)],
            }
        )
