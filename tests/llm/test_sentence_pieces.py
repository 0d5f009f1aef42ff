import random
import struct
from itertools import pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from gridstar.llm.presets import get_tokenizer_path
from gridstar.llm.sentence_pieces import find_best_path, decode, encode
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def bpe():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture
def unigram(tmp_path):
    """Write a synthetic unigram model over a two-letter alphabet as a hand-encoded protobuf and return its path."""
    rng = random.Random(1)
    pieces = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab", repeat=size)
    ]

    def serialize_piece(piece, piece_type):
        body = b"\n%c%s\x15%s\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", -rng.randint(64, 256) / 32),
            piece_type,
        )
        return b"\n%c%s" % (len(body), body)

    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece(b"<unk>", 2)
        + b"".join(serialize_piece(piece.encode(), 1) for piece in ["▁", "▁a", *pieces])
    )
    return str(path)


def make_edge_case_texts():
    rng = random.Random(2)
    alphabets = ["a", " ", "ab", "the ", "=-", "ingertion", "𝔘é\n漢字", " \ta1"]
    random_texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (41, 57, 80, 333)
    ]
    return list(
        enumerate(
            [*random_texts, generate_prose(1, 500), " leading and trailing  " * 9]
        )
    )


@pytest.mark.parametrize("chunk_chars", [40, 2**15])
def test_chunked_bpe_encoding_matches_full_text_encoding(spark, bpe, chunk_chars):
    rows = [
        *make_edge_case_texts(),
        *EDGE_CASE_ROWS,
        *[(None, generate_prose(2, 3 * chunk_chars // 4))] * 2,
    ]
    model = SentencePieceProcessor(model_file=bpe)
    decoded_df = decode(
        encode(documents(spark, rows), bpe, chunk_chars=chunk_chars), bpe
    )
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(doc_id, model.encode(text or ""), text or "") for doc_id, text in rows],
    )


def test_chunked_unigram_encoding_finds_optimal_segmentation(spark, unigram):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in ["ab", "aab", "ab  ", "abxxxx", "x"] * 4
    ]
    model = SentencePieceProcessor(model_file=unigram)
    ids_by_doc = dict(
        collect_sorted_rows(
            encode(
                documents(spark, enumerate([*texts, " " * 50])), unigram, chunk_chars=11
            )
        )
    )
    assert ids_by_doc.pop(len(texts)) == []
    for doc_id, text in enumerate(texts):
        expected_ids = model.encode(text)
        assert model.decode(ids_by_doc[doc_id]) == model.decode(expected_ids)
        assert sum(map(model.get_score, ids_by_doc[doc_id])) == sum(
            map(model.get_score, expected_ids)
        )


@pytest.mark.parametrize("count", range(1, 8))
def test_find_best_path_matches_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(1, 4, count - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, pairwise(path))
        ),
    )
    assert find_best_path(matrices) == list(best_path)


def test_handles_null_ids_and_empty_input_and_rejects_undersized_chunks(spark, bpe):
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([1, 22557, None, 2],)], "ids array<long>"
    )
    assert sorted(row.text for row in decode(ids_df, bpe).collect()) == [
        "",
        "",
        "Hello",
    ]
    assert decode(encode(documents(spark, []), bpe), bpe).isEmpty()
    with pytest.raises(ValueError, match="chunk"):
        encode(documents(spark, []), bpe, chunk_chars=20)
