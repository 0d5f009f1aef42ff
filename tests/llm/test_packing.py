import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridstar.llm.packing import assemble_sequences, assign_slots, plan_slots
from gridstar.llm.presets import get_tokenizer_path
from gridstar.llm.token_ids import tokenize
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Covers many scripts, combining marks, and the Hangul Jamo that Unicode normalization composes.
UNICODE_RANGES = [(0, 0x3001), (0x300, 0x370), (0x1100, 0x1200)]


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by sequential best-fit-decreasing packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths.remove(max(candidates))
        sequence_lengths.append(max(candidates, default=0) + length)
    return sorted(sequence_lengths)


def check_and_get_sequence_lengths(packed_df):
    """Assert that the pieces of each sequence are contiguous and return the sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def reference_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    texts = [
        "it's ΟΔΟΣ İ \u0301a\xa012.5%\u3000x",
        "İ. it's, we'. ß?! a<|endoftext|>. a<|endoftext|> \xa0 b\x85c",
    ]
    texts += ["a " * 63, "a " * 64, generate_prose(1, 30_000)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    pieces_df = tokenize(
        documents(spark, rows), get_tokenizer_path(name), 1, 64, by_word
    )
    assert_same_rows(collect_sorted_rows(pieces_df), reference_pieces(rows, name, 64))


def test_tokenize_by_word_handles_random_unicode(spark):
    rng = random.Random(1)
    alphabets = [
        " \n",
        "aeé.,'s!<|>",
        *([chr(code) for code in range(start, stop)] for start, stop in UNICODE_RANGES),
    ]
    rows = [
        (doc_id, "".join(rng.choice(rng.choice(alphabets)) for _ in range(30)))
        for doc_id in range(3000)
    ]
    pieces_df = tokenize(
        documents(spark, rows),
        get_tokenizer_path("word_bpe_49k.json"),
        1,
        64,
        by_word=True,
    )
    assert_same_rows(
        collect_sorted_rows(pieces_df), reference_pieces(rows, "word_bpe_49k.json", 64)
    )


@pytest.mark.parametrize("seed", range(3))
def test_assign_slots_matches_best_fit_decreasing(spark, seed):
    rng = random.Random(seed)
    lengths = [
        min(100, 1 + int(rng.expovariate(1 / (10 + 20 * seed)))) for _ in range(600)
    ] + [17] * 300
    pieces_df = with_conflicting_columns(
        create_literal_df(
            spark, [(n, 5) for n in [*lengths, 0, None]], "length long, offset long"
        )
    )
    packed_df = assign_slots(pieces_df, 100)
    assert check_and_get_sequence_lengths(packed_df) == reference_best_fit(lengths, 100)
    assert packed_df.where("rank != 'extra' OR count != 'extra'").isEmpty()


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**12) // length + 1 for length in range(1, 4097)
    }
    plan = list(plan_slots(histogram, 4096))
    assert len(plan) < 10 * 4096 and sum(slots.count for slots in plan) == sum(
        histogram.values()
    )
    num_sequences = max(
        slots.first_sequence + slots.count // slots.each for slots in plan
    )
    assert num_sequences * 4096 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


def test_assembled_sequences_preserve_every_piece(spark):
    rows = [
        *((doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = tokenize(
        documents(spark, rows),
        get_tokenizer_path("word_bpe_49k.json"),
        1,
        32,
        by_word=True,
    )
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * stop]))
        for row in assemble_sequences(assign_slots(pieces_df, 32)).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length], strict=True
        )
    ]
    assert_same_rows(
        actual,
        [
            (piece[0], piece[4])
            for piece in reference_pieces(rows, "word_bpe_49k.json", 32)
        ],
    )


def test_assign_slots_handles_empty_input_and_rejects_oversized_piece(spark):
    assert assign_slots(
        tokenize(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), 1, 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        assign_slots(create_literal_df(spark, [(9,)], "length long"), 8)
