import math
import random
from collections import Counter, defaultdict

import pytest

from gridstar.llm.ppm import END, START, PartialMatchModel
from gridstar.llm.tallies import get_most_frequent
from gridstar.llm.unigram import UnigramModel
from gridstar.storage import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

TRAINING_ROWS = [
    *((doc_id, generate_prose(doc_id, 150)) for doc_id in range(12)),
    *EDGE_CASE_ROWS,
]
SCORING_ROWS = [
    *TRAINING_ROWS[8:],
    (50, generate_prose(50, 200)),
    (51, "QXZ 漢字 the the " + "w" * 100),
]


@pytest.fixture
def store(spark):
    with Scratch(spark) as scratch:
        yield scratch


class ReferencePPM:
    """Sequential reference implementation of PPM method C with symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for context, symbol in (ngram for text in texts for ngram in self.steps(text)):
            for start in range(order + 1):
                self.counts[context[start:]][symbol] += 1

    def steps(self, text):
        padded = START * self.order + ascii_lower(text).encode() + END
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.counts.get(context[start:]):
                denominator = sum(
                    count
                    for candidate, count in symbol_counts.items()
                    if candidate not in excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / denominator
                escape_prob *= len(symbol_counts) / denominator
                excluded |= set(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in Counter(self.steps(text)).items()
        )


@pytest.mark.parametrize("order, head", [(4, 2**20), (4, 40), (6, 0), (0, 3)])
def test_ppm_scores_match_reference(spark, store, order, head):
    reference = ReferencePPM([text for _, text in TRAINING_ROWS], order)
    assert sum(
        reference.probability(b"of the"[6 - order :], symbol) for symbol in range(256)
    ) == pytest.approx(1)
    scores_df = PartialMatchModel.fit(
        documents(spark, TRAINING_ROWS), store, order
    ).score(documents(spark, SCORING_ROWS), head)
    expected = [
        (doc_id, len(reference.steps(text)), reference.score(text))
        for doc_id, text in SCORING_ROWS
    ]
    assert_same_rows(collect_sorted_rows(scores_df.drop("bits_per_symbol")), expected)


def test_text_longer_than_one_slice_is_fitted_and_scored_in_full(spark, store):
    text = generate_prose(1, 1000) * 200 + " the very end"
    docs_df = documents(spark, [(1, "short"), (2, text)])
    actual = (
        PartialMatchModel.fit(docs_df, store, order=1)
        .score(docs_df, head_grams=50)
        .where("doc_id = 2")
        .first()
    )
    assert actual.score == pytest.approx(ReferencePPM(["short", text], 1).score(text))


def test_held_out_text_has_lower_cross_entropy_than_shuffled_text(spark, store):
    text = generate_prose(99, 300)
    # The second document is the same text with its characters shuffled.
    docs_df = documents(
        spark, [(0, text), (1, "".join(random.Random(1).sample(text, len(text))))]
    )
    model = PartialMatchModel.fit(documents(spark, TRAINING_ROWS), store)
    original_bits, shuffled_bits = (
        row[3] for row in collect_sorted_rows(model.score(docs_df))
    )
    assert original_bits < 2.5 and shuffled_bits > 6


@pytest.mark.parametrize("head", [2**19, 10])
def test_unigram_scores_match_reference(spark, store, head):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts),
        )
        for doc_id, text in SCORING_ROWS
        for token_counts in [[counts[token] for token in tokenize(text)]]
    ]
    scores_df = UnigramModel.fit(documents(spark, TRAINING_ROWS), store).score(
        documents(spark, SCORING_ROWS), head
    )
    assert_same_rows(collect_sorted_rows(scores_df), expected)


def test_handles_empty_training_and_scoring_input(spark, store):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "ab")])
    ppm = PartialMatchModel.fit(empty_df, store)
    unigram = UnigramModel.fit(empty_df, store)
    assert ppm.score(single_doc_df).first().bits_per_symbol == pytest.approx(8)
    assert collect_sorted_rows(unigram.score(single_doc_df)) == [(1, 2, 0, 0, 0.0)]
    assert ppm.score(empty_df).isEmpty() and unigram.score(empty_df).isEmpty()


def test_get_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.range(1000).selectExpr(
        "id AS item", "if(id < 5, 1000, 7) AS count"
    )
    assert [
        get_most_frequent(counts_df, limit).count() for limit in (4, 999, 1000)
    ] == [0, 5, 1000]
