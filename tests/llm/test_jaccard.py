import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridstar.llm import jaccard
from gridstar.llm.incidence import overlaps, reduce_to_star_edges
from gridstar.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if set_a and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(
            str(threshold)
        ):
            yield a, b


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "new", f"w{rng.random()}", "two words"]
        )
    return " ".join(words)


def corpus():
    """Build near-duplicate clusters around the threshold, a transitive chain with dissimilar ends, and boilerplate."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(
            generate_prose(n % 4, 50 + 30 * (n % 4)), rng, rng.randrange(4)
        )
        for n in range(160)
    ]
    chain_words = generate_prose(7, 200).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 3)]
    texts += [
        f"{generate_prose(8, 60)} {generate_prose(100 + n, n)}" for n in range(30)
    ]
    texts += ["a b", "A\tB", "b a", "é", "É", "x " * 9, "x " * 50]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(3, 0.9, block_rows=4),
        JaccardJoin(5, 0.8, block_entries=700),
    ],
    ids=str,
)
def test_components_match_brute_force(spark, join):
    texts = corpus()
    sets = [shingles(text, join.width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in find_similar_pairs(sets, join.threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    expected = [
        (doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)
    ]
    assert_same_rows(
        collect_sorted_rows(join.components(documents(spark, enumerate(texts)))),
        expected,
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(2, 0.85, block_rows=8), JaccardJoin(1, 0.5)], ids=str
)
def test_each_similar_pair_of_distinct_sets_appears_once(spark, join):
    texts = corpus()
    sets = [shingles(text, join.width) for text in texts]
    result = join.pairs(documents(spark, enumerate(texts)))
    set_ids = {row.doc_id: row.set_id for row in result.members.collect()}
    expected = {
        (
            *sorted((set_ids[a], set_ids[b])),
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in find_similar_pairs(sets, join.threshold)
        if sets[a] != sets[b]
    }
    assert len(set(set_ids.values())) == len(set(map(frozenset, sets)))
    assert_same_rows(
        [(*sorted(row[:2]), *row[2:]) for row in collect_sorted_rows(result.pairs)],
        expected,
    )


def test_threshold_is_inclusive_and_texts_are_not_truncated(spark):
    prefix = generate_prose(1, 20_000)
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "a b c d e f g x",
        prefix,
        f"{prefix} one more word",
    ]
    texts.append(prefix + "".join(f" z{i}" for i in range(5000)))
    components_df = JaccardJoin(1, 0.9).components(documents(spark, enumerate(texts)))
    assert [row[2] for row in collect_sorted_rows(components_df)] == [0, 0, 2, 3, 3, 5]


@pytest.fixture
def cells(spark, monkeypatch):
    """Return an accumulator that counts the row pairs compared across all tiles."""
    num_comparisons = spark.sparkContext.accumulator(0)

    def counting_overlaps(left, right):
        num_comparisons.add(len(left) * len(right))
        return overlaps(left, right)

    monkeypatch.setattr(jaccard, "overlaps", counting_overlaps)
    return num_comparisons


def test_unrelated_texts_without_unique_ngrams_are_not_compared(spark, cells):
    # Every pair of texts shares exactly one word, simulating incidental overlap in a large corpus.
    texts = [
        " ".join(f"w{min(a, b)}-{max(a, b)}" for b in range(300) if a != b)
        for a in range(300)
    ]
    components_df = JaccardJoin(1, 0.9).components(documents(spark, enumerate(texts)))
    assert components_df.where("doc_id != component_id").isEmpty() and cells.value == 0


def test_long_texts_near_threshold_match_brute_force(spark):
    rng = random.Random(2)
    clusters = [
        [f"{cluster_id}-{i}" for i in range(size)]
        for cluster_id, size in enumerate([90, 200, 500, 1000])
    ]
    samples = [
        rng.sample(words, int(len(words) * rng.uniform(0.88, 1)))
        for words in clusters * 25
    ]
    result = JaccardJoin(1, 0.9, block_rows=8).pairs(
        documents(spark, enumerate(map(" ".join, samples)))
    )
    assert (
        result.pairs.count()
        == len(list(find_similar_pairs(list(set(map(frozenset, samples))), 0.9)))
        > 100
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, cells):
    num_docs, base_text = 3000, generate_prose(1, 100)
    docs_df = documents(
        spark, [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(num_docs)]
    )
    assert collect_sorted_rows(
        JaccardJoin(block_rows=32).deduplicate(docs_df).select("doc_id")
    ) == [(0,)]
    assert num_docs < cells.value < 100 * num_docs


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, "ONE"), (7, "A text without an id")]
    )
    expected = [
        (9001, 0, 9001),
        (9002, 0, 9002),
        (9003, 0, 9003),
        (9004, 1, 9004),
        (9005, 2, 9005),
        (None, 3, 7),
    ]
    expected += [
        (9006, 2, 9006),
        (9006, 2, 9006),
        (9006, 3, 9006),
        (None, 1, 9004),
        (7, 3, 7),
    ]
    assert_same_rows(collect_sorted_rows(JaccardJoin(3).components(docs_df)), expected)
    deduplicated_df = JaccardJoin(3).deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        7,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9006,
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_overlaps_counts_dense_and_sparse_columns():
    rng = random.Random(1)
    sets = [
        {int(rng.paretovariate(0.3)) % 10**6 for _ in range(i % 40)} for i in range(160)
    ]
    left, right = sets[:90], sets[90:]
    actual = overlaps(
        *(pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    )
    assert actual.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_star_edges_preserve_connected_components():
    path = np.random.default_rng(1).permutation(200)
    roots, nodes = reduce_to_star_edges(
        np.append(path[:-1], 500), np.append(path[1:], 400)
    )
    assert dict(zip(nodes, roots)) == dict.fromkeys(range(1, 200), 0) | {500: 400}
