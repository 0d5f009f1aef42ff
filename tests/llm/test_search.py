import math
import random

import pytest
from pyspark.errors import PythonException

from gridstar.llm.search import quantize, search_top_k
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def make_sparse_vectors_df(spark, vectors):
    rows = [(vec_id, list(vector), list(vector.values())) for vec_id, vector in vectors]
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "vec_id long, terms array<long>, weights array<int>"
        )
    )


def brute_force_top_k(queries, vectors, k, exclude_self=True):
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if not (exclude_self and vec_id == query_id)
        ]
        scored = sorted(
            (-sum(w * vector.get(term, 0) for term, w in query.items()), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "k, tile_entries, skip_own", [(5, 60, True), (5, 2**20, False), (500, 900, True)]
)
def test_search_matches_brute_force(spark, k, tile_entries, skip_own):
    rng = random.Random(k)
    terms = [0, 0, 0, 1, 1, *range(10**12, 10**12 + 30)]
    vectors = [
        (n, {term: rng.randint(-2, 2) for term in rng.sample(terms, n % 9)})
        for n in range(-20, 180)
    ]
    queries = vectors[::10]
    vectors += vectors[:30]
    top_k_df = search_top_k(
        make_sparse_vectors_df(spark, queries * 2),
        make_sparse_vectors_df(spark, [*vectors, (None, {0: 9})]),
        k,
        skip_own,
        tile_entries,
    )
    assert_same_rows(
        collect_sorted_rows(top_k_df), brute_force_top_k(queries, vectors, k, skip_own)
    )
    assert (
        "Cartesian" not in (plan := get_executed_plan(top_k_df))
        and "Broadcast" not in plan
    )


def test_quantize_drops_invalid_vectors(spark):
    vectors = [[0.5, 0.001, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = create_literal_df(
        spark,
        [*enumerate(vectors), (None, [1.0])],
        "vec_id long, embedding array<float>",
    )
    assert collect_sorted_rows(
        quantize(with_conflicting_columns(embeddings_df), 64)
    ) == [(0, [0, 2], [32, -1]), (1, [], [])]


def test_empty_inputs_and_self_match_return_no_results(spark):
    empty_df = make_sparse_vectors_df(spark, [])
    single_df = make_sparse_vectors_df(spark, [(1, {0: 1})])
    assert all(
        search_top_k(queries_df, vectors_df, 3).isEmpty()
        for queries_df, vectors_df in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )


def test_raises_on_score_overflow(spark):
    max_weight_df = make_sparse_vectors_df(
        spark, [(vec_id, dict.fromkeys(range(4), 2**31 - 1)) for vec_id in range(2)]
    )
    with pytest.raises(PythonException, match="too large"):
        search_top_k(max_weight_df, max_weight_df, 1).collect()
