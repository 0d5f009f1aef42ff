"""Exact top-k inner product search over sparse integer vectors, using exhaustive term-at-a-time accumulation.

Neither side is assumed to be small. Vectors are hash-partitioned into shards and queries into blocks, and each
(block, shard) tile is a bounded unit of work: it builds an inverted index of its shard, accumulates each query's
weighted postings into a dense score array, and selects the top k with a partial sort. Each tile emits only k rows per
query, which are then merged into the global top k.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstar.llm.batches import Items, sizes_to_offsets
from gridstar.session import get_compute_parallelism

# Approximate number of postings per shard and of terms per query block.
TILE_ENTRIES = 2**20

# Posting lists covering more than this fraction of a shard are stored as dense arrays and added without indexing.
_DENSITY_THRESHOLD = 0.2

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each dense ``embedding`` with floor(scale * component) into sparse ``terms`` and non-zero ``weights``.

    Drops rows with a null ``vec_id``, a null vector, or any null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    dense = embeddings.where(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("dense"),
    )
    terms = F.array_compact(
        F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    )
    return dense.select(
        "vec_id", terms.alias("terms"), F.array_remove("dense", 0).alias("weights")
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return up to ``k`` vectors per query with the highest inner product: query_id, rank (1-based), vec_id, score.

    Both inputs need a ``vec_id``, distinct integer ``terms`` and their integer ``weights``, as produced by
    ``quantize``. Rows with a null in these columns are dropped, and other columns are ignored. Ties are broken by
    ascending ``vec_id``, and vectors that share no term with a query score 0. Duplicate vectors are ranked
    separately, while queries are deduplicated by id, keeping the maximum (terms, weights). ``exclude_self`` skips
    vectors with the same id as the query. Scores that could overflow 64 bits raise an error instead of wrapping.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    vectors = _drop_incomplete_vectors(vectors)
    queries = (
        _drop_incomplete_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max(F.struct("terms", "weights")).alias("vector"))
    )
    queries = queries.select("vec_id", "vector.*")
    num_blocks = _parts(queries, tile_entries, k)
    num_shards = max(
        _parts(vectors, tile_entries, 1),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiled = df.withColumn("block", block).withColumn("shard", shard)
        return tiled.repartition(
            get_compute_parallelism(spark), "block", "shard"
        ).groupBy("block", "shard")

    candidates = (
        group_by_tile(queries, _hash_bucket(num_blocks), _explode_buckets(num_shards))
        .cogroup(
            group_by_tile(
                vectors, _explode_buckets(num_blocks), _hash_bucket(num_shards)
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, exclude_self),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _drop_incomplete_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "terms", "CAST(weights AS array<bigint>) AS weights"
    )
    return typed.dropna()


def _parts(df: DataFrame, target_entries: int, row_overhead: int) -> int:
    total_entries = df.agg(F.sum(F.size("weights") + row_overhead)).first()[0]
    return math.ceil((total_entries or 1) / target_entries)


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_tile(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        score_query = partial(
            _accumulate_scores, *_build_inverted_index(shard), len(ids)
        )
        for query_id, terms, weights in zip(
            queries["vec_id"].to_numpy(), queries["terms"], queries["weights"]
        ):
            scores = score_query(
                terms.values.to_numpy().tolist(), weights.values.to_numpy().tolist()
            )
            num_self_matches = (
                ids.searchsorted(query_id, "right") - ids.searchsorted(query_id)
                if exclude_self
                else 0
            )
            top_indices = _top_k_indices(scores, k + num_self_matches)
            top_indices = (
                top_indices[ids[top_indices] != query_id]
                if num_self_matches
                else top_indices
            )
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _build_inverted_index(shard: pa.Table) -> tuple[Postings, int]:
    """Return each term's posting list (row indices and weights) and the maximum absolute weight."""
    row_indices, terms = Items.of(shard["terms"].combine_chunks())
    weights = shard["weights"].combine_chunks().flatten().to_numpy()
    sort_order = np.argsort(terms.to_numpy(), kind="stable")
    vocabulary, lengths = np.unique(terms.to_numpy(), return_counts=True)
    postings: Postings = {}
    for term, (start, stop) in zip(
        vocabulary.tolist(), pairwise(sizes_to_offsets(lengths))
    ):
        entries = sort_order[start:stop]
        if len(entries) > _DENSITY_THRESHOLD * len(shard):
            dense_weights = np.zeros(len(shard), np.int64)
            dense_weights[row_indices[entries]] = weights[entries]
            postings[term] = slice(None), dense_weights
        else:
            postings[term] = row_indices[entries], weights[entries]
    return postings, max(int(weights.max(initial=0)), -int(weights.min(initial=0)))


def _accumulate_scores(
    postings: Postings, largest: int, size: int, terms: list[int], weights: list[int]
) -> np.ndarray:
    if largest * sum(map(abs, weights)) >= 2**63:
        raise OverflowError("the weights are too large for 64-bit scores")
    scores = np.zeros(size, np.int64)
    for term, weight in zip(terms, weights):
        if term in postings:
            row_indices, posting_weights = postings[term]
            scores[row_indices] += weight * posting_weights
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )
