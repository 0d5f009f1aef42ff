"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse product of the incidence matrix with itself.

1. Deduplicate: documents with identical n-gram sets share one matrix row.
2. Prune: at threshold t, a set of size n needs an overlap of at least t * n to match. Rows with too many unique
   n-grams cannot reach that bound and are dropped, first using a cheap fixed sample of the columns, then all columns.
3. Prefix filter: with each row's n-grams sorted by ascending frequency, similar rows share several prefix n-grams
   (Wang et al., 2012). Rows are clustered on these, and clusters are split into blocks of bounded size. Each row's
   prefix overlap with each cluster is counted, and the row is sent only to the tiles (block pairs) where it passes
   the overlap and size filters. This keeps common passages and coincidental n-gram matches from creating candidates.
4. Verify: each tile multiplies its two blocks to get exact overlaps and discards pairs below the threshold.

None of the filters introduces false negatives. N-grams are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridstar.llm.batches import to_list_array, split_batches
from gridstar.llm.frames import select_key_and_row, select_key_and_text, workspace
from gridstar.llm.incidence import overlaps, compute_shingle_sets, reduce_to_star_edges
from gridstar.operators.components import connected_components
from gridstar.operators.joins import lookup_join, prefilter_by_key, hide_partitioning
from gridstar.storage import Scratch, materialize

# Prefix n-gram matches required for long texts. Short texts require fewer, as they cannot fit such a long prefix.
_MAX_MATCHES = 8


class SimilarPairs(NamedTuple):
    """Join result: ``pairs`` (left_set, right_set, overlap, jaccard) and ``members`` (doc_id, n_shingles, set_id)."""

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is one shingle.
    Null texts and texts with no words never match, not even each other. Every row gets a result, including rows with
    null or duplicate ids; repeated rows are treated like any other duplicates. Blocks are limited to roughly
    ``block_entries`` n-grams or ``block_rows`` rows, whichever is reached first, though a single text may exceed the
    n-gram limit. Neither setting affects the results.
    """

    width: int = 5
    threshold: float = 0.8
    block_entries: int = 2**19
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return each similar pair of distinct shingle sets once, along with the document-to-set mapping."""
        with workspace(docs.sparkSession) as scratch:
            matrix = _IncidenceMatrix(self, docs, scratch)
            pairs = matrix.tiles(matrix.blocks(matrix.clusters())).applyInArrow(
                _make_tile_pair_finder(matrix.threshold),
                "left_set long, right_set long, overlap long, jaccard double",
            )
            members = matrix.members.selectExpr(
                "key.doc_id", "size AS n_shingles", "set_id"
            )
            return SimilarPairs(materialize(pairs), materialize(members))

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (the smallest doc_id in its connected component)."""
        return self._grouped(docs).selectExpr(
            "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns. Null ids sort last."""
        canonical_keys = (
            self._grouped(docs).where("key = first").select("key").distinct()
        )
        return (
            select_key_and_row(docs)
            .dropDuplicates(["key"])
            .join(canonical_keys, "key")
            .select("row.*")
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession) as scratch:
            matrix = _IncidenceMatrix(self, docs, scratch)
            members = lookup_join(matrix.members, matrix.components(), ["set_id"])
            members = scratch.keep(
                members.selectExpr(
                    "key", "size", "coalesce(component, set_id) AS component"
                )
            )
            canonical_keys = members.groupBy("component").agg(
                F.expr("min((isnull(key.doc_id), key)).key AS first")
            )
            return materialize(lookup_join(members, canonical_keys, ["component"]))


class _IncidenceMatrix:
    """Incidence matrix pruned to candidate rows and to columns that occur in more than one of them."""

    def __init__(self, join: JaccardJoin, docs: DataFrame, scratch: Scratch):
        self._join, self._scratch = join, scratch
        self.threshold = Fraction(join.threshold).limit_denominator(10**6)
        texts = select_key_and_text(docs)
        # Sample enough columns for a mostly unique text to show more unique n-grams than the threshold allows.
        sample_fraction = min(1.0, 2 * (1 - join.threshold) + 0.05)
        schema = f"key {texts.schema['key'].dataType.simpleString()}, size long, fingerprint binary, probe array<long>"
        sketches = texts.mapInArrow(
            partial(_compute_sketches, join.width, sample_fraction), schema
        )
        sketches = scratch.keep(
            sketches.withColumn("set_id", F.monotonically_increasing_id())
        )
        canonical_ids = (
            sketches.where("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("set_id").alias("first"))
        )
        self.members = scratch.keep(
            lookup_join(sketches, canonical_ids, ["fingerprint"]).selectExpr(
                "key",
                "size",
                "coalesce(first, set_id) AS set_id",
                "first <=> set_id AS stands_for_set",
            )
        )
        candidates = self._unsettled(sketches)
        texts = (
            prefilter_by_key(texts, candidates, ["key"])
            .dropDuplicates(["key"])
            .join(candidates, "key")
            .drop("key")
        )
        full_rows = texts.mapInArrow(
            partial(_rows, join.width), "set_id long, size long, grams array<long>"
        )
        self._rows = scratch.keep(self._shared_columns(scratch.keep(full_rows)))

    def _least_overlap(self, size: str = "size") -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(f"({size} * {numerator} + {denominator - 1}) div {denominator}")

    def _unsettled(self, sketches: DataFrame) -> DataFrame:
        """Return the sets that can still reach the minimum overlap after excluding their unique sampled n-grams."""
        sets = self.members.where("stands_for_set")
        unique_gram_counts = (
            sketches.join(sets, "set_id", "semi")
            .select("set_id", F.explode("probe").alias("gram"))
            .groupBy("gram")
            .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
            .where("holders = 1")
            .groupBy("set_id")
            .count()
        )
        can_match = F.expr("size - coalesce(count, 0)") >= self._least_overlap()
        return self._scratch.keep(
            sets.join(unique_gram_counts, "set_id", "left")
            .where(can_match)
            .select("key", "set_id")
        )

    def _shared_columns(self, rows: DataFrame) -> DataFrame:
        entries = rows.select("set_id", "size", F.explode("grams").alias("gram"))
        shared_gram_counts = entries.groupBy("gram").count().where("count > 1")
        return (
            lookup_join(entries, shared_gram_counts, ["gram"], "inner")
            .groupBy("set_id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "gram"))).gram.alias(
                    "grams"
                )
            )
            .where(F.size("grams") >= self._least_overlap())
        )

    def _least_matches(self, size: Column) -> Column:
        """Return the minimum prefix overlap between a set of at least ``size`` n-grams and any similar set."""
        return F.least(
            F.floor(size * (1 - self._join.threshold) / _MAX_MATCHES) + 1,
            F.lit(_MAX_MATCHES),
        )

    def _prefixes(self) -> DataFrame:
        """Build each row's prefix, whose length is the number of allowed mismatches plus the required matches."""
        prefix_length = (
            F.size("grams") - self._least_overlap() + self._least_matches(F.col("size"))
        )
        return self._rows.select(
            "set_id",
            "size",
            F.greatest(
                F.size("grams"),
                F.lit(self._join.block_entries // self._join.block_rows),
            ).alias("weight"),
            self._least_matches(self._least_overlap()).alias("matches"),
            F.slice("grams", 1, prefix_length.cast("int")).alias("prefix"),
        )

    def clusters(self) -> DataFrame:
        """Cluster each row with the smallest set_id whose prefix overlaps its own by more than chance.

        Rows that share no prefix n-gram with any other row are dropped.
        """
        entries = self._prefixes().withColumn("gram", F.explode("prefix"))
        gram_stats = entries.groupBy("gram").agg(
            F.min("set_id").alias("lowest"), F.count("*").alias("holders")
        )
        return (
            lookup_join(entries, gram_stats.where("holders > 1"), ["gram"], "inner")
            .groupBy("set_id", "weight", "matches", "lowest")
            .count()
            .groupBy("set_id", "weight")
            .agg(
                F.expr("min(if(count >= least(2, matches), lowest, set_id)) AS cluster")
            )
        )

    def blocks(self, clusters: DataFrame) -> DataFrame:
        """Hash-partition each cluster into ``parts`` blocks based on its weight. ``part`` is the block index."""
        clusters = self._scratch.keep(clusters)
        part_counts = clusters.groupBy("cluster").agg(
            F.ceil(F.sum("weight") / self._join.block_entries).alias("parts")
        )
        partitioned = lookup_join(clusters, part_counts, ["cluster"]).withColumn(
            "part", F.pmod(F.xxhash64("set_id"), "parts")
        )
        return self._scratch.keep(
            partitioned.join(self._prefixes().drop("weight"), "set_id")
        )

    def tiles(self, blocks: DataFrame, first_parts_only: bool = False) -> GroupedData:
        """Group rows by tile, flagging each as ``in_left`` or ``in_right`` (both for diagonal tiles).

        A negative cluster id marks a cluster that is already known to be connected, so its self-join is skipped.
        """
        entries = blocks.withColumn("gram", F.explode("prefix"))
        inverted_index = entries.groupBy(
            "gram", F.col("cluster").alias("other"), F.col("parts").alias("other_parts")
        ).agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.count("*").alias("holders"),
        )
        last_part = (
            "if(part = 0, other_parts - 1, 0)"
            if first_parts_only
            else "other_parts - 1"
        )
        tile_assignments = (
            hide_partitioning(entries.join(hide_partitioning(inverted_index), "gram"))
            .where(
                (F.col("largest") >= self._least_overlap())
                & (F.col("size") >= self._least_overlap("smallest"))
            )
            .where("cluster != other OR cluster >= 0 AND holders > 1")
            .groupBy("set_id", "cluster", "part", "matches", "other", "other_parts")
            .count()
            .where("count >= matches")
            .withColumn("other_part", F.expr(f"explode(sequence(0L, {last_part}))"))
            .selectExpr(
                "set_id",
                "(cluster, part) AS home",
                "(other AS cluster, other_part AS part) AS away",
            )
        )
        return (
            tile_assignments.join(self._rows, "set_id")
            .selectExpr(
                *self._rows.columns,
                "(least(home, away) AS left, greatest(home, away) AS right) AS tile",
                "home <= away AS in_left",
                "home >= away AS in_right",
            )
            .groupBy("tile")
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``set_id`` that is connected to a smaller ``set_id``.

        Two passes avoid quadratic cost on large groups of near-duplicates. The first compares rows only against the
        first block of each cluster, which connects such groups and fully resolves small clusters. The second regroups
        the rows of the remaining blocks and compares them only with rows not already known to be in their component.
        """
        blocks = self.blocks(self.clusters())
        initial_components = self._connect(
            self._stars(self.tiles(blocks, first_parts_only=True))
        )
        remaining = blocks.where("part > 0").select("set_id", "weight", "cluster")
        if remaining.isEmpty():
            return initial_components
        remaining = lookup_join(remaining, initial_components, ["set_id"]).withColumn(
            "component", F.coalesce("component", "set_id")
        )
        size_flags = remaining.groupBy("component").agg(
            (F.sum("weight") * 4 >= self._join.block_entries).alias("large")
        )
        regrouped = lookup_join(remaining, size_flags, ["component"]).selectExpr(
            "set_id", "weight", "if(large, -1 - component, cluster) AS cluster"
        )
        return self._connect(
            self._stars(self.tiles(self.blocks(regrouped))).unionByName(
                initial_components
            )
        )

    def _stars(self, tiles: GroupedData) -> DataFrame:
        find_pairs = _make_tile_pair_finder(self.threshold)

        def compute_star_edges(tile: pa.Table) -> pa.Table:
            pairs = find_pairs(tile)
            edges = reduce_to_star_edges(
                pairs["left_set"].to_numpy(), pairs["right_set"].to_numpy()
            )
            return pa.table(list(edges), ["component", "set_id"])

        return tiles.applyInArrow(compute_star_edges, "component long, set_id long")

    def _connect(self, edges: DataFrame) -> DataFrame:
        return connected_components(
            edges, "set_id", "component", self._scratch
        ).withColumnRenamed("node", "set_id")


def _compute_sketches(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, fingerprint and sampled n-grams (those in the lowest ``share`` of the hash range)."""
    max_hash = min(int((2 * share - 1) * 2**63), 2**63 - 1)
    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": [len(grams) for grams in sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(grams.tobytes()) for grams in sets
                ],
                "probe": to_list_array([grams[grams <= max_hash] for grams in sets]),
            }
        )


def _rows(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "set_id": batch["set_id"],
                "size": list(map(len, sets)),
                "grams": to_list_array(sets),
            }
        )


def _make_tile_pair_finder(threshold: Fraction):
    def find_pairs(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["in_left"])
        right = tile.filter(tile["in_right"])
        intersection = overlaps(
            left["grams"].combine_chunks(), right["grams"].combine_chunks()
        )
        union = (
            np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
            - intersection
        )
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        on_diagonal = len(left) + len(right) > len(tile)
        indices = np.nonzero(np.triu(is_similar, 1) if on_diagonal else is_similar)
        return pa.table(
            {
                "left_set": left["set_id"].take(indices[0]),
                "right_set": right["set_id"].take(indices[1]),
                "overlap": intersection[indices],
                "jaccard": intersection[indices] / union[indices],
            }
        )

    return find_pairs
