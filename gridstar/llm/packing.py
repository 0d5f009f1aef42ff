"""Pack token pieces into sequences using histogram-based best-fit decreasing (based on Krell et al., 2021).

Pieces of equal length are interchangeable, as are sequences with the same contents. The packing plan is therefore
built from a length histogram, and its size depends on sequence capacity rather than corpus size. Each piece is then
mapped to a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstar.sources.literals import create_literal_df
from gridstar.storage import materialize


class SlotRange(NamedTuple):
    """Assigns ``count`` equal-length pieces, from ``first_rank`` on, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    count: int
    each: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield a best-fit decreasing plan: each piece, longest first, goes into the fullest sequence that can fit it."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            group = groups.pop(bisect_left(groups, (length,)))
            # The chosen sequence remains the best fit for pieces of this length until it runs out of capacity.
            per_sequence = min(group.room // length, num_pieces - rank)
            num_sequences = min(group.count, (num_pieces - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                num_sequences * per_sequence,
                per_sequence,
                group.first,
                capacity - group.room,
            )
            rank += num_sequences * per_sequence
            if group.room > per_sequence * length:
                insort(
                    groups,
                    _SequenceGroup(
                        group.room - per_sequence * length, group.first, num_sequences
                    ),
                )
            if num_sequences < group.count:
                insort(
                    groups,
                    _SequenceGroup(
                        group.room,
                        group.first + num_sequences,
                        group.count - num_sequences,
                    ),
                )


def assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps between pieces.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Duplicate rows each get a
    slot, and equal-length pieces are assigned in storage order. Rows with a null or zero length are dropped.
    """
    spark = pieces.sparkSession
    materialized = materialize(
        pieces.where("length != 0")
        .drop("sequence_id", "offset")
        .select(
            F.struct("*").alias("row"), F.col("length").cast("long").alias("length")
        )
        .withColumns(
            {"shard": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    # At most `capacity` distinct lengths are valid, so collecting one more is enough for plan_slots to raise.
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    plan = create_literal_df(
        spark,
        list(plan_slots(histogram, capacity)),
        ", ".join(f"{field} long" for field in SlotRange._fields),
    )

    # Lengths can be heavily skewed, so rank within each partition and add the row count of preceding partitions.
    base_ranks = materialized.groupBy("length", "shard").count()
    base_ranks = base_ranks.withColumn(
        "base", F.expr("sum(count) OVER (PARTITION BY length ORDER BY shard) - count")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("place")) - 1
    )
    ranked = materialized.join(
        base_ranks.drop("count"), ["length", "shard"]
    ).withColumn("rank", F.col("base") + local_rank)
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < first_rank + count")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, binary token ``ids``, and piece ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
    )
