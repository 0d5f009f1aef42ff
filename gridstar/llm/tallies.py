"""Count the items in a corpus and sum model weights per document, for models of any size.

A model grows with its corpus, so it stays in a DataFrame. Only the head, a bounded number of its most frequent items,
is broadcast. This avoids a shuffle for most occurrences and removes the hot keys. The remaining (tail) occurrences
are joined to the full model, so the sums are exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.batches import Items, to_numpy_array, split_batches
from gridstar.llm.frames import select_id_and_text, select_key_and_text, workspace
from gridstar.storage import materialize

Splitter = Callable[[pa.Array], Iterator[Items]]


@dataclass(frozen=True)
class ItemCounter:
    """Aggregate the items that ``split`` extracts from each batch of texts. ``item_type`` is their Spark type."""

    split: Splitter
    item_type: str

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``item`` with its ``count`` across all documents."""
        texts = select_id_and_text(docs).select("text")
        counts = texts.mapInArrow(
            partial(_count_items, self.split), f"item {self.item_type}, count long"
        )
        return counts.groupBy("item").agg(F.sum("count").alias("count"))

    def sum_weights(
        self,
        docs: DataFrame,
        head: DataFrame,
        add_weights: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return each document's ``key``, its item count ``n_items``, and the sum of each weight over its items.

        ``head`` is broadcast and must hold a bounded number of items with their weights. ``add_weights`` adds the
        same weight columns to any DataFrame with an ``item`` column.
        """
        weight_cols = [name for name in head.columns if name != "item"]
        texts = select_key_and_text(docs)
        key_field = f"key {texts.schema['key'].dataType.simpleString()}"
        fields = [
            key_field,
            "n_items long",
            *(f"{name} double" for name in weight_cols),
            f"rest array<{self.item_type}>",
        ]
        broadcast_head = docs.sparkSession.sparkContext.broadcast(
            head.select("item", *weight_cols).toArrow()
        )
        with workspace(docs.sparkSession) as scratch:
            head_sums = texts.mapInArrow(
                partial(_sum_head_weights, self.split, broadcast_head),
                ", ".join(fields),
            )
            head_sums = scratch.keep(
                head_sums.withColumn("row", F.monotonically_increasing_id())
            )
            broadcast_head.destroy()
            tail = add_weights(head_sums.select("row", F.explode("rest").alias("item")))
            tail = tail.groupBy("row").agg(
                F.struct(*(F.sum(name).alias(name) for name in weight_cols)).alias(
                    "more"
                )
            )
            totals = (
                (F.col(name) + F.zeroifnull(f"more.{name}")).alias(name)
                for name in weight_cols
            )
            return materialize(
                head_sums.join(tail, "row", "left").select("key", "n_items", *totals)
            )


def get_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram cutoff to avoid a global sort."""
    bucket = F.floor(4 * F.log2("count"))
    histogram = counts.groupBy(bucket).agg(F.count("*")).collect()
    for bucket_id, bucket_size in sorted(histogram, reverse=True):
        limit -= bucket_size
        if limit < 0:
            return counts.where(bucket > bucket_id)
    return counts


def _count_items(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for items in split(batch["text"]):
            yield pa.record_batch(
                items.values.value_counts().flatten(), ["item", "count"]
            )


def _sum_head_weights(
    split: Splitter, head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    head_index = pd.Index(head.value["item"].to_numpy())
    # Items missing from the head get position -1, which selects the appended weight of 0.
    weights = {
        name: np.append(head.value[name].to_numpy(), 0.0)
        for name in head.value.column_names[1:]
    }
    for batch in split_batches(batches):
        num_rows = len(batch)
        counts = np.zeros(num_rows, np.int64)
        sums = {name: np.zeros(num_rows) for name in weights}
        unmatched = []
        for items in split(batch["text"]):
            encoded = items.values.dictionary_encode()
            positions = head_index.get_indexer(to_numpy_array(encoded.dictionary))[
                encoded.indices.to_numpy()
            ]
            counts += items.per_row(num_rows)
            for name, values in weights.items():
                sums[name] += np.bincount(items.rows, values[positions], num_rows)
            unmatched.append(items.where(positions < 0))
        row_indices, values = zip(*unmatched)
        tail_items = Items(np.concatenate(row_indices), pa.concat_arrays(values)).lists(
            num_rows
        )
        yield pa.record_batch(
            {"key": batch["key"], "n_items": counts, **sums, "rest": tail_items}
        )
