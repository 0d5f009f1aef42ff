"""Score texts with byte-level prediction by partial matching (PPM; Cleary and Witten, 1984; escapes by Moffat, 1990).

A symbol is predicted from the longest context in which it was observed. A context with n occurrences of d distinct
symbols assigns each the probability count / (n + d), and escapes to the next shorter context with probability
d / (n + d). Symbols observed in the longer context are excluded from the shorter one. After the empty context, the
model falls back to a uniform distribution over the remaining bytes.

The model is pretrained, so the exclusion adjustment depends only on the context and is folded into its escape weight.
A symbol's code length therefore depends only on the n-gram ending at it, and a text's is a sum of n-gram lookups.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.llm.batches import SLICE_BYTES, Items, get_bytes_and_offsets
from gridstar.llm.frames import replace_key_with_doc_id
from gridstar.llm.tallies import ItemCounter, get_most_frequent
from gridstar.operators.joins import lookup_join
from gridstar.storage import Scratch

ORDER = 4
MAX_HEAD_NGRAMS = 2**20

# Sentinel bytes that never occur in UTF-8: START pads the initial context and END is the end-of-text symbol.
START, END = b"\xfe", b"\xff"
_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class PartialMatchModel:
    """A PPM language model stored as a context trie.

    ``trie`` has one row per context: its ``depth``, its bytes packed into the integer ``context``, the next-symbol
    ``counts``, their total ``mass`` including the escape count, and the log10 ``escape`` weight.
    """

    trie: DataFrame
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, scratch: Scratch, order: int = ORDER
    ) -> "PartialMatchModel":
        """Fit the model by counting all contexts of up to ``order`` bytes, with ASCII lowercasing and no pruning."""
        if not 0 <= order <= 6:
            raise ValueError(
                "a context and its symbol must fit a signed 64-bit number, so the order is 0 to 6"
            )
        nodes = scratch.keep(
            _explode_contexts(_build_ngram_counter(order).count(docs), order)
            .groupBy("depth", "context", "symbol")
            .agg(F.sum("count").alias("count"))
            .groupBy("depth", "context")
            .agg(
                F.expr("map_from_entries(collect_list((symbol, count))) AS counts"),
                F.expr("sum(count) + count(*) AS mass"),
            )
        )
        backoff_nodes = nodes.selectExpr(
            "depth + 1 AS depth", "context AS suffix", "(counts, mass) AS shorter"
        )
        linked_nodes = nodes.withColumn(
            "suffix", _extract_low_bytes("context", "depth - 1")
        )
        linked_nodes = linked_nodes.join(backoff_nodes, ["depth", "suffix"], "left")
        backoff_mass = F.coalesce("shorter.mass", F.lit(_ALPHABET_SIZE))
        excluded_mass = F.expr(
            "aggregate(map_keys(counts), 0L, (total, one) -> total + coalesce(shorter.counts[one], 1))"
        )
        escape = F.log10(
            F.size("counts")
            / F.col("mass")
            * backoff_mass
            / (backoff_mass - excluded_mass)
        )
        return cls(
            scratch.keep(linked_nodes.select(*nodes.columns, escape.alias("escape"))),
            order,
        )

    def score(self, docs: DataFrame, head_grams: int = MAX_HEAD_NGRAMS) -> DataFrame:
        """Return each row's ``doc_id``, ``n_symbols``, ``score`` (log10 probability) and ``bits_per_symbol``.

        The symbols are the bytes of the full ASCII-lowercased text plus the end-of-text symbol; a null or empty text
        has only the latter. A model fitted on an empty corpus assigns 8 bits to every symbol.
        """
        return replace_key_with_doc_id(self.score_by_key(docs, head_grams))

    def score_by_key(
        self, docs: DataFrame, head_grams: int = MAX_HEAD_NGRAMS
    ) -> DataFrame:
        """Like ``score``, but return a join ``key`` that identifies the document even if its id is null or not unique."""
        observed_ngrams = (
            self.trie.where(F.col("depth") == self.order)
            .select("context", "mass", F.explode("counts").alias("symbol", "count"))
            .selectExpr(
                "shiftleft(context, 8) + symbol AS item",
                "count",
                "log10(count / mass) AS score",
            )
        )
        doc_scores = _build_ngram_counter(self.order).sum_weights(
            docs,
            get_most_frequent(observed_ngrams, head_grams).drop("count"),
            lambda df: lookup_join(
                df, self._walk(df.select("item").distinct()), ["item"]
            ),
        )
        bits_per_symbol = F.col("score") / -math.log10(2) / F.col("n_items")
        return doc_scores.select(
            "key",
            F.col("n_items").alias("n_symbols"),
            "score",
            bits_per_symbol.alias("bits_per_symbol"),
        )

    def _walk(self, ngrams: DataFrame) -> DataFrame:
        """Score each n-gram as the escape weights of contexts lacking its symbol plus the longest match's score."""
        context_scores = lookup_join(
            _explode_contexts(ngrams, self.order), self.trie, ["depth", "context"]
        ).selectExpr("item", "depth", "escape", "log10(counts[symbol] / mass) AS match")
        escape_score = F.expr("sum(escape) FILTER (WHERE match IS NULL)")
        match_score = F.expr("max_by(match, depth) FILTER (WHERE match IS NOT NULL)")
        score = F.zeroifnull(escape_score) + F.coalesce(
            match_score, F.lit(-math.log10(_ALPHABET_SIZE))
        )
        return context_scores.groupBy("item").agg(score.alias("score"))


def _extract_low_bytes(value_expr: str, num_bytes_expr: str) -> Column:
    return F.expr(
        f"{value_expr} & (shiftleft(1L, 8 * greatest({num_bytes_expr}, 0)) - 1)"
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``depth``, with its ``symbol`` and its ``context`` of that many bytes."""
    return ngrams.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "context": _extract_low_bytes("shiftright(item, 8)", "depth"),
            "symbol": F.expr("int(item & 255)"),
        }
    )


def _build_ngram_counter(order: int) -> ItemCounter:
    return ItemCounter(partial(_split_ngrams, order), "long")


def _split_ngrams(order: int, texts: pa.Array) -> Iterator[Items]:
    """Yield each symbol and its ``order`` preceding bytes as one big-endian integer. Long texts span several slices."""
    delimited = pc.binary_join_element_wise(
        START * order, pc.ascii_lower(texts).cast("binary"), END, b""
    )
    data, offsets = get_bytes_and_offsets(delimited)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=1)
    for start in range(0, len(data), SLICE_BYTES):
        stop = start + SLICE_BYTES
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        is_symbol = data[start:stop] != START[0]
        ngrams = byte_windows[start:stop] & (256 ** (order + 1) - 1)
        yield Items(row_indices[is_symbol], pa.array(ngrams[is_symbol]))
