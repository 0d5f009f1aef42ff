"""A smoothed unigram language model, used as the baseline for context-aware models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.batches import Items, split_words
from gridstar.llm.frames import replace_key_with_doc_id
from gridstar.llm.tallies import ItemCounter, get_most_frequent
from gridstar.operators.joins import lookup_join
from gridstar.storage import Scratch

MAX_HEAD_WORDS = 2**19
_MAX_HEAD_WORD_LENGTH = 64


def _split_tokens(texts: pa.Array) -> Iterator[Items]:
    """Yield ASCII-lowercased words, then one end-of-text token per text: the empty string, which is never a word."""
    words = split_words(pc.ascii_lower(texts))
    yield words
    yield Items(
        np.arange(len(texts)), pa.repeat(pa.scalar("", words.values.type), len(texts))
    )


_TOKEN_COUNTER = ItemCounter(_split_tokens, "string")


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with add-0.5 smoothing. ``counts`` holds each token as ``item``, with its ``count``."""

    counts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, store: Scratch) -> "UnigramModel":
        return cls(store.keep(_TOKEN_COUNTER.count(docs)))

    def score(self, docs: DataFrame, head_words: int = MAX_HEAD_WORDS) -> DataFrame:
        """Return each document's doc_id, n_tokens, n_known, train_tokens and score (its log10 probability).

        Null or empty text has only the end-of-text token. Out-of-vocabulary tokens share one extra vocabulary entry.
        """
        return replace_key_with_doc_id(self.score_by_key(docs, head_words))

    def score_by_key(
        self, docs: DataFrame, head_words: int = MAX_HEAD_WORDS
    ) -> DataFrame:
        """Like ``score``, but return a ``key`` that identifies the document even if its id is null or duplicated."""
        total_tokens, vocab_size = self.counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        weights = {
            "known": F.isnotnull("count").cast("double"),
            "score": F.log10(
                (F.zeroifnull("count") + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
            ),
        }
        head = get_most_frequent(
            self.counts.where(F.octet_length("item") <= _MAX_HEAD_WORD_LENGTH),
            head_words,
        )
        sums = _TOKEN_COUNTER.sum_weights(
            docs,
            head.withColumns(weights).drop("count"),
            lambda df: lookup_join(df, self.counts, ["item"]).withColumns(weights),
        )
        return sums.selectExpr(
            "key",
            "n_items AS n_tokens",
            "bigint(known) AS n_known",
            f"{total_tokens}L AS train_tokens",
            "score",
        )
