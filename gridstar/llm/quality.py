"""Classify document quality with a decision list over text statistics, learned from labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.llm.batches import (
    SLICE_BYTES,
    Items,
    get_bytes_and_offsets,
    chunk_by_size,
    split_words,
)
from gridstar.llm.decision_lists import (
    Condition,
    Rule,
    build_first_match_expr,
    learn_rules,
)
from gridstar.llm.frames import select_id_and_text, null_to_empty
from gridstar.llm.stop_words import STOP_WORDS

# Maximum number of labelled documents used for training, sampled by a hash of their ids.
MAX_EXAMPLES = 50_000

# Very short or highly repetitive texts are rejected regardless of the labels.
FIXED_RULES = (
    Rule((Condition("n_words", "<", 50),)),
    Rule((Condition("repeat_share", ">", 0.5),)),
)

_CHARACTER_CLASSES = {
    "n_spaces": b" \t\n\v\f\r",
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_punctuation": b".,;:!?",
}
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stop_words",
)

# Every feature except the word count is a ratio of two statistics, given as (numerator, denominator).
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_words": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRules:
    """A quality filter that rejects a document on the first matching rule and keeps it if no rule matches.

    Null or empty texts have all-zero statistics, so the fixed rules reject them. Duplicate rows get the same result.
    """

    rules: Sequence[Rule] = FIXED_RULES

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        fixed_rules: Sequence[Rule] = FIXED_RULES,
        max_examples: int = MAX_EXAMPLES,
    ) -> "QualityRules":
        """Learn rules for the low-quality documents that ``fixed_rules`` miss.

        ``labels`` has the columns ``doc_id`` and ``quality``, where 0 means bad. Labels with nulls are ignored, and
        conflicting labels resolve to the highest quality. Without labels, only ``fixed_rules`` are used.
        """
        id_hash = F.xxhash64("doc_id")
        sampled_labels = (
            labels.selectExpr("bigint(doc_id) AS doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg((F.max("quality") == 0).alias("bad"))
            .join(select_id_and_text(docs), "doc_id", "semi")
            .orderBy(id_hash)
            .limit(max_examples)
        )
        stats_df = (
            select_id_and_text(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .withColumn("stats", compute_text_statistics("text"))
        )
        features = _build_features(F.col("stats"))
        features_df = stats_df.select(
            id_hash.alias("place"),
            "bad",
            *(features[name].alias(name) for name in features),
        )
        examples = (
            features_df.orderBy(*features_df.columns)
            .limit(max_examples)
            .toArrow()
            .to_pandas()
        )
        return cls(learn_rules(examples[list(features)], examples["bad"], fixed_rules))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, statistics, ``kept`` flag and ``rejected_by`` rule (null if kept)."""
        stats_df = select_id_and_text(docs).select(
            "doc_id", compute_text_statistics("text").alias("stats")
        )
        classified = stats_df.select(
            "doc_id", "stats.*", self._verdict().alias("rejected_by")
        )
        return classified.withColumn("kept", F.isnull("rejected_by"))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that no rule rejects, with all their columns. Requires no shuffle."""
        stats_df = docs.select(
            F.struct("*").alias("row"), compute_text_statistics("text").alias("stats")
        )
        return stats_df.where(self._verdict().isNull()).select("row.*")

    def _verdict(self) -> Column:
        return build_first_match_expr(self.rules, _build_features(F.col("stats")))


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in any trigram that occurs more than once.
    """

    @F.arrow_udf(
        ", ".join(f"{name} long" for name in (*_COUNT_FIELDS, *_CHARACTER_CLASSES))
    )
    def statistics_udf(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        return pa.concat_arrays(
            [
                _compute_batch_statistics(texts[chunk])
                for chunk in chunk_by_size(sizes, SLICE_BYTES // 4)
            ]
        )

    return statistics_udf(null_to_empty(text))


def _build_features(stats: Column) -> dict[str, Column]:
    ratios = {
        name: stats[numer] / F.greatest(stats[denom], F.lit(1))
        for name, (numer, denom) in _RATIO_FEATURES.items()
    }
    return {"n_words": stats["n_words"], **ratios}


def _compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    num_rows = len(texts)
    data, offsets = get_bytes_and_offsets(texts)
    bin_indices = np.repeat(np.arange(num_rows) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_indices, minlength=num_rows * 256).reshape(
        num_rows, 256
    )
    class_counts = {
        name: histogram[:, list(chars)].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }

    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    word_codes = _factorize_pairs(words.rows, encoded.indices)
    is_stop_word = np.asarray(
        pc.is_in(
            pc.utf8_lower(encoded.dictionary),
            pa.array(STOP_WORDS, encoded.dictionary.type),
        )
    )
    lines = Items.of(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]"))
    line_codes = _factorize_pairs(lines.rows, lines.values.dictionary_encode().indices)
    counts = {
        "n_words": words.per_row(num_rows),
        "word_chars": pc.utf8_length(texts).to_numpy() - class_counts["n_spaces"],
        "n_dup_lines": np.bincount(
            lines.rows[~_is_first_occurrence(line_codes)], minlength=num_rows
        ),
        "n_repeat_words": np.bincount(
            words.rows[_in_repeated_trigram(words.rows, word_codes)], minlength=num_rows
        ),
        "n_lines": lines.per_row(num_rows),
        "n_distinct_words": np.bincount(
            words.rows[_is_first_occurrence(word_codes)], minlength=num_rows
        ),
        "n_stop_words": np.bincount(
            words.rows[is_stop_word[encoded.indices]], minlength=num_rows
        ),
    }
    return pa.record_batch(counts | class_counts).to_struct_array()


def _factorize_pairs(left: np.ndarray, right: np.ndarray | pa.Array) -> np.ndarray:
    """Assign an integer code to each distinct pair of 31-bit integers, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | np.asarray(right))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_trigram(row_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Texts never share codes, so a trigram that crosses a text boundary is never counted as repeated.
    """
    trigram_codes = _factorize_pairs(
        _factorize_pairs(codes[:-2], codes[1:-1]), codes[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    mask = np.zeros(len(row_indices), bool)
    for offset in range(3):
        mask[starts + offset] = True
    return mask
