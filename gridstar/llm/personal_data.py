"""Detect and mask personal data (PII) by pattern bootstrapping (based on Agichtein and Gravano, 2000).

The seeds are values that match a well-known format, plus any supplied by the caller. A bipartite graph links every
identifier-like value in the corpus to its lexical patterns: its spelling and its neighbouring words. Each iteration
scores the patterns by the labelled values they match, then propagates the kind of each high-confidence pattern to
its unlabelled values. Values are deduplicated to one node each and are stored only as hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridstar.llm.frames import document_key, select_key_and_row, workspace
from gridstar.llm.mentions import PREFILTER_PATTERN, find_mentions
from gridstar.operators.joins import lookup_join
from gridstar.storage import Scratch, materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence and iteration settings for pattern bootstrapping.

    A pattern's confidence for a kind is the total confidence of its values of that kind, divided by
    ``labelled count + unknown_weight * unlabelled count + prior``. A discovered value inherits the confidence of
    its best pattern, so confidence decays with each hop. Iteration stops when no new values are found, or after
    ``generations`` iterations if that is set.
    """

    min_confidence: float = 0.75
    unknown_weight: float = 0.25
    prior: float = 2.0
    generations: int | None = None

    def __post_init__(self) -> None:
        if not 0.5 < self.min_confidence <= 1:
            raise ValueError(
                "min_confidence must be above one half, so that a pattern stands for one kind"
            )

    def trusted_patterns(self, edges: DataFrame, labelled: DataFrame) -> DataFrame:
        """Return the ``kind`` and ``confidence`` of each ``pattern`` that meets ``min_confidence``."""
        pattern_stats = (
            lookup_join(edges, labelled, ["value"])
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"), F.count("*").alias("size"))
        )
        weight = F.col("size") * F.when(
            F.isnull("kind"), self.unknown_weight
        ).otherwise(1.0)
        confidence = F.try_divide(
            "support", F.sum(weight).over(Window.partitionBy("pattern")) + self.prior
        )
        scored = pattern_stats.select("pattern", "kind", confidence.alias("confidence"))
        return scored.where(F.col("confidence") >= self.min_confidence)

    def grow(self, edges: DataFrame, seeds: DataFrame, scratch: Scratch) -> DataFrame:
        """Propagate seed labels and return the ``kind`` and ``confidence`` of every seed and discovered value."""
        labelled = scratch.keep(
            seeds.groupBy("value").agg(
                F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
            )
        )
        for _ in islice(count(), self.generations):
            unlabelled_edges = lookup_join(edges, labelled, ["value"], "anti")
            discovered = scratch.keep(
                lookup_join(
                    unlabelled_edges,
                    self.trusted_patterns(edges, labelled),
                    ["pattern"],
                    "inner",
                )
                .groupBy("value")
                .agg(F.max(F.struct("confidence", "kind")).alias("best"))
                .select("value", "best.kind", "best.confidence")
            )
            if discovered.isEmpty():
                break
            labelled = labelled.union(discovered)
        return labelled


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, sorted by position.

    Each span has ``start`` and ``end`` offsets in code points, ``kind``, ``confidence`` and ``by_format``. Format
    matches (email, ip, card, phone) are always included and have ``by_format`` set; the other spans are occurrences
    of discovered or caller-supplied values. ``seeds`` supplies known identifiers as ``value`` and ``kind``, and may
    use any kinds. Null or empty texts have no spans, and duplicate rows get identical spans.
    """
    return _find_spans_by_key(docs, seeds, config).select("key.doc_id", "spans")


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def mask_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            [
                _mask_spans(text.as_py(), spans.as_py()) if spans.is_valid else None
                for text, spans in pairs
            ],
            pa.string(),
        )

    spans_by_key = (
        _find_spans_by_key(docs, seeds, config)
        .where("size(spans) > 0")
        .dropDuplicates(["key"])
    )
    masked_text = F.coalesce(
        mask_udf(F.when(F.isnotnull("spans"), F.col("row.text")), "spans"), "row.text"
    )
    joined = lookup_join(select_key_and_row(docs), spans_by_key, ["key"])
    return joined.select(
        F.col("row").withField("text", masked_text).alias("row")
    ).select("row.*")


def _find_spans_by_key(
    docs: DataFrame, extra_seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        scanned = scratch.keep(_scan(docs))
        mentions = scanned.select("key", F.inline("mentions"))
        edges = scratch.keep(
            mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
        )
        format_matches = mentions.where("kind IS NOT NULL")
        seeds = format_matches.select("value", "kind")
        if extra_seeds is not None:
            seeds = seeds.union(
                extra_seeds.select("value", "kind")
                .dropna()
                .withColumn("value", F.xxhash64("value"))
            )
        labelled = config.grow(edges, seeds, scratch)
        discovered = lookup_join(
            mentions.where("kind IS NULL").drop("kind"), labelled, ["value"], "inner"
        )
        spans = (
            format_matches.withColumns(
                {"confidence": F.lit(1.0), "by_format": F.lit(True)}
            )
            .unionByName(discovered.withColumn("by_format", F.lit(False)))
            .groupBy("key")
            .agg(
                F.collect_set(
                    F.struct("start", "end", "kind", "confidence", "by_format")
                ).alias("spans")
            )
        )
        joined = lookup_join(scanned.select("key"), spans, ["key"])
        return materialize(
            joined.withColumn("spans", F.coalesce(F.sort_array("spans"), F.array()))
        )


def _scan(docs: DataFrame) -> DataFrame:
    """Return each document's key and mentions, with the mention values and patterns hashed."""
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
    }
    mentions_type = pa.list_(pa.struct({**fields, "patterns": pa.list_(pa.string())}))

    @F.arrow_udf(from_arrow_type(mentions_type))
    def mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (find_mentions(text.as_py() or "") for text in texts),
            mentions_type,
            size=len(texts),
        )

    extracted = docs.select(
        document_key().alias("key"),
        mentions_udf(F.when(F.col("text").rlike(PREFILTER_PATTERN), F.col("text"))),
    )
    hashed_mentions = F.transform(
        "mentions",
        lambda mention: mention.withField("value", F.xxhash64(mention.value)).withField(
            "patterns",
            F.transform(mention.patterns, lambda pattern: F.xxhash64(pattern)),
        ),
    )
    return extracted.toDF("key", "mentions").withColumn("mentions", hashed_mentions)


def _mask_spans(text: str, spans: list[dict]) -> str:
    def iter_segments() -> Iterator[str]:
        cursor = 0
        for span in spans:
            if span["start"] >= cursor:
                yield f"{text[cursor : span['start']]}[{span['kind'].upper()}]"
            cursor = max(cursor, span["end"])
        yield text[cursor:]

    return "".join(iter_segments())
