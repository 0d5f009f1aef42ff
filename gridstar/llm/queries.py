"""Queries that run each operator with production settings over a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm import sentence_pieces
from gridstar.llm.frames import (
    null_to_empty,
    read_table,
    replace_key_with_doc_id,
    workspace,
)
from gridstar.llm.jaccard import JaccardJoin
from gridstar.llm.main_text import extract_main_text
from gridstar.llm.mentions import PII_FORMATS
from gridstar.llm.packing import assign_slots
from gridstar.llm.personal_data import find_personal_data
from gridstar.llm.ppm import PartialMatchModel
from gridstar.llm.presets import (
    SENTENCEPIECE_MODEL,
    MAX_SEQUENCE_TOKENS,
    get_tokenizer_path,
    build_training_pieces,
)
from gridstar.llm.quality import FIXED_RULES, QualityRules
from gridstar.llm.search import quantize, search_top_k
from gridstar.llm.unigram import UnigramModel
from gridstar.llm.warc import index_archives, write_archives
from gridstar.operators.joins import lookup_join
from gridstar.storage import new_scratch_folder


def sentencepiece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", F.sha2(null_to_empty("text"), 256)
    )
    encoded = sentence_pieces.encode(docs, model_path, keep=["doc_id", "text_sha256"])
    return sentence_pieces.decode(encoded, model_path).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(text, 256) = text_sha256 AS round_trip",
        "ids",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, quantized in steps of 1/64."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), scale=64)
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that match a well-known format."""
    spans_df = find_personal_data(read_table(spark, sf_dir, "documents"))
    spans_df = spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_format)
    )
    count_cols = (
        F.expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in PII_FORMATS
    )
    return spans_df.select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_discovered"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with word-trigram Jaccard similarity >= 0.9."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, sf_dir, "documents")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and PPM models, holding out 20% from training.

    Each input row yields one output row, even if its id is null or duplicated. Rows with a null id are used for
    training.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    with workspace(spark) as scratch:
        unigram_scores = UnigramModel.fit(docs.where(~held_out), scratch).score_by_key(
            docs
        )
        ppm_scores = PartialMatchModel.fit(docs.where(~held_out), scratch).score_by_key(
            docs
        )
    unigram_scores = unigram_scores.withColumnRenamed("score", "base_score")
    return replace_key_with_doc_id(
        lookup_join(unigram_scores, ppm_scores.dropDuplicates(["key"]), ["key"])
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        *unigram_scores.columns[1:],
        "score",
        "bits_per_symbol",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and its classification by the rules learned from ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    classified = QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).judge(docs)
    base_failed = ~F.col("kept") & F.col("rejected_by").isin(*map(str, FIXED_RULES))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select(
        "doc_id", *stat_cols, base_failed.alias("base_failed"), "kept", "rejected_by"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def archived_pages(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``folder`` (default: a new shared scratch folder) and read the records back."""
    folder = folder or str(new_scratch_folder(spark))
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = index_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in a packed training sequence."""
    pieces = build_training_pieces(
        read_table(spark, sf_dir, "documents"), tokenizer_dir
    )
    return assign_slots(pieces.drop("ids"), MAX_SEQUENCE_TOKENS)


def _format_spans(spans_col: str) -> Column:
    """Format spans as comma-separated kind:start:end, sorted by kind in ``PII_FORMATS`` order and then by start."""

    def to_sortable_struct(span: Column) -> Column:
        text = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            F.array_position(F.lit(list(PII_FORMATS)), span.kind),
            span.start,
            text.alias("text"),
        )

    return F.array_join(
        F.sort_array(F.transform(spans_col, to_sortable_struct)).text, ","
    )
