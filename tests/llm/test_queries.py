"""Integration tests for the queries and the corpus pipeline on realistic tables."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gridstar.llm import queries
from gridstar.llm.__main__ import main
from gridstar.llm.frames import read_table
from gridstar.llm.presets import get_tokenizer_path
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    read_stored_rows,
    split_words,
)
from tests.llm.test_packing import (
    reference_best_fit,
    check_and_get_sequence_lengths,
    reference_pieces,
)
from tests.llm.test_personal_data import reference_matches
from tests.llm.test_quality import STATISTICS, reference_statistics
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def tables():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    return dict(read_stored_rows(tables, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "statement",
    sorted(Path(queries.__file__).parent.glob("*.sql")),
    ids=lambda path: path.stem,
)
def test_query_matches_reference_sql(spark, tables, statement):
    assert_matches_sql(
        getattr(queries, statement.stem)(spark, tables), statement.read_text(), tables
    )


def test_sentencepiece_ids(spark, tables, texts):
    model = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    expected = [
        (doc_id, len(ids := model.encode(text)), True, ids)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.sentencepiece_ids(spark, tables)), expected
    )


def test_personal_data_spans(spark, tables, texts):
    rows = queries.personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_matches(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            ",".join(base_spans).count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def test_language_model_scores(spark, tables, texts):
    rows = queries.language_model_scores(spark, tables).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    num_train_tokens = sum(
        len(split_words(texts[doc_id])) + 1 for doc_id in texts.keys() - held_out_ids
    )
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert all(
        row.train_tokens == num_train_tokens and row.score < 0 and row.base_score < 0
        for row in rows
    )
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}


def test_null_and_duplicate_ids_get_one_score_per_row(spark, tmp_path):
    scores_df = queries.language_model_scores(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    )
    sizes_df = scores_df.selectExpr(
        "doc_id", "n_tokens", "bigint(round(-score / log10(2) / bits_per_symbol))"
    )
    expected = [
        (doc_id, len(split_words(text)) + 1, len((text or "").encode()) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(collect_sorted_rows(sizes_df), expected)


def test_quality_verdicts(spark, tables, texts):
    verdicts_df = queries.quality_verdicts(spark, tables)
    stats_by_doc = {
        doc_id: reference_statistics(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, *stats, stats[0] < 50 or 2 * stats[4] > stats[0])
        for doc_id, stats in stats_by_doc.items()
    ]
    assert_same_rows(
        collect_sorted_rows(verdicts_df.select("doc_id", *STATISTICS, "base_failed")),
        expected,
    )
    labeled_df = verdicts_df.where("NOT base_failed").join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    assert labeled_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] > 0.98


def test_page_texts(spark, tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (*row[:2], extract_article(row[2]))
        for row in read_stored_rows(tables, "pages", "page_id", "url", "html")
    ]
    assert_same_rows(
        collect_sorted_rows(queries.page_texts(spark, tables)),
        [(*row, len(row[2])) for row in expected],
    )


def test_packed_pieces(spark, tables, texts):
    packed_df = queries.packed_pieces(spark, tables)
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(texts.items(), "word_bpe_49k.json", 4096)
    ]
    assert_same_rows(
        collect_sorted_rows(packed_df.drop("sequence_id", "offset")), expected
    )
    assert check_and_get_sequence_lengths(packed_df) == reference_best_fit(
        [piece[3] for piece in expected], 4096
    )


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(["page-texts", sample, output_path := str(tmp_path / "texts")])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        queries.page_texts(spark, sample)
    )


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id >= 10)) for doc_id in range(40)]
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The low-quality documents and the email address are synthetic.
    low_quality_rows = [
        (doc_id, generate_prose(doc_id, 30 + 5 * doc_id).replace(" ", " ### "))
        for doc_id in (*range(10), 50)
    ]
    clean_rows = [(doc_id, generate_prose(doc_id, 100)) for doc_id in range(10, 40)] + [
        (None, generate_prose(51, 99)),
        (52, generate_prose(52, 9000)),
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, clean_rows[1][1]),
        (61, clean_rows[2][1] + " and more"),
    ]
    pii_row = (70, f"{generate_prose(70, 99)} ann@example.org")
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*low_quality_rows, *clean_rows, *duplicate_rows, *EDGE_CASE_ROWS, pii_row],
    )
    expected = [*clean_rows, (70, f"{generate_prose(70, 99)} [EMAIL]")]

    docs_df = original_df = read_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, corpus_dir)
        assert docs_df.dtypes == original_df.dtypes
    assert_same_rows(
        collect_sorted_rows(docs_df["doc_id", "text", "n_chars"]),
        [(*row, len(row[1])) for row in expected],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    pieces_df = packed_df["doc_id", "piece", "start", "length", "ids"]
    assert_same_rows(
        collect_sorted_rows(pieces_df),
        reference_pieces(expected, "word_bpe_49k.json", 4096),
    )
    assert max(check_and_get_sequence_lengths(packed_df)) == 4096


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
