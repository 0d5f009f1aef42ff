"""Tokenizer and sequence length settings shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.llm.token_ids import tokenize

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
MAX_SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for sequence packing, each with token ``ids`` and an ``ids_crc32`` checksum."""
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = tokenize(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, MAX_SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
