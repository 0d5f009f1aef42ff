"""Training data pipeline: quality filtering, near-duplicate removal, PII masking and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstar.llm.frames import read_table, workspace
from gridstar.llm.jaccard import JaccardJoin
from gridstar.llm.packing import assign_slots
from gridstar.llm.personal_data import mask_personal_data
from gridstar.llm.presets import MAX_SEQUENCE_TOKENS, build_training_pieces
from gridstar.llm.quality import QualityRules
from gridstar.storage import Scratch, releasing_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules learned from ``labels``. Null, empty and very short texts are dropped too."""
    return QualityRules.fit(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of near duplicates (Jaccard 0.8 on five-word shingles)."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. No rows are dropped."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return assign_slots(build_training_pieces(docs), MAX_SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_scratch = Scratch(spark)
    with workspace(spark) as stage_scratch:
        for stage_num, (_, stage) in enumerate(STAGES, 1):
            with releasing_scratch(spark):
                docs = (
                    output_scratch if stage_num == len(STAGES) else stage_scratch
                ).keep(stage(spark, docs, sf_dir))
    return docs
