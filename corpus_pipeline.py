"""Build packed training sequences from raw documents: filter toxicity, deduplicate, decontaminate and redact PII.

Each stage takes the previous stage's output and the corpus directory, which holds the labels and benchmark tables. Its
output is materialized to shared scratch storage before the next stage starts, so losing an executor only requires
recomputing part of one stage.

All stages except the last preserve their input columns, including any extra ones. Null text is treated as empty, and
all empty texts are duplicates of each other. Duplicate rows are reduced to one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import read_table, read_texts, training_labels
from tillroll.llm.decontamination import drop_contaminated, index_benchmark
from tillroll.llm.jobs import TOXIC_FROM, build_piece_manifest
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.pii import redact_pii
from tillroll.llm.tokenizing import TextEncoder
from tillroll.llm.toxicity import drop_toxic, fit_toxicity
from tillroll.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents with a training label and drop all documents it classifies as toxic."""
    return drop_toxic(
        docs, fit_toxicity(docs, training_labels(spark, sf_dir, "toxic")), TOXIC_FROM
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (4-word shingles, Hamming distance <= 4) and keep the smallest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, index_benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted documents. No rows are dropped."""
    return redact_pii(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return a manifest with the position of each document piece."""
    return build_piece_manifest(pack_documents(docs, TextEncoder.from_file()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir`` and return the final materialized output."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
