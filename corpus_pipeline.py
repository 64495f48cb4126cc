"""Turn raw documents into packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Both
quality models are trained on the unfiltered labelled documents in ``sf_dir``, so the classifier
still sees examples of the low-quality text that the rules remove.

Every stage processes texts without truncation and returns empty output for empty input. All but the
last preserve arbitrary input columns. Duplicate rows are retained until the deduplication stage.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.llm.blob_ledger import BlobLedger
from railweave.llm.near_duplicates import drop_near_duplicates
from railweave.llm.quality_ranker import filter_by_rank
from railweave.llm.quality_rules import filter_by_rules
from railweave.llm.queries import (
    train_quality_ranker,
    train_quality_rules,
    build_training_sequences,
)
from railweave.llm.secret_scan import redact_secrets
from railweave.llm.tables import read_corpus_table, read_training_labels
from railweave.storage.workspace import (
    materialize,
    release_tables,
    retain_in_parent_scope,
    scratch_space,
)

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including those with null or empty text."""
    return filter_by_rules(docs, train_quality_rules(spark, sf_dir))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the lowest-ranked documents and those with no id. The fraction to drop is estimated from the labels."""
    with _limit_arrow_batch_size(spark):
        return filter_by_rank(
            docs,
            train_quality_ranker(spark, sf_dir),
            labels=read_training_labels(spark, sf_dir),
        )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (linked by 80% five-word shingle overlap)."""
    with _limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs, BlobLedger(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row into training sequences. Null text is treated as empty."""
    with _limit_arrow_batch_size(spark):
        return build_training_sequences(docs)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        with scratch_space():
            result = retain_in_parent_scope(materialize(stage(spark, docs, sf_dir)))
        release_tables(docs)
        docs = result
    return docs


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at 1,000 rows, as executors retain their largest batch's buffers across stages."""
    previous_batch_size = spark.conf.get(_ARROW_BATCH_SIZE_KEY)
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, 1000)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_SIZE_KEY, previous_batch_size)
