"""Readers for the corpus tables, which are stored in one folder as ``<table>.parquet``.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``;
* ``labels``: ``doc_id``, ``quality`` (0 or 1), ``toxic`` (0 or 1), for a subset of the documents;
* ``pages``: ``page_id``, ``url``, ``html``;
* ``embeddings``: ``vec_id``, ``embedding``, ``label``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.llm.selection import is_held_out


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table, including any extra columns in its files."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, folder, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
