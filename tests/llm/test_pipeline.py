"""Test the corpus pipeline stages on a synthetic corpus with injected duplicates, a secret and edge cases."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from railweave.llm.queries import END_OF_DOCUMENT_ID
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_labelled_corpus,
    make_prose,
    read_stored_rows,
    table,
)

# Fake credential used only for testing.
CREDENTIAL = "password=not-a-real-password"

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, rows, labels) -> str:
    docs = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    table(spark, docs, SCHEMA, clashing="kept row score spans").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def count_packed_tokens(sequences) -> Counter:
    return Counter(
        (doc_id, token)
        for row in sequences.collect()
        for doc_id, piece in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
        for token in piece.tolist()
    )


def count_expected_tokens(rows, library_ids) -> Counter:
    return Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*library_ids(text), END_OF_DOCUMENT_ID]
    )


@pytest.fixture(scope="module")
def labelled():
    return make_labelled_corpus(200, seed=0)


@pytest.fixture(scope="module")
def corpus_dir(spark, labelled, tmp_path_factory):
    rng = random.Random(1)
    original = make_prose(rng, 300)
    with_secret = f"{make_prose(rng, 200)} {CREDENTIAL} {make_prose(rng, 200)}"
    injected = [
        (1000, original),
        (1000, original),
        (1001, original),
        (1002, f"{original} One more."),
        (1003, with_secret),
    ]
    edge_cases = [
        (1004, None),
        (1005, ""),
        (None, make_prose(rng)),
        (1006, make_prose(rng, 30_000)),
    ]
    rows = [row[:2] for row in labelled]
    labels = [(doc_id, is_good) for doc_id, _, is_good in labelled]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows + injected + edge_cases, labels
    )


def test_each_stage_in_isolation_on_unfiltered_rows(
    spark, corpus_dir, labelled, library_ids
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    results = [stage(spark, docs, corpus_dir) for _, stage in filters]
    assert all(result.dtypes == docs.dtypes for result in results)
    rule_filtered, rank_filtered, deduplicated, redacted = (
        {row.doc_id: row for row in result.collect()} for result in results
    )

    input_by_id = {row.doc_id: row for row in docs.collect()}
    for filtered in (rule_filtered, rank_filtered):
        assert [doc_id in filtered for doc_id, *_ in labelled] == [
            bool(is_good) for *_, is_good in labelled
        ]
    assert input_by_id.keys() - deduplicated.keys() == {None, 1001, 1002}
    expected_text = input_by_id.pop(1003).text.replace(CREDENTIAL, "[REDACTED]")
    assert (
        redacted.pop(1003)[:5] == (1003, expected_text, None, None, len(expected_text))
        and redacted == input_by_id
    )
    assert count_packed_tokens(pack(spark, docs, corpus_dir)) == count_expected_tokens(
        docs.select("doc_id", "text").collect(), library_ids
    )


def test_run_packs_each_clean_document_once(spark, corpus_dir, labelled, library_ids):
    texts = dict(read_stored_rows(corpus_dir, "documents", "doc_id", "text"))
    expected_ids = [
        *(doc_id for doc_id, _, is_good in labelled if is_good),
        1000,
        1003,
        1006,
    ]
    expected = [
        (doc_id, texts[doc_id].replace(CREDENTIAL, "[REDACTED]"))
        for doc_id in expected_ids
    ]
    assert count_packed_tokens(
        corpus_pipeline.run(spark, corpus_dir)
    ) == count_expected_tokens(expected, library_ids)


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
