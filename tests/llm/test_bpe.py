"""Tests comparing the tokenization automaton with naive BPE merging and the ``tokenizers`` library."""

import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railweave.llm.automaton import compile_merges, find_paths
from railweave.llm.batches import flatten_to_bytes
from railweave.llm.bpe import (
    decode_documents,
    encode_documents,
    load_tokenizer,
    decode_paths,
)
from railweave.llm.queries import token_digests
from tests.llm.corpus import read_stored_rows, table

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *"ae 1-'sT.\n\t\0é日😀\xa0\x85\x1c　",
    "the",
    "  ",
    "'re",
    "'ll",
    "<|",
    "<|endoftext|>",
]


@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    labels = BYTE_TOKENS[:]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices([*b"ab", *b"ab", *range(256, len(labels))], k=2)
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    words = [
        bytes(rng.choices(b"aab", k=length))
        for length in [*range(1, 60), 512, 513, 2000]
    ]

    data, offsets = flatten_to_bytes(pa.array(words))
    arcs, on_path = find_paths(compile_merges(labels, merges), data, offsets)
    for word, (start, end) in zip(words, pairwise(offsets)):
        merged = word.decode()
        for left, right, token in merges:
            merged = merged.replace(chr(left) + chr(right), chr(token))
        assert arcs[start:end][on_path[start:end]].tolist() == list(map(ord, merged))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_and_round_trips(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert decode_paths(encoded, tokenizer.labels).to_pylist() == texts


def test_handles_null_empty_duplicate_and_very_long_rows(spark, tokenizer, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 40_000 + " word" * 100_000),
    ]
    encoded = encode_documents(table(spark, rows, clashing="ids"), tokenizer)
    actual = decode_documents(encoded, tokenizer).collect()
    assert actual == [(doc_id, library_ids(text), text or "") for doc_id, text in rows]


def test_invalid_utf8_is_replaced(spark, tokenizer, library_ids):
    # The text deliberately contains 0xFF, which is invalid in UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert encode_documents(docs, tokenizer).first().ids == library_ids("a�b")


def test_decoding_skips_invalid_token_ids(spark, tokenizer, library_ids):
    rows = [
        (1, None),
        (2, [None, -1, 10**6, *library_ids("ok")]),
        (3, library_ids("😀")[:1]),
    ]
    decoded = decode_documents(
        table(spark, rows, "doc_id long, ids array<int>", clashing="text"), tokenizer
    )
    assert [row.text for row in decoded.collect()] == ["", "ok", "�"]


def test_empty_table(spark, tokenizer):
    assert (
        decode_documents(
            encode_documents(table(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_incompatible_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="precedes"):
        compile_merges([*BYTE_TOKENS, b"aa", b"aaa"], [(256, 97, 257), (97, 97, 256)])


def test_token_digests_match_reference_on_stored_documents(
    spark, small_dir, library_ids
):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [
        (doc_id, text, library_ids(text))
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in docs
    ]
    assert sorted(token_digests(spark, small_dir).collect()) == sorted(expected)
