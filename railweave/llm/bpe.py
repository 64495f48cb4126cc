"""Byte-level BPE encoding and decoding of documents with a tokenization automaton."""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from railweave.llm.automaton import Automaton, compile_merges, find_paths
from railweave.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    normalize_documents,
    flatten_to_bytes,
    iter_chunks,
)
from railweave.llm.pretokenize import character_classes, find_word_boundaries

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each distinct word is encoded once per chunk, so larger chunks reduce repeated work.
ENCODING_CHUNK_BYTES = 2 << 20

# Bytes that map to their own code point in vocabulary files. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Tokenizer(NamedTuple):
    """A compiled BPE tokenizer. Its size depends only on the vocabulary."""

    automaton: Automaton
    labels: pa.Array
    added_tokens: dict[bytes, int]
    character_classes: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. The texts must be non-null, valid UTF-8."""
        data, offsets = flatten_to_bytes(texts)
        added_spans = self._find_added_tokens(data.tobytes(), offsets)
        is_boundary = find_word_boundaries(
            data, np.concatenate([offsets, *added_spans]), self.character_classes
        )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tables as plain tuples so that executors can deserialize them without this library."""
        return spark.sparkContext.broadcast((tuple(self.automaton), *self[1:]))

    @classmethod
    def receive(cls, broadcast: Broadcast) -> "Tokenizer":
        """Rebuild a tokenizer from the broadcast variable created by ``share``."""
        tables, *rest = broadcast.value
        return cls(Automaton(*tables), *rest)

    def _find_added_tokens(
        self, data: bytes, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        candidates = sorted(
            (label for label in self.added_tokens if label in data),
            key=len,
            reverse=True,
        )
        if not candidates:
            return []
        pattern = re.compile(b"|".join(map(re.escape, candidates)))
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(data, start, end)
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        arcs, on_path = find_paths(self.automaton, data, offsets)
        is_added_token = pc.is_in(
            words, pa.array(self.added_tokens.keys(), pa.binary())
        )
        for word_index in pc.indices_nonzero(is_added_token).to_pylist():
            last_position = offsets[word_index + 1] - 1
            on_path[offsets[word_index] : last_position] = False
            arcs[last_position] = self.added_tokens[words[word_index].as_py()]
        token_ends = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets).astype(np.int32), arcs[token_ends]
        )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a byte-level BPE file in ``tokenizers`` format. Defaults to the one in ``$TOKENIZER_DIR``.

    Raises:
        ValueError: If the file uses an option that affects token ids and that the automaton does not support.
    """
    return _compile_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document's full ``text`` without a shuffle, returning ``doc_id`` and token ``ids``.

    Added tokens in the text are recognised, but none are inserted. Null or empty text produces no ids.
    Invalid UTF-8 is replaced with U+FFFD. Each input row produces one output row, even if its id is null
    or duplicated. Runtime is linear in word length, even for very long words. Other columns are ignored,
    and empty input produces empty output.
    """
    tokenizer_broadcast = tokenizer.share(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tokenizer = Tokenizer.receive(tokenizer_broadcast)
        for batch in iter_chunks(batches, "text", ENCODING_CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": local_tokenizer.encode(batch["text"]),
                }
            )

    return normalize_documents(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode token ids, including added tokens, returning ``doc_id``, ``ids`` and ``text``.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 is
    replaced with U+FFFD. Each input row produces one output row.
    """
    labels = tokenizer.labels

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "ids"):
            yield batch.append_column("text", decode_paths(batch["ids"], labels))

    df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return df.mapInArrow(decode_batches, "doc_id long, ids array<int>, text string")


def decode_paths(paths: pa.ListArray, labels: pa.Array) -> pa.Array:
    """Decode each path to text by concatenating the labels of its arcs."""
    ids = paths.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(labels))
    data, label_offsets = flatten_to_bytes(
        labels.take(pa.array(ids, mask=is_unknown)).fill_null(b"")
    )
    text_bytes = to_binary_array(
        data,
        label_offsets[sizes_to_offsets(paths.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


@lru_cache(maxsize=2)
def _compile_file(path: str) -> Tokenizer:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_config(config)
    vocabulary = config["model"]["vocab"]
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_byte = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    labels_by_id = {token: label for label, token in added_tokens.items()}
    labels_by_id |= {
        i: name.translate(to_byte).encode("latin-1")
        for name, i in vocabulary.items()
        if i not in labels_by_id
    }
    labels = [labels_by_id.get(token, b"") for token in range(max(labels_by_id) + 1)]

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    return Tokenizer(
        compile_merges(labels, merges),
        pa.array(labels, pa.binary()),
        added_tokens,
        character_classes(),
    )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern is supported"
        )
    options = [
        (config, ["normalizer"]),
        (pre_tokenizer, ["add_prefix_space"]),
        (
            model,
            [
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ],
        ),
        *(
            (token, ["single_word", "lstrip", "rstrip"])
            for token in config["added_tokens"]
        ),
    ]
    if unsupported := sorted(
        {name for section, names in options for name in names if section.get(name)}
    ):
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
