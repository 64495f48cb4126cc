"""Term extraction for the toxicity model, and selection of a seed term for each document labelled toxic.

Each row of ``sentences`` holds a sentence's ``text`` with the ``doc_id`` and ``toxic`` label of its document.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.llm.batches import iter_chunks
from railweave.storage.workspace import materialize

SENTENCE_END = r"(?<=\S\S[.!?])\s+|\n"

# Match symbols that are not word separators, and runs of three or more single letters.
_NOISE_PATTERN = re.compile(r'[^\w\s,;:/|()\[\]{}<>"]|_')
_SPACED_LETTERS_PATTERN = re.compile(r"\b\w(?:\W+\w\b){2,}")

# Match words of up to 16 characters. Longer words yield 16-character windows with a stride of 8.
_WORD_PATTERN = re.compile(r"(?=(\w{1,16}))(?:\w{1,16}+\b|\w{8})")

# A term is significant (the ``convincing`` column) if it occurs in this many toxic documents per clean one,
# and at least that many in total, and the log-likelihood ratio of its counts reaches the threshold.
_TOXIC_TEXTS_PER_CLEAN = 5
_SIGNIFICANCE_THRESHOLD = 12


class SeedExamples(NamedTuple):
    """Seed ``toxic`` terms with the number of documents each represents, common ``clean`` words, and landmark terms."""

    toxic: Counter
    clean: Counter
    telling: list[str]


def words_of(text: str) -> list[str]:
    """Tokenize text into lowercase words, stripping embedded symbols and joining spaced-out letters."""
    normalized = _NOISE_PATTERN.sub("", unicodedata.normalize("NFKC", text).lower())
    return _WORD_PATTERN.findall(
        _SPACED_LETTERS_PATTERN.sub(
            lambda match: "".join(_WORD_PATTERN.findall(match[0])), normalized
        )
    )


def phrases_of(text: str) -> list[str]:
    """Return the word bigrams within each sentence."""
    return [
        " ".join(pair)
        for sentence in re.split(SENTENCE_END, text)
        for pair in pairwise(words_of(sentence))
    ]


def select_seed_examples(sentences: DataFrame, n_terms: int) -> SeedExamples:
    """Select initial training examples, representing each toxic document by its word most correlated with the label.

    If that word is not significant, the label may come from a sequence of individually harmless words, so a
    significant phrase is used instead if there is one. The ``n_terms`` landmark terms in ``telling`` start with
    these seed terms, followed by other highly correlated words.
    """
    doc_terms = materialize(_explode_terms(sentences, words_of).distinct())
    class_sizes = dict(
        doc_terms.groupBy("toxic").agg(F.count_distinct("doc_id")).collect()
    )
    n_toxic = class_sizes.get(True, 0)
    n_clean = class_sizes.get(False, 0)
    word_stats = materialize(_compute_term_stats(doc_terms, n_toxic, n_clean))
    best_words = materialize(_select_best_terms(doc_terms, word_stats))
    phrases = _find_significant_phrases(
        sentences, best_words.filter("NOT convincing"), n_clean
    )
    seed_counts = (
        best_words.join(phrases, "doc_id", "left_anti")
        .unionByName(phrases)
        .groupBy("term")
        .count()
    )
    toxic = Counter(
        dict(sorted(seed_counts.collect(), key=lambda row: (-row["count"], row.term)))
    )

    def get_top_terms(term_stats: DataFrame, sort_col: str) -> list[str]:
        return [
            row.term
            for row in term_stats.orderBy(F.desc(sort_col), "term")
            .limit(n_terms)
            .collect()
        ]

    landmarks = dict.fromkeys(
        [
            *toxic,
            *get_top_terms(
                word_stats.filter("n_toxic > 1 AND correlation > 0"), "correlation"
            ),
        ]
    )
    return SeedExamples(
        toxic,
        Counter(get_top_terms(word_stats.filter("n_clean > 0"), "n_clean")),
        list(landmarks)[:n_terms],
    )


def _find_significant_phrases(
    sentences: DataFrame, unexplained_docs: DataFrame, n_clean: int
) -> DataFrame:
    """Return the best significant phrase, if any, for each of ``unexplained_docs``. Duplicate sentences count once."""
    target_sentences = sentences.join(unexplained_docs, "doc_id", "left_semi")
    deduplicated = target_sentences.groupBy("text", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    candidates = materialize(_explode_terms(deduplicated, phrases_of).distinct())
    frequent = materialize(
        candidates.groupBy("term")
        .count()
        .filter(F.col("count") >= _TOXIC_TEXTS_PER_CLEAN)
    )
    if frequent.isEmpty():
        return unexplained_docs.limit(0)
    doc_terms = candidates.unionByName(
        _explode_terms(sentences.filter("NOT toxic"), phrases_of)
    )
    stats = _compute_term_stats(
        doc_terms.join(frequent, "term", "left_semi").distinct(),
        unexplained_docs.count(),
        n_clean,
    )
    return materialize(
        _select_best_terms(
            _explode_terms(target_sentences, phrases_of), stats.filter("convincing")
        )
    )


def _explode_terms(
    sentences: DataFrame, tokenize: Callable[[str], list[str]]
) -> DataFrame:
    """Return one row of ``doc_id``, ``toxic`` and ``term`` for each term produced by ``tokenize``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            terms = pa.array(
                map(tokenize, chunk["text"].to_pylist()), pa.list_(pa.string())
            )
            yield chunk.select(["doc_id", "toxic"]).append_column("terms", terms)

    tokenized = sentences.mapInArrow(
        tokenize_batches, "doc_id bigint, toxic boolean, terms array<string>"
    )
    return tokenized.select("doc_id", "toxic", F.explode("terms").alias("term"))


def _compute_term_stats(doc_terms: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Compute each term's document frequency per class, label ``correlation`` and significance (``convincing``)."""
    toxic_freq = F.col("n_toxic")
    clean_freq = F.col("n_clean")
    n_docs = n_toxic + n_clean
    doc_freq = toxic_freq + clean_freq

    def log_likelihood_ratio(observed: Column, class_size: int) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed * n_docs / (doc_freq * max(class_size, 1))),
        ).otherwise(0)

    correlation = (toxic_freq * n_clean - clean_freq * n_toxic) / F.sqrt(
        doc_freq * (n_docs + 1 - doc_freq)
    )
    is_mostly_toxic = (correlation > 0) & (
        toxic_freq >= _TOXIC_TEXTS_PER_CLEAN * F.greatest(clean_freq, F.lit(1))
    )
    is_significant = is_mostly_toxic & (
        log_likelihood_ratio(toxic_freq, n_toxic)
        + log_likelihood_ratio(clean_freq, n_clean)
        >= _SIGNIFICANCE_THRESHOLD
    )
    counts = doc_terms.groupBy("term").agg(
        F.expr("count_if(toxic) AS n_toxic"), F.expr("count_if(NOT toxic) AS n_clean")
    )
    return counts.withColumns(
        {"correlation": correlation, "convincing": is_significant}
    )


def _select_best_terms(doc_terms: DataFrame, term_stats: DataFrame) -> DataFrame:
    best = F.max(F.struct("correlation", "term", "convincing")).alias("best")
    return (
        doc_terms.filter("toxic")
        .join(term_stats, "term")
        .groupBy("doc_id")
        .agg(best)
        .select("doc_id", "best.*")
    )
