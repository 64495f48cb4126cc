"""Score texts for toxicity using an SVM with a subsequence string kernel.

Insults are often obfuscated: ``i d i o t``, ``st*upid``, ``morron``. Spaces and symbols within a word are
stripped, and the kernel still matches most of an insult's subsequences when letters are inserted.

Training uses multiple-instance learning on labelled sentences. A single *term* makes a sentence toxic and the rest
is noise, so a sentence is represented by its highest-scoring term (Andrews, Tsochantaridis and Hofmann, NIPS 2002).
Terms are words, plus bigrams such as ``drop dead`` if words alone do not explain the labels.
Labels may also apply to longer documents: all sentences of a clean document are clean, while in a toxic document
the highest-scoring sentence is toxic, as are those the model already flags. Training alternates between a Spark
pass that finds these sentences and an SVM fit on them, using Nystroem features from a few hundred landmark terms.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from railweave.llm.batches import normalize_documents, iter_chunks
from railweave.llm.selection import join_by_doc_id
from railweave.llm.string_kernel import Landmarks
from railweave.llm.svm import fit_sigmoid, fit_svm
from railweave.llm.toxic_terms import (
    SENTENCE_END,
    select_seed_examples,
    phrases_of,
    words_of,
)
from railweave.storage.workspace import materialize, scratch_space

_SENTENCES_PER_TEXT = 4
_TERM_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kernel SVM and its calibration parameters.

    A term's margin is ``bias`` plus the dot product of its landmark similarities and the ``coefficients``.
    A text's score is the sigmoid of ``slope * tanh(margin) + intercept`` for its highest margin.
    """

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 8000,
    n_landmarks: int = 512,
    decay: float = 0.6,
    cost: float = 3.0,
    n_passes: int = 4,
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_labels`` documents are sampled by id hash, half per class, and read without truncation. Scores
    are still calibrated to the class distribution of all labels. Other label values, null ids and ids with
    conflicting labels are ignored, and rows that share an id are treated as one document. Unless both classes
    have a document containing words, the model gives every text with words the same score.
    """
    with scratch_space():
        sampled_labels, class_weights = _stratified_sample(labels, max_labels)
        sentence_col = F.explode(F.split("text", SENTENCE_END)).alias("text")
        sentences = materialize(
            join_by_doc_id(normalize_documents(docs), sampled_labels).select(
                "doc_id", "toxic", sentence_col
            )
        )
        toxic, clean, seed_landmarks = select_seed_examples(sentences, n_landmarks // 2)
        if not toxic or not clean:
            return ToxicityModel(
                Landmarks([], decay), np.zeros(0), bias=1.0 if toxic else -1.0
            )

        landmarks_per_pass = n_landmarks // (2 * n_passes)
        landmark_terms = {*seed_landmarks, *islice(clean, landmarks_per_pass)}
        for _ in range(n_passes):
            model = _fit_svm(Landmarks(landmark_terms, decay), toxic, clean, cost)
            top_terms = _collect_most_toxic_sentences(sentences, model)
            positives = {
                row.term: row.n_sentences if row.margin > 0 else row.n_texts
                for row in top_terms
                if row.toxic
            }
            hard_negatives = {
                row.term: row.n_sentences
                for row in top_terms
                if not row.toxic and row.margin > -1
            }
            toxic, clean = +Counter(positives), clean | Counter(hard_negatives)
            landmark_terms |= set(
                islice(
                    (term for term in hard_negatives if term not in landmark_terms),
                    landmarks_per_pass,
                )
            )

    margins = np.tanh([row.margin for row in top_terms])
    positive = np.array([row.toxic for row in top_terms])
    weights = np.array([row.n_texts * class_weights[row.toxic] for row in top_terms])
    slope, intercept = fit_sigmoid(margins, positive, weights)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, and most toxic ``term`` with its ``margin``.

    Requires no shuffle and never truncates texts. Ties go to the first term. A text without words, such as a
    null or empty one, scores 0 with a null term and margin. Every input row produces one output row, including
    duplicates and rows with a null id, so empty input gives an empty result.
    """
    probability = (
        1 + F.tanh((model.slope * F.tanh("margin") + model.intercept) / 2)
    ) / 2
    scored = _with_most_toxic_term(normalize_documents(docs), model)
    return scored.select(
        "doc_id", F.coalesce(probability, F.lit(0.0)).alias("score"), "term", "margin"
    )


def _with_most_toxic_term(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with its highest-scoring ``term`` and that term's ``margin``. Margins are cached per task."""
    passthrough = texts.drop("text")

    def extract_terms(text: str) -> list[str]:
        return (
            words_of(text) + phrases_of(text)
            if model.landmarks.phrases
            else words_of(text)
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin_cache: dict[str, float] = {}
        for chunk in iter_chunks(batches, "text"):
            if len(margin_cache) > _TERM_CACHE_SIZE:
                margin_cache.clear()
            terms_per_text = [
                dict.fromkeys(extract_terms(text)) for text in chunk["text"].to_pylist()
            ]
            uncached = list(
                dict.fromkeys(
                    filterfalse(
                        margin_cache.__contains__, chain.from_iterable(terms_per_text)
                    )
                )
            )
            # Round away floating-point noise, which depends on which terms are scored in the same batch.
            margin_cache.update(
                zip(
                    uncached,
                    (model.landmarks.weigh(uncached, model.coefficients) + model.bias)
                    .round(9)
                    .tolist(),
                )
            )
            top_terms = [
                max(terms, key=margin_cache.__getitem__, default=None)
                for terms in terms_per_text
            ]
            with_term = chunk.drop_columns("text").append_column(
                "term", pa.array(top_terms, pa.string())
            )
            yield with_term.append_column(
                "margin", pa.array(map(margin_cache.get, top_terms), pa.float64())
            )

    return texts.mapInArrow(
        score_batches,
        passthrough.selectExpr(
            "*", "string(NULL) AS term", "double(NULL) AS margin"
        ).schema,
    )


def _stratified_sample(
    labels: DataFrame, max_labels: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return the sampled ``doc_id`` and ``toxic`` rows, and each class's weight (its inverse sampling rate)."""
    valid_labels = materialize(
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("min(toxic) = 1 AS toxic"),
            F.expr("min(toxic) = max(toxic) AS agreed"),
        )
        .filter("agreed")
    )
    max_per_class = max(max_labels // 2, 1)
    toxic, clean = (
        valid_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    weights = {
        label: max(size / max_per_class, 1.0)
        for label, size in valid_labels.groupBy("toxic").count().collect()
    }
    return materialize(toxic.union(clean)), weights


def _collect_most_toxic_sentences(
    sentences: DataFrame, model: ToxicityModel
) -> list[Row]:
    """Collect the top terms of each document's highest-scoring sentences, sorted by descending margin.

    ``n_texts`` is the number of documents in which the term ranks first.
    """
    rank = "row_number() OVER (PARTITION BY doc_id ORDER BY margin DESC, term) AS rank"
    terms = (
        _with_most_toxic_term(sentences, model)
        .filter("term IS NOT NULL")
        .selectExpr("*", rank)
        .filter(F.col("rank") <= _SENTENCES_PER_TEXT)
        .groupBy("term", "toxic")
        .agg(
            *map(
                F.expr,
                [
                    "max(margin) AS margin",
                    "count(*) AS n_sentences",
                    "count_if(rank = 1) AS n_texts",
                ],
            )
        )
    )
    return sorted(terms.collect(), key=lambda row: (-row.margin, row.term, row.toxic))


def _fit_svm(
    landmarks: Landmarks, toxic: Counter, clean: Counter, cost: float
) -> ToxicityModel:
    """Fit the SVM, augmenting each toxic term with a noisy copy so the model tolerates an inserted character."""
    examples = [*toxic, *_insert_noise_char(toxic), *clean]
    whitening = landmarks.whitening()
    weights, bias = fit_svm(
        landmarks.likeness(examples) @ whitening,
        positive=np.arange(len(examples)) < 2 * len(toxic),
        costs=cost * np.array([*toxic.values(), *toxic.values(), *clean.values()]),
    )
    return ToxicityModel(landmarks, whitening @ weights, bias)


def _insert_noise_char(terms: Collection[str]) -> list[str]:
    """Insert ``*``, which never occurs in a tokenized word, into the middle of each term."""
    return [f"{term[: len(term) // 2]}*{term[len(term) // 2 :]}" for term in terms]
