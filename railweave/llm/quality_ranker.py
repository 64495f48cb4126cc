"""A quality classifier trained on pairwise document preferences (Bradley and Terry, Biometrika 39, 1952).

A document's strength is linear in its text features, and the probability that it is preferred to another
is the logistic function of the difference in strength. Documents are then filtered using a quantile of
the corpus's strengths as the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.llm.batches import normalize_documents, iter_chunks
from railweave.llm.selection import join_by_doc_id, sample_labels
from railweave.llm.text_features import FEATURE_NAMES, extract_text_features
from railweave.storage.workspace import materialize

# Quantiles are exact for log odds after rounding down to this resolution and clipping to this bound.
_BINS_PER_UNIT = 256
_MAX_LOG_ODDS = 32


@dataclass(frozen=True)
class Ranker:
    """Linear model over ``FEATURE_NAMES``. Including ``bias``, a strength is the log odds of winning a comparison."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURE_NAMES)
    bias: float = 0.0

    def strengths(self, texts: pa.Array) -> np.ndarray:
        return (extract_text_features(texts) * self.weights).sum(axis=1) + self.bias


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build pairs of a ``winner`` with ``quality`` 1 and a ``loser`` with 0, from at most ``max_labels`` documents.

    Each majority-class document is paired with ``pairs_per_doc`` from the minority. A single class yields no pairs.
    """
    sample = sample_labels(labels, max_labels).collect()
    pos_ids, neg_ids = (
        np.array([row.doc_id for row in sample if row.good == label], np.int64)
        for label in (True, False)
    )
    n_pairs = max(len(pos_ids), len(neg_ids)) if len(pos_ids) and len(neg_ids) else 0
    winners = [np.resize(pos_ids, n_pairs)] * pairs_per_doc
    losers = [
        np.resize(np.roll(neg_ids, shift), n_pairs) for shift in range(pairs_per_doc)
    ]
    pairs = pa.table(
        {"winner": np.concatenate(winners), "loser": np.concatenate(losers)}
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1e-3,
) -> Ranker:
    """Minimise the logistic loss on the feature differences of at most ``max_pairs`` ``winner``-``loser`` pairs.

    Features come from ``text`` only. Self-pairs and pairs with a null or unknown id are ignored,
    duplicate pairs count each time, and features are averaged over rows that share an id. Without pairs,
    all documents get the same strength. ``penalty`` is the L2 penalty on the weights of standardised features.
    """
    pairs = preferences.selectExpr("bigint(winner)", "bigint(loser)").filter(
        "winner <> loser"
    )
    pairs = pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    pair_ids = np.array([column.to_numpy() for column in pairs.columns])
    training_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(pair_ids)})
    )
    ids, features = _collect_features(
        join_by_doc_id(docs.select("doc_id", "text"), training_ids, "left_semi")
    )
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker()

    # Floor the scale so that a near-constant feature cannot dominate out-of-sample scores.
    scale = np.maximum(features.std(axis=0), 0.05)
    differences = (features[winners] - features[losers]) / scale
    weights = _fit_logistic(differences, np.ones(len(winners)), penalty) / scale
    slope, bias = _calibrate(features @ weights, winners, losers)
    return Ranker(tuple((slope * weights).tolist()), bias)


def rank_documents(
    docs: DataFrame,
    ranker: Ranker,
    drop_fraction: float | None = None,
    labels: DataFrame | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Score each ``text``, returning ``doc_id``, ``strength``, ``quantile``, ``score`` and a ``kept`` flag.

    ``quantile`` is the fraction of documents with equal or lower strength. Those with a quantile up to
    ``drop_fraction`` are rejected, so ties are never split. By default, that fraction minimises misclassification
    of these documents' ``labels``. If either class is missing, it is the fraction whose win probability is below
    ``min_score``, so nothing is dropped from a clean corpus. ``score`` increases with strength from 0 to 1 and
    equals ``min_score`` at the threshold.

    Each input row produces one output row, including null or duplicate ids. Null texts are scored as empty, and
    texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "strength": ranker.strengths(batch["text"])}
            )

    clipped_expr = f"greatest(least(strength, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
    strengths = materialize(
        normalize_documents(docs).mapInArrow(
            score_batches, "doc_id long, strength double"
        )
    )
    strengths = strengths.withColumn(
        "step", F.floor(F.expr(clipped_expr) * _BINS_PER_UNIT)
    )
    bins, counts, n_positive, n_negative = _build_histogram(strengths, labels)
    quantiles = np.cumsum(counts) / max(counts.sum(), 1)

    min_logit = math.log(min_score / (1 - min_score))
    if drop_fraction is None and n_positive.any() and n_negative.any():
        drop_fraction = quantiles[
            bins < _find_best_threshold(bins, n_positive, n_negative)
        ].max(initial=0)
    elif drop_fraction is None:
        drop_fraction = quantiles[bins + 1 <= min_logit * _BINS_PER_UNIT].max(initial=0)
    # Any threshold between the rejected and kept bins gives that quantile. If a side is empty, minimise the shift.
    lower_bound = (bins[quantiles <= drop_fraction] + 1.0).max(initial=-np.inf)
    upper_bound = (bins[quantiles > drop_fraction] - 1e-6).min(initial=np.inf)
    midpoint = (
        (lower_bound + upper_bound) / 2
        if np.isfinite([lower_bound, upper_bound]).all()
        else min_logit * _BINS_PER_UNIT
    )
    shift = min_logit - min(max(midpoint, lower_bound), upper_bound) / _BINS_PER_UNIT

    quantile_lookup = docs.sparkSession.createDataFrame(
        pa.table({"step": bins, "quantile": quantiles})
    )
    return (
        strengths.join(F.broadcast(quantile_lookup), "step")
        .withColumn("score", 1 / (1 + F.exp(-F.expr(clipped_expr) - float(shift))))
        .select(
            "doc_id",
            "strength",
            "quantile",
            "score",
            (F.col("score") >= min_score).alias("kept"),
        )
    )


def filter_by_rank(
    docs: DataFrame,
    ranker: Ranker,
    drop_fraction: float | None = None,
    labels: DataFrame | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows that ``rank_documents`` keeps, with all their columns.

    Rows with a null id are dropped, and rows that share an id are all dropped if any is rejected. Texts are
    never truncated, and empty input produces empty output.
    """
    rejected_ids = (
        rank_documents(docs, ranker, drop_fraction, labels, min_score)
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_by_doc_id(
        docs.filter("doc_id IS NOT NULL"), rejected_ids, "left_anti"
    ).select(docs["*"])


def _build_histogram(
    strengths: DataFrame, labels: DataFrame | None
) -> list[np.ndarray]:
    """Return the sorted non-empty bins with their counts of documents, positive labels and negative labels."""
    entries = strengths.selectExpr("step", "int(NULL) AS quality")
    if labels is not None:
        valid_labels = (
            labels.selectExpr("doc_id", "int(quality)")
            .filter("quality IN (0, 1)")
            .distinct()
        )
        entries = entries.union(
            strengths.join(valid_labels, "doc_id").select("step", "quality")
        )
    counts = (
        F.count_if(F.col("quality").eqNullSafe(quality)) for quality in (None, 1, 0)
    )
    return [
        column.to_numpy()
        for column in entries.groupBy("step")
        .agg(*counts)
        .toArrow()
        .sort_by("step")
        .columns
    ]


def _find_best_threshold(
    bins: np.ndarray, n_positive: np.ndarray, n_negative: np.ndarray
) -> float:
    """Return the threshold that misclassifies the fewest labels, at the midpoint of the widest optimal gap."""
    has_labels = n_positive + n_negative > 0
    edges = np.concatenate([[bins[0] - 1], bins[has_labels], [bins[-1] + 1]])
    errors = n_negative.sum() + np.concatenate(
        [[0], np.cumsum((n_positive - n_negative)[has_labels])]
    )
    best_gap = np.where(errors == errors.min(), np.diff(edges), 0).argmax()
    return (edges[best_gap] + edges[best_gap + 1]) / 2


def _collect_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and feature matrix of a bounded-size sample to the driver."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            yield pa.record_batch(
                [batch["doc_id"], *extract_text_features(batch["text"]).T],
                ["doc_id", *FEATURE_NAMES],
            )

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURE_NAMES)])
    table = (
        normalize_documents(sample)
        .mapInArrow(featurize, schema)
        .groupBy("doc_id")
        .avg(*FEATURE_NAMES)
        .toArrow()
    )
    ids, *features = (column.to_numpy() for column in table.sort_by("doc_id").columns)
    return ids, np.column_stack(features)


def _calibrate(
    strengths: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and bias that map relative strengths to log odds of winning (Platt scaling; Platt, 1999)."""
    wins, losses = (
        np.bincount(indices, minlength=len(strengths)) for indices in (winners, losers)
    )
    has_pairs = wins + losses > 0
    win_rate, strengths = (
        wins[has_pairs] / (wins + losses)[has_pairs],
        strengths[has_pairs],
    )
    targets = win_rate * (win_rate.sum() + 1) / (win_rate.sum() + 2) + (
        1 - win_rate
    ) / ((1 - win_rate).sum() + 2)
    inputs = np.column_stack([strengths - strengths.mean(), np.ones(len(win_rate))])
    slope, intercept = _fit_logistic(inputs, targets, penalty=1e-9)
    return float(slope), float(intercept - slope * strengths.mean())


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus an L2 penalty using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits)
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -(inputs @ weights)))
        gradient = inputs.T @ (probs - targets) / len(targets) + penalty * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs / len(
            targets
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if gradient @ step < 1e-12:
            return weights
