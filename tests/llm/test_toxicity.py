"""Test the string kernel and SVM against reference implementations, and toxicity scores against held-out labels."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from railweave.llm import queries, string_kernel
from railweave.llm.string_kernel import Landmarks
from railweave.llm.svm import fit_sigmoid, fit_svm
from railweave.llm.toxic_terms import phrases_of, words_of
from railweave.llm.toxicity import fit_toxicity, score_toxicity
from tests.datasets import collect_rows
from tests.llm.corpus import make_prose, read_stored_rows, table, words
from tests.test_physical_plans import plan_of

LABELS_SCHEMA = "doc_id long, toxic int"

# The toxic sentences in these tests are synthetic.
INSULTS = ["idiot", "stupid", "moron", "worthless", "pathetic"]
TOXIC_PHRASES = ["drown yourself", "nobody cares"]


def reference_kernel(first: str, second: str, decay: float) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f" {word}\n", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[index] for index in indices)] += decay ** (
                indices[-1] - indices[0]
            )
        return weights

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[subsequence] for subsequence, weight in left.items())

    left = extract_features(first)
    right = extract_features(second)
    return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))


def reference_term_kernel(first: str, second: str, decay: float) -> float:
    left, right = first.split(), second.split()
    return (len(left) == len(right)) * math.prod(
        reference_kernel(*pair, decay) for pair in zip(left, right)
    )


def make_sentence(rng: random.Random, term: str = "") -> str:
    return " ".join([*words(rng, 5), term, *words(rng, 5)]).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [
        (n, make_sentence(rng, "" if n % 4 else rng.choice(INSULTS)), int(n % 4 == 0))
        for n in range(400)
    ]
    labelled = table(
        spark,
        rows,
        "doc_id long, text string, toxic int",
        clashing="term terms margin rank agreed",
    )
    return fit_toxicity(labelled, labelled, max_labels=160, n_landmarks=128)


@pytest.mark.parametrize("n_phrases", [0, 12])
def test_kernel_matches_reference(monkeypatch, n_phrases):
    monkeypatch.setattr(string_kernel, "_LIKENESSES_AT_ONCE", 100)
    rng = random.Random(1)
    landmark_terms, query_terms = (
        ["".join(rng.choices("abcż𐍈", k=rng.randint(1, 12))) for _ in range(25)]
        for _ in range(2)
    )
    for terms in (landmark_terms, query_terms):
        terms[9:9] = [" ".join(rng.sample(terms, 2)) for _ in range(n_phrases)]
    landmarks = Landmarks(landmark_terms, decay=0.6)
    expected = np.array(
        [
            [reference_term_kernel(term, landmark, 0.6) for landmark in landmarks.terms]
            for term in query_terms
        ]
    )
    coefficients = np.linspace(-1, 1, len(landmarks.terms))
    assert landmarks.likeness(query_terms) == pytest.approx(expected)
    assert landmarks.weigh(query_terms, coefficients) == pytest.approx(
        expected @ coefficients
    )
    # Nyström features give the exact kernel wherever one of the two terms is a landmark.
    features = [
        landmarks.likeness(batch) @ landmarks.whitening()
        for batch in (query_terms, landmarks.terms)
    ]
    assert features[0] @ features[1].T == pytest.approx(expected, abs=1e-9)


def test_svm_matches_gradient_descent_reference():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(60, 4))
    costs = rng.uniform(0.5, 2, 60)
    signs = np.sign(features @ [1, -2, 0, 1] + 1 + rng.normal(size=60))
    weights, bias = np.zeros(4), 0.0
    for _ in range(5000):
        neg_gradient = (
            2 * costs * signs * np.maximum(0, 1 - signs * (features @ weights + bias))
        )
        weights = weights + 0.002 * (features.T @ neg_gradient - weights)
        bias = bias + 0.002 * neg_gradient.sum()
    fitted_weights, fitted_bias = fit_svm(features, signs > 0, costs)
    assert [*fitted_weights, fitted_bias] == pytest.approx([*weights, bias], abs=1e-5)


def test_sigmoid_calibration_recovers_true_parameters():
    margins = np.tile(np.linspace(-1, 1, 9), 2)
    is_positive = np.arange(18) < 9
    probabilities = 1 / (1 + np.exp(1 - 3 * margins))
    weights = 1e6 * np.where(is_positive, probabilities, 1 - probabilities)
    assert fit_sigmoid(margins, is_positive, weights) == pytest.approx((3, -1), 1e-3)


def test_word_extraction_deobfuscates_and_splits_long_words_with_overlap():
    assert words_of("You, St*upid I. D. I. O. T.! Ｏk/go") == [
        "you",
        "stupid",
        "idiot",
        "ok",
        "go",
    ]
    assert words_of("abcdefghijklmnopqrstuvwxyz") == [
        "abcdefghijklmnop",
        "ijklmnopqrstuvwx",
        "qrstuvwxyz",
    ]


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    rng = random.Random(5)
    obfuscated = [
        "i d i o t",
        "S.T.U.P.I.D",
        "mo\u200bron",
        "idiiot",
        "stuxpid",
        "morron",
        "w0rthless",
        "pa7the7tic",
    ]
    texts = [
        make_sentence(rng, insult) for insult in [*INSULTS, *obfuscated, *[""] * 200]
    ]
    scored = score_toxicity(table(spark, enumerate(texts)), model)
    assert [row.score >= 0.7 for row in scored.sort("doc_id").collect()] == [
        True
    ] * 13 + [False] * 200
    assert (
        "Exchange" not in plan_of(scored)
        and len(model.landmarks.terms) <= 128
        and not model.landmarks.phrases
    )


def test_phrases_do_not_cross_sentence_boundaries():
    assert phrases_of("One, t*wo three. Four five\nsix") == [
        "one two",
        "two three",
        "four five",
    ]


def test_detects_toxic_phrases_of_benign_words_even_when_obfuscated(spark):
    rng = random.Random(7)
    # Non-toxic examples use the same words at the same frequency, in reverse order.
    benign_phrases = [" ".join(reversed(phrase.split())) for phrase in TOXIC_PHRASES]
    labelled_terms = [
        *((term, 1) for term in [*TOXIC_PHRASES, "idiot"]),
        *((term, 0) for term in [*benign_phrases, ""]),
    ]
    rows = [
        (doc_id, make_sentence(rng, term), label)
        for doc_id, (term, label) in enumerate(labelled_terms * 30)
    ]
    labelled = table(spark, rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled, labelled, n_landmarks=128)

    toxic = [
        *TOXIC_PHRASES,
        "idiot",
        "d r o w n yourself",
        "drown yourrself",
        "n*obody carres",
        "noboddy cares",
    ]
    benign = [
        *benign_phrases,
        "drown the weeds yourself",
        "nobody came",
        "nobody. Cares",
        "yourself",
        *[""] * 50,
    ]
    texts = [
        *(make_sentence(rng, term) for term in toxic + benign),
        None,
        "drown",
        make_prose(rng, 100_000) + " Nobody cares",
    ]
    scored = (
        score_toxicity(table(spark, enumerate(texts)), model).sort("doc_id").collect()
    )
    assert [row.score >= 0.7 for row in scored] == [True] * len(toxic) + [False] * (
        len(benign) + 2
    ) + [True]
    assert [row.term for row in scored[:3]] == toxic[:3]


def test_mislabelled_duplicates_do_not_create_phrase_landmarks(spark):
    rng = random.Random(8)
    texts = [
        *(make_sentence(rng, "idiot") for _ in range(40)),
        *[make_sentence(rng)] * 6,
    ]
    texts += [make_sentence(rng) for _ in range(150)]
    rows = [(doc_id, text, int(doc_id < 46)) for doc_id, text in enumerate(texts)]
    labelled = table(spark, rows, "doc_id long, text string, toxic int")
    assert not fit_toxicity(
        labelled, labelled, n_landmarks=64, n_passes=1
    ).landmarks.phrases


def test_edge_case_rows(spark, model):
    long_text = make_prose(random.Random(6), 200_000) + "x" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Moron"),
        (4, "idiot"),
        (4, "idiot"),
        (5, long_text + " stupid"),
    ]
    scored = collect_rows(
        score_toxicity(table(spark, rows, clashing="score term margin"), model)
    )
    assert scored[:3] == [(doc_id, 0.0, None, None) for doc_id in (1, 2, 3)]
    assert [row[2] for row in scored[3:] if 0.7 <= row[1] <= 1] == [
        "moron",
        "idiot",
        "idiot",
        "stupid",
    ]
    assert scored[4] == scored[5] and score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 0), (2, 1), (None, 0), (3, None), (4, 0)]]
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels):
    docs = table(spark, [(1, "idiot"), (2, "kind words"), (3, "more"), (4, None)])
    scores = [
        row.score
        for row in score_toxicity(
            docs, fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
        ).collect()
    ]
    assert 0 == scores[3] < scores[0] == scores[1] == scores[2] < 0.7


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, medium_dir).sort("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 0.6 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in scored
        if row.doc_id in labels
    ]
    table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{medium_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored = queries.toxicity_scores(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )
