"""Quality rules as a decision list: fixed base rules, then threshold rules learnt by sequential covering.

Each rule is grown by FOIL gain on two thirds of the examples not covered by earlier rules, and pruned
on the remaining third (Fürnkranz and Widmer, ICML 1994; Cohen, ICML 1995). All counts are aggregated
in Spark. The list compiles to a single SQL ``CASE`` expression that is easy to read, edit and store.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.llm.selection import join_by_doc_id, sample_labels
from railweave.llm.text_statistics import text_statistics
from railweave.storage.workspace import materialize, scratch_space

# Candidate features, as SQL expressions over ``text_statistics``. Ties go to the earlier feature.
FEATURES = (
    "n_symbols / greatest(n_words, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_distinct_words / greatest(n_words, 1)",
    "n_digits / greatest(word_chars, 1)",
    "n_marks / greatest(n_words, 1)",
    "word_chars / greatest(n_words, 1)",
    "n_words / greatest(n_lines, 1)",
    "n_words",
)

BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Feature values are binned on a log scale. Bins are about 4% wide, and 0.0004 wide near zero.
_BINS_PER_LOG_UNIT = 25
_LINEAR_SCALE_THRESHOLD = 0.01


class Condition(NamedTuple):
    """A threshold comparison on one of the ``FEATURES``."""

    feature: str
    comparison: str
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold!r}D"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()
    base_rule: str = BASE_RULE

    def sql(self) -> str:
        """Return a SQL expression for the first matching rule's index: 0 for the base rule, null if none matches."""
        predicates = [self.base_rule, *map(_rule_to_sql, self.rules)]
        return "\n".join(
            [
                "CASE",
                *(
                    f"  WHEN {predicate} THEN {i}"
                    for i, predicate in enumerate(predicates)
                ),
                "END",
            ]
        )


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_conditions: int = 3,
    min_support: int = 2,
    base_rule: str = BASE_RULE,
) -> DecisionList:
    """Learn rules to reject documents that pass the base rule but have a ``labels.quality`` of 0.

    Reads at most ``max_labels`` labelled documents. Training stops when the next rule would not reject at
    least ``min_support`` bad examples and twice as many bad as good ones. Rules made redundant by later
    rules are dropped. Returns an empty decision list if there are no labels.
    """
    with scratch_space():
        labelled = join_by_doc_id(
            docs.select("doc_id", "text"),
            materialize(sample_labels(labels, max_labels)),
        )
        for_pruning = F.expr("pmod(hash(doc_id), 3) = 0 AS for_pruning")
        examples = materialize(
            labelled.select("good", for_pruning, _statistics_columns("text"))
        )
        # The sample is small, so coalesce it to run each of the many aggregations below as one task with no shuffle.
        passing = materialize(
            examples.filter(f"NOT ({base_rule})").coalesce(1)
        ).coalesce(1)
        remaining, rules = passing, []
        while rule := _prune_rule(
            _grow_rule(remaining.filter("NOT for_pruning"), max_conditions),
            remaining,
            min_support,
        ):
            rules.append(rule)
            remaining = remaining.filter(f"NOT ({_rule_to_sql(rule)})")
        return DecisionList(
            _drop_redundant_rules(rules, passing, min_support), base_rule
        )


def evaluate_rules(docs: DataFrame, decision_list: DecisionList) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` of ``text``, ``base_failed``, the rejecting ``rule`` and ``kept``.

    Produces one row per input row, including rows with null or duplicate ids. Null or empty text has no
    words and fails the default base rule. Runs in O(n log n) time for a text of n words. Other columns
    are ignored, and empty input produces an empty DataFrame.
    """
    return docs.select("doc_id", _statistics_columns("text")).selectExpr(
        "*",
        f"{decision_list.base_rule} AS base_failed",
        f"{decision_list.sql()} AS rule",
        f"{decision_list.sql()} IS NULL AS kept",
    )


def filter_by_rules(docs: DataFrame, decision_list: DecisionList) -> DataFrame:
    """Return the rows whose ``text`` is not rejected by any rule, preserving all columns. Does not shuffle."""
    with_stats = docs.select(F.struct("*").alias("row"), _statistics_columns("text"))
    return with_stats.filter(f"{decision_list.sql()} IS NULL").select("row.*")


def _statistics_columns(column: str) -> Column:
    """Expand text statistics into columns. A generator stops the optimiser from inlining them in every condition."""
    return F.inline(F.array(text_statistics(F.col(column).cast("string"))))


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule) or "true"


def _grow_rule(examples: DataFrame, max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and (
        condition := _find_best_condition(examples.filter(_rule_to_sql(rule)))
    ):
        rule += (condition,)
    return rule


def _find_best_condition(examples: DataFrame) -> Condition | None:
    """Find the condition with the highest FOIL gain, placing its threshold midway between two non-empty bins."""
    bins = (
        F.floor(_BINS_PER_LOG_UNIT * F.log1p(F.expr(feature) / _LINEAR_SCALE_THRESHOLD))
        for feature in FEATURES
    )
    counts = (
        examples.select("good", F.posexplode(F.array(*bins)))
        .groupBy("pos", "col", "good")
        .count()
    )
    histograms = [defaultdict(Counter) for _ in FEATURES]
    for feature, bin_index, good, count in counts.collect():
        histograms[feature][bin_index][good] = count

    best, best_gain = None, 1e-9
    for feature, histogram in zip(FEATURES, histograms):
        total = sum(histogram.values(), Counter())
        below = Counter()
        for lower, upper in pairwise(sorted(histogram)):
            below += histogram[lower]
            for comparison, covered in ((">=", total - below), ("<", below)):
                if (gain := _foil_gain(covered, total)) > best_gain:
                    threshold = float(
                        f"{(_bin_lower_bound(lower + 1) + _bin_lower_bound(upper)) / 2:.4g}"
                    )
                    best = Condition(feature, comparison, threshold)
                    best_gain = gain
    return best


def _bin_lower_bound(bin_index: int) -> float:
    return _LINEAR_SCALE_THRESHOLD * math.expm1(bin_index / _BINS_PER_LOG_UNIT)


def _foil_gain(covered: Counter, baseline: Counter) -> float:
    n_bad = covered[False]
    return n_bad and n_bad * math.log2(
        n_bad / covered.total() * baseline.total() / baseline[False]
    )


def _prune_rule(rule: Rule, examples: DataFrame, min_support: int) -> Rule:
    """Return the most precise rule prefix on the pruning set, or ``()`` if its support or precision is too low."""
    if not rule:
        return ()
    prefixes = [rule[:length] for length in range(len(rule), 0, -1)]
    counts = (
        examples.select(
            "good",
            "for_pruning",
            F.posexplode(F.array(*map(F.expr, map(_rule_to_sql, prefixes)))),
        )
        .filter("col")
        .groupBy("pos", "for_pruning", "good")
        .count()
    )
    covered = Counter(
        {
            (prefix, pruning, good): count
            for prefix, pruning, good, count in counts.collect()
        }
    )

    def smoothed_precision(prefix: int) -> float:
        n_bad = covered[prefix, True, False]
        n_good = covered[prefix, True, True]
        return (n_bad + 1) / (n_bad + n_good + 2)

    best = max(range(len(prefixes)), key=smoothed_precision)
    n_bad, n_good = (
        covered[best, True, good] + covered[best, False, good] for good in (False, True)
    )
    return (
        prefixes[best]
        if smoothed_precision(best) >= 0.5
        and _meets_support_and_precision(n_bad, n_good, min_support)
        else ()
    )


def _drop_redundant_rules(
    rules: list[Rule], examples: DataFrame, min_support: int
) -> tuple[Rule, ...]:
    """Drop rules one at a time if they lack support or precision on the examples that only they reject."""
    if len(rules) < 2:
        return tuple(rules)
    counts = (
        examples.groupBy(F.array(*map(F.expr, map(_rule_to_sql, rules))), "good")
        .count()
        .collect()
    )
    retained_indices = list(range(len(rules)))
    for rule_index in range(len(rules)):
        exclusive_counts = Counter()
        for matches, good, count in counts:
            if [i for i in retained_indices if matches[i]] == [rule_index]:
                exclusive_counts[good] += count
        if not _meets_support_and_precision(
            exclusive_counts[False], exclusive_counts[True], min_support
        ):
            retained_indices.remove(rule_index)
    return tuple(rules[rule_index] for rule_index in retained_indices)


def _meets_support_and_precision(n_bad: int, n_good: int, min_support: int) -> bool:
    return n_bad >= max(min_support, 2 * n_good, 1)
