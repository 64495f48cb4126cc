"""Allow or block URLs using explicit rules, falling back to host reputation.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior centred on
the rate of its registered domain; domains shrink towards their public suffix, and suffixes towards the corpus.
The prior strength at each level is estimated from the variance between its groups (Kleinman,
JASA 68, 1973). A host is blocked only when its posterior lower bound exceeds the threshold, so a few
bad pages do not block it, and an unseen host inherits its domain's reputation. Uses only native Spark SQL.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.llm.selection import create_literal_table
from railweave.parallel import join_salted
from railweave.storage.workspace import materialize, release_tables

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.nz",
    "co.za",
    "com.pl",
    "edu.pl",
    "gov.pl",
    "org.pl",
    "blogspot.com",
    "github.io",
    "wordpress.com",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Prior strength in pages: the default when a level has too few groups to estimate it, and bounds on estimates.
_DEFAULT_PRIOR_STRENGTH = 10.0
_PRIOR_STRENGTH_RANGE = (1.0, 200.0)


@dataclass(frozen=True)
class BlockThreshold:
    """A host is blocked if, with this ``confidence``, more than ``max_bad_share`` of its pages are bad."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: tuple[str, ...] = COMPOUND_SUFFIXES


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Parse rules such as ``example.org/drafts/`` into a DataFrame of ``host``, ``path`` and ``verdict``."""
    rules_by_verdict = {"allow": allow, "block": block}
    parsed_rules = [
        (rule.partition("/"), verdict)
        for verdict, rules in rules_by_verdict.items()
        for rule in rules
    ]
    rows = (
        {"host": host, "path": slash + rest, "verdict": verdict}
        for (host, slash, rest), verdict in parsed_rules
    )
    return create_literal_table(
        spark, rows, "host: string, path: string, verdict: string"
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    threshold: BlockThreshold = BlockThreshold(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` (or null), ``verdict`` and host reputation.

    ``outcomes`` has a ``url`` and a ``bad`` flag. ``rules`` has the schema of ``build_url_rules`` and can be
    any size. A rule matches its host and all subdomains by path prefix. The longest match takes precedence,
    with ties broken by the longer host and then in favour of ``block``. Incomplete rules are ignored.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``. Both
    are empty if the URL is null or lacks ``://``. The output has one row per input page, including null or
    duplicate ids, so empty input gives empty output. URLs can be any length, and other columns are ignored.
    """
    parsed_pages = pages.select(
        "page_id", _extract_host("url"), _extract_url_part("url", 2).alias("path")
    )
    reputation = compute_host_reputation(pages, outcomes, threshold)
    rules = materialize(_normalize_rules(rules))
    hosts = materialize(_with_rule_probes(reputation, rules))
    release_tables(reputation)
    scored_pages = join_salted(
        parsed_pages, hosts, ["host"], "page_id, path", "n_pages"
    )
    scored_pages = materialize(
        scored_pages.withColumn("row_key", F.monotonically_increasing_id())
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > threshold.max_bad_share, "block"
    ).otherwise("allow")
    return (
        scored_pages.join(_match_longest_rules(scored_pages, rules), "row_key", "left")
        .withColumn("verdict", F.coalesce("verdict", reputation_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "domain",
            "bad_share",
            "bad_share_bound",
        )
    )


def compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, threshold: BlockThreshold = BlockThreshold()
) -> DataFrame:
    """Materialize the ``domain``, ``n_pages`` and posterior bad-page rate of each ``host`` in ``pages``.

    ``bad_share`` is the mean and ``bad_share_bound`` the lower bound at the threshold's confidence. Null
    outcomes are ignored and duplicates each count. With no outcomes, every host has a mean of 0.5.
    """
    observations = outcomes.select(
        _extract_host("url"), F.col("bad").cast("int"), F.lit(0).alias("listed")
    )
    hosts = materialize(
        observations.unionByName(
            pages.select(
                _extract_host("url"), F.lit(None).alias("bad"), F.lit(1).alias("listed")
            )
        )
        .groupBy("host")
        .agg(
            F.count("bad").alias("n"),
            F.expr("count_if(bad = 1) AS n_bad"),
            F.sum("listed").alias("n_pages"),
        )
        .transform(_with_domain, threshold.suffixes)
    )
    n_bad, n = hosts.selectExpr(
        "coalesce(sum(n_bad), 0)", "coalesce(sum(n), 0)"
    ).first()
    corpus_prior = [
        "'' AS parent",
        f"{n_bad} + 0.5D AS parent_a",
        f"{n - n_bad} + 0.5D AS parent_b",
    ]
    posterior = _with_beta_posterior(
        _aggregate_host_counts(hosts, "suffix").selectExpr("*", *corpus_prior)
    )
    for parent_level, level in (("suffix", "domain"), ("domain", "host")):
        parents = posterior.selectExpr(
            f"{parent_level} AS parent",
            "a AS parent_a",
            "b AS parent_b",
            "n_hosts AS n_below",
        )
        group_counts = _aggregate_host_counts(hosts, parent_level, level).withColumn(
            "parent", F.col(parent_level)
        )
        posterior = _with_beta_posterior(
            join_salted(group_counts, parents, ["parent"], level, "n_below")
        )
    release_tables(hosts)
    lower_bound = _beta_lower_bound(F.col("a"), F.col("b"), threshold.confidence).alias(
        "bad_share_bound"
    )
    page_hosts = posterior.filter("n_pages > 0")
    return materialize(
        page_hosts.select(
            "host", "domain", "n_pages", F.expr("a / (a + b) AS bad_share"), lower_bound
        )
    )


def _extract_host(url_col: str) -> Column:
    return _lower_ascii(_extract_url_part(url_col, 1)).alias("host")


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL_PATTERN, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _with_domain(hosts: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    """Add the longest public ``suffix`` and the registered ``domain``. An IP address is its own domain."""
    n_labels = F.lit(1)
    for size in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = F.when(
            F.substring_index("name", ".", -size).isin(*suffixes), size
        ).otherwise(n_labels)
    hostname = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    return (
        hosts.withColumn("name", hostname)
        .withColumns(
            {"n_labels": n_labels, "is_address": F.col("name").rlike(r"^[\d.]*$|^\[")}
        )
        .selectExpr(
            *hosts.columns,
            "if(is_address, '', substring_index(name, '.', -n_labels)) AS suffix",
            "if(is_address, name, substring_index(name, '.', -n_labels - 1)) AS domain",
        )
    )


def _aggregate_host_counts(hosts: DataFrame, *group_cols: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n", "n_bad", "n_pages"))
    return hosts.groupBy(*group_cols).agg(*sums, F.count("*").alias("n_hosts"))


def _with_beta_posterior(group_counts: DataFrame) -> DataFrame:
    """Add each group's posterior Beta(``a``, ``b``), given its own counts and its parent's posterior.

    The prior is centred on the parent's posterior, excluding the group's own pages to avoid double counting.
    Its variance is the between-group variance plus the parent's, so a parent with little data has little weight.
    """
    group_counts = materialize(group_counts)
    strength = _estimate_prior_strength(group_counts)
    weight = f"{strength}D / ({strength}D + parent_a + parent_b - n + 1)"
    a = f"{weight} * (parent_a - n_bad) + n_bad AS a"
    b = f"{weight} * (parent_b - n + n_bad) + n - n_bad AS b"
    return group_counts.selectExpr("*", a, b)


def _estimate_prior_strength(group_counts: DataFrame) -> float:
    """Estimate the beta prior's a + b from overdispersion among sibling groups, using the method of moments."""
    overdispersion, normalizer = (
        group_counts.filter("n > 0")
        .groupBy("parent")
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(n) AS total"),
            F.expr("sum(n_bad) / sum(n) AS share"),
            F.expr("sum(pow(n_bad, 2) / n) AS squares"),
            F.expr("sum(pow(n, 2)) / sum(n) AS typical"),
        )
        .filter("freedom > 0")
        .selectExpr(
            "sum(squares - total * share * share - freedom * share * (1 - share))",
            "sum(share * (1 - share) * (total - typical - freedom))",
        )
        .first()
    )
    if normalizer is None or normalizer < 1e-9:
        return _DEFAULT_PRIOR_STRENGTH
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    return (
        min(max(normalizer / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )


def _beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return a lower quantile of Beta(a, b) using Paulson's cube-root approximation, or 0 where a < 1."""
    z = NormalDist().inv_cdf(confidence)
    b = F.greatest(b, F.lit(1.0))
    u, v = 1 / (9 * a), 1 / (9 * b)
    spread = F.sqrt(u * (1 - v) ** 2 + v * (1 - u) ** 2 - z * z * u * v)
    ratio = (((1 - u) ** 2 - z * z * u) / ((1 - u) * (1 - v) + z * spread)) ** 3
    return F.when(
        (a >= 1) & ((1 - u) ** 2 > z * z * u), a * ratio / (a * ratio + b)
    ).otherwise(0.0)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(
            "host IS NOT NULL AND path IS NOT NULL AND verdict IN ('allow', 'block')"
        )
        .groupBy(
            _lower_ascii(F.col("host")).alias("rule_host"),
            F.col("path").alias("rule_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _with_rule_probes(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``probes``: the distinct (rule host, path length) pairs of rules for each host or its parent domains."""
    max_labels = (
        rules.selectExpr(r"max(regexp_count(rule_host, r'\.')) + 1").first()[0] or 1
    )
    path_lengths = rules.selectExpr(
        "rule_host", "length(rule_path) AS path_length"
    ).distinct()
    suffixes_sql = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    probes = (
        join_salted(
            hosts.selectExpr("host", f"explode({suffixes_sql}) AS rule_host"),
            path_lengths,
            ["rule_host"],
            "host",
        )
        .groupBy("host")
        .agg(F.collect_list(F.struct("rule_host", "path_length")).alias("probes"))
    )
    return hosts.join(probes, "host", "left")


def _match_longest_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each page's longest matching rule. An equi-join on path prefixes avoids scanning all of a host's rules."""
    prefixes = pages.select("row_key", "path", F.inline("probes")).selectExpr(
        "row_key", "rule_host", "left(path, path_length) AS rule_path"
    )
    precedence = "(length(rule_host) + length(rule_path), length(rule_host))"
    return (
        join_salted(prefixes, rules, ["rule_host", "rule_path"], "row_key")
        .groupBy("row_key")
        .agg(
            F.expr(
                f"max_by((rule_host || rule_path AS rule, verdict), {precedence}) AS winner"
            )
        )
        .select("row_key", "winner.*")
    )
