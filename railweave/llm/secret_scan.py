"""Incremental credential scanning across all file versions, using a ledger to avoid rescanning the same content.

Texts are content-addressed by SHA-256, and rules are versioned by a digest of their definition. The ledger
records every scanned (blob, rule) pair, including those with no findings. Each run scans only the pairs
missing from the ledger, so new file versions and new or changed rules do not trigger a full rescan. The
ledger stores offsets, never the secrets themselves. Implemented entirely in native Spark SQL.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railweave.llm.blob_ledger import BlobLedger
from railweave.llm.selection import join_by_doc_id, bloom_semi_join, bloom_anti_join
from railweave.parallel import join_salted
from railweave.storage.workspace import materialize, scratch_space

_TEXT_EXPR = "coalesce(string(text), '')"
_BLOB_ID_EXPR = f"unhex(sha2({_TEXT_EXPR}, 256)) AS blob_id"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost, non-overlapping matches are reported as findings.

    A match counts only if ``group`` has at least ``min_length`` characters. The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule definition, which changes whenever the rule changes."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Well-known credential formats: PEM keys, prefixed service tokens, JSON Web Tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s*+(?:Proc-Type|DEK-Info|Version|Comment): .*+)*+"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]+-----|(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{32,}+)++)",
    ),
    SecretRule(
        "service_token",
        r"(?=[gxsA])\b(?:gh[pousr]_|github_pat_|glpat-|xox[abpr]-|sk_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{4,}+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# Long numbers and commit hashes are worth reporting, but a hex string is redacted only if it follows a secret keyword.
_SECRET_KEYWORD_LOOKBEHIND = (
    r"(?<=(?i:key|token|secret|passw|credential|bearer|authoriz).{1,32})"
)
REDACTION_RULES = (
    *(rule for rule in DEFAULT_RULES if rule.kind != "hex"),
    SecretRule(
        "named_hex",
        rf"[0-9a-f](?=[0-9a-f]{{15}})(?<![0-9a-f]{{2}}){_SECRET_KEYWORD_LOOKBEHIND}[0-9a-f]++",
    ),
)

# Seeking to a character offset scans from the start of the string, so long texts are split into chunks of this size.
_CHUNK_CHARS = 512


def scan_for_secrets(
    versions: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and return each row's ``doc_id``, ``blob_id`` (the hash of its full ``text``) and ``spans``.

    A ``doc_id`` identifies one version of one path. Spans have a ``kind``, ``start`` and exclusive ``end``
    in code points, and are sorted by start, then by rule. Spans from different rules may overlap. Null text
    is treated as the empty blob. Produces one row per input row, even for null or duplicate ids, so empty
    input produces no rows. Texts are scanned in full regardless of length, and other columns are ignored.
    """
    paths = materialize(versions.selectExpr("doc_id", _BLOB_ID_EXPR))
    findings = _materialize_findings(versions, paths, ledger, rules)
    return join_salted(paths, findings, ["blob_id"], "doc_id", how="left").selectExpr(
        "doc_id", "lower(hex(blob_id)) AS blob_id", "coalesce(spans, array()) AS spans"
    )


def redact_secrets(
    docs: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = REDACTION_RULES,
    mark: str = "[REDACTED]",
) -> DataFrame:
    """Replace each range of ``text`` covered by findings with ``mark``, preserving all rows and columns.

    Null texts stay null. Findings are joined by content hash, so null and duplicate ids are safe. Memory use
    is a small multiple of the text size at any length. Empty input produces an empty DataFrame.
    """
    paths = materialize(docs.selectExpr("doc_id", _BLOB_ID_EXPR))
    findings = _materialize_findings(docs, paths, ledger, rules)
    flagged_ids = join_salted(paths, findings, ["blob_id"], "doc_id").selectExpr(
        "xxhash64(doc_id) AS doc_id"
    )
    # Join spans only to rows whose id has a finding. All other rows pass through unchanged.
    rows = docs.selectExpr(
        "struct(*) AS row", _BLOB_ID_EXPR, "xxhash64(doc_id) AS doc_id"
    )
    flagged_ids = materialize(flagged_ids)
    with_spans = join_salted(
        join_by_doc_id(rows, flagged_ids, "left_semi"),
        findings,
        ["blob_id"],
        "doc_id",
        "n_paths",
        "left",
    )
    redacted_text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _redact_spans("row.text", "spans", mark)
    )
    redacted = with_spans.select(
        F.inline(F.array(F.col("row").withField("text", redacted_text)))
    )
    return (
        join_by_doc_id(rows, flagged_ids, "left_anti").select("row.*").union(redacted)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _materialize_findings(
    versions: DataFrame,
    paths: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Update the ledger and materialize the ``spans`` and ``n_paths`` of each blob in ``paths`` that has findings."""
    rules = list(dict.fromkeys(rules))
    rule_versions = F.lit([rule.version for rule in rules])
    blobs = materialize(
        paths.groupBy("blob_id").agg(
            F.count("*").alias("n_paths"), F.min("doc_id").alias("doc_id")
        )
    )
    with scratch_space():
        _update_ledger(versions.select("doc_id", "text"), paths, blobs, ledger, rules)

    kinds = F.lit([rule.kind for rule in rules])
    sorted_spans = "sort_array(collect_set((start, rule, end, kind)))"
    return materialize(
        ledger.findings()
        .withColumn(
            "rule", F.array_position(rule_versions, F.col("rule_version")).cast("int")
        )
        .filter("rule > 0")
        .withColumn("kind", F.element_at(kinds, F.col("rule")))
        .groupBy("blob_id")
        .agg(
            F.expr(
                f"transform({sorted_spans}, span -> struct(span.kind, span.start, span.end)) AS spans"
            )
        )
        .join(blobs.drop("doc_id"), "blob_id")
    )


def _update_ledger(
    versions: DataFrame,
    paths: DataFrame,
    blobs: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule],
) -> None:
    """Scan each blob with the rules not yet applied to it, shuffling as little text as possible.

    If few blobs need scanning, the other texts are filtered out before the shuffle. If most do, as on a first run
    or after adding a rule, single-path blobs with the most common set of pending rules are scanned map-side.
    """
    scanned = ledger.blobs().drop("spans")
    n_blobs = blobs.count()
    if scanned.count() > 2 * n_blobs:
        scanned = bloom_semi_join(scanned, blobs, "blob_id")
    applied_rules = scanned.groupBy("blob_id").agg(
        F.flatten(F.collect_list("rule_versions")).alias("seen")
    )
    pending_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.expr("coalesce(seen, array())")
    )
    pending_blobs = materialize(
        blobs.join(applied_rules, "blob_id", "left")
        .withColumn("unseen", pending_rules)
        .filter("size(unseen) > 0")
        .drop("seen")
    )
    n_pending = pending_blobs.count()
    if not n_pending:
        return
    if 2 * n_pending < n_blobs:
        texts = _with_texts(
            pending_blobs, bloom_semi_join(versions, pending_blobs, "doc_id")
        )
    else:
        common_rules = F.lit(
            pending_blobs.groupBy("unseen")
            .count()
            .orderBy(F.desc("count"), "unseen")
            .first()
            .unseen
        )
        map_side_blobs = pending_blobs.filter(
            (F.col("n_paths") == 1) & (F.col("unseen") == common_rules)
        )
        remaining_ids = materialize(
            paths.join(map_side_blobs, "blob_id", "left_anti").select("doc_id")
        )
        map_side_texts = bloom_anti_join(versions, remaining_ids, "doc_id").selectExpr(
            _BLOB_ID_EXPR, f"{_TEXT_EXPR} AS text"
        )
        joined = _with_texts(
            pending_blobs, bloom_semi_join(versions, remaining_ids, "doc_id")
        )
        texts = map_side_texts.withColumn("unseen", common_rules).unionByName(
            joined.select("blob_id", "text", "unseen")
        )
    ledger.append(_scan(texts, rules))


def _with_texts(due: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each pending blob to the text at its first path. Its other paths do not match, which avoids hot keys."""
    doc_id_hash = F.xxhash64("doc_id")
    texts = versions.selectExpr(
        "doc_id", _BLOB_ID_EXPR, f"{_TEXT_EXPR} AS text"
    ).withColumn("doc_id", doc_id_hash)
    return due.withColumn("doc_id", doc_id_hash).join(texts, ["doc_id", "blob_id"])


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build one ledger row per blob from its ``unseen`` rules. Offsets are a running sum of gaps and match widths."""
    scans = (
        F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.when(
                F.array_contains("unseen", rule.version),
                _find_matches(F.col("text"), rule),
            ).alias("matches"),
        )
        for rule in rules
    )
    spans = "collect_list(if(hit.passes, (rule_version, end - hit.width AS start, end), NULL)) AS spans"
    return (
        blobs.select(
            "blob_id",
            F.col("unseen").alias("rule_versions"),
            F.array(*scans).alias("scans"),
        )
        .dropDuplicates(["blob_id"])
        .selectExpr(
            "blob_id",
            "rule_versions",
            "inline_outer(filter(scans, scan -> scan.matches IS NOT NULL))",
        )
        .selectExpr(
            "blob_id",
            "rule_versions",
            "rule_version",
            "posexplode_outer(matches) AS (number, hit)",
        )
        .withColumn(
            "end",
            F.expr(
                "sum(hit.gap + hit.width) OVER (PARTITION BY blob_id, rule_version ORDER BY number)"
            ),
        )
        .groupBy("blob_id", "rule_versions")
        .agg(F.expr(spans))
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return each match's preceding ``gap``, ``width`` and whether it ``passes`` the length check; null if no match."""
    full_matches, captures = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    match_stats = F.transform(
        F.arrays_zip(
            F.split(text, rule.pattern).alias("before"),
            full_matches.alias("whole"),
            captures.alias("value"),
        ),
        lambda match: F.struct(
            F.length(match.before).alias("gap"),
            F.length(match.whole).alias("width"),
            (F.length(match.value) >= rule.min_length).alias("passes"),
        ),
    )
    return F.when(text.rlike(rule.pattern), match_stats)


def _redact_spans(text: str, spans: str, mark: str) -> Column:
    """Replace the ``spans`` in ``text`` with ``mark``, merging any that overlap or touch.

    With starts and ends sorted independently, each unredacted segment runs from one end to the next start.
    """
    segments = f"""
        filter(
            zip_with(
                concat(array(0L), sort_array({spans}.end)),
                concat(sort_array({spans}.start), array(length({text}))),
                (start, end) -> struct(int(start) AS first, int(end - start) AS width)
            ),
            (stretch, number) -> stretch.width > 0 OR number IN (0, size({spans}))
        )"""
    first_chunk = f"int(stretch.first div {_CHUNK_CHARS}) + 1"
    offset = f"stretch.first % {_CHUNK_CHARS} + 1"
    enclosing_text = f"array_join(slice(chunks, {first_chunk}, int(stretch.width div {_CHUNK_CHARS}) + 2), '')"
    unredacted_parts = f"transform({segments}, stretch -> substring({enclosing_text}, {offset}, stretch.width))"
    chunks = f"regexp_extract_all({text}, '(?s).{{1,{_CHUNK_CHARS}}}+', 0)"
    return F.array_join(
        F.expr(f"transform(array({chunks}), chunks -> {unredacted_parts})[0]"), mark
    )
