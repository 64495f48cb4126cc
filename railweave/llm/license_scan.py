"""Detect each file's license from its own notice, falling back to the nearest directory with a license file.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams. IDF weights come from the templates, so a file's result does not depend on which other
files are scanned with it. Implemented entirely in native Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railweave.llm.license_templates import PROPRIETARY
from railweave.parallel import join_salted
from railweave.storage.workspace import materialize, release_tables

UNRECOGNISED = "NOASSERTION"

# Broadcast the template index up to this many postings. The full SPDX list has about a million.
_MAX_BROADCAST_POSTINGS = 2_000_000

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser|lib|apache|bsd|gpl|mit))?$"

# Keywords that mark a sentence as likely license text.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "permit",
    "warrant",
    "distribut",
    "software",
    "liab",
    "damages",
    "public domain",
    "creative commons",
    "commercial",
    "prohibit",
    "not be used",
)

# Patterns for a declaration of any license, and for an SPDX tag's expression without its -only/-or-later suffix.
_DECLARATION_PATTERN = r"""(?x) licen[cs]ed\W+under\b | spdx-license-identifier:
    | \b(?:(?:released|distributed|available|provided)\W+under|governed\W+by|subject\W+to)\b[^;]{0,80}licen[cs]e"""
_SPDX_TAG_PATTERN = (
    r"(?m)spdx-license-identifier:[ \t]*(\S.*?)(?:-only|-or-later)?[^\w\n)]*$"
)

# Patterns for usage restrictions that no free license has, and for the identifiers of licenses expected to have them.
_RESTRICTED_USE_PATTERN = r"commercial(?:ly|\W+(?:use|purpose))|machine\W+learning|artificial\W+intelligence|\btrain(?:ing)?\b"
_RESTRICTION_PATTERN = rf"""(?x) non-?commercial\W+(?:use|purpose|research) | commons\W+clause | good,?\W+not\W+evil
    | (?:personal|academic|research|educational|evaluation|internal)\W+(?:use|purposes?)\W+only
    | \b(?:no|not\W+for)\W+(?:{_RESTRICTED_USE_PATTERN}) | \b(?:can)?not\W+(?:be\W+used|use)\b[^.]{{0,80}}?(?:{_RESTRICTED_USE_PATTERN})
    | (?:{_RESTRICTED_USE_PATTERN})[^.]{{0,80}}?(?:prohibited|forbidden|not\W+(?:permitted|allowed))"""
_RESTRICTIVE_LICENSE_PATTERN = rf"-NC-|-ND-|{PROPRIETARY}"

# Copyright lines are stripped because their holder and year do not appear in any template.
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)^[^\w\n]*copyright\W*(c\W+)?\d{4}(?!.*licen).*?(?=all rights|$)"
)

# A title's version is often on the next line, which has no license keyword and would be filtered out.
_BREAK_BEFORE_VERSION = r"(licen[cs]e,?)\s++(?=version)"

# License files are matched in full and by prefixes of this many paragraphs, ranging from a title to a short license.
_PREFIX_PARAGRAPH_COUNTS = (1, 2, 3, 4, 6, 8, 12, 16)

# Match priority, highest first. A license file starts with its own license, followed by those of bundled code.
_UNKNOWN_TERMS, _OPENS_FILE, _GRANTS, _UNKNOWN_NOTICE, _RESERVES, _UNMATCHED = range(6)


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Return ``license``, ``similarity``, ``origin`` and ``license_path`` for each ``doc_id``, ``repo`` and ``path``.

    ``templates`` has ``license`` and ``text`` columns. ``origin`` is ``license_file``, ``header`` (a notice
    anywhere in the file's ``text``) or ``inherited``. All four result columns are null if no license applies. An
    unmatched license file, even a null or empty one, is ``NOASSERTION`` and still overrides ancestor directories.

    Detection is conservative. A file is also ``NOASSERTION``, and does not inherit, if its notice declares a license
    that matches no template, its SPDX tag is not exactly one known license, or it adds ``restrictions`` (e.g. a ban
    on commercial use or training) to a license that has none. A license file may match on a prefix alone, so
    ``whole_similarity`` reports the highest similarity between its full text and any template.

    When a file has several notices, or a directory several license files, the license at the start of a license file
    takes priority, and a license grant outranks "all rights reserved". Ties are broken by highest similarity, then
    by name. Files with a null ``repo`` or ``path`` neither inherit nor propagate a license. Returns one row per
    input row, including null or duplicate ids, so empty input yields empty output. Text is scanned in full
    regardless of length, and other columns are ignored.
    """
    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    is_license_file = (
        F.substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    )
    passages = _extract_passages(
        F.coalesce(F.col("text").cast("string"), F.lit("")), is_license_file
    )
    parsed_files = materialize(
        files.select(
            "doc_id",
            "repo",
            "path",
            path_segments.alias("steps"),
            is_license_file.alias("is_license_file"),
            passages,
        )
        .withColumn(
            "restrictions",
            F.array_distinct(
                F.flatten(F.transform("passages.text", _extract_restrictions))
            ),
        )
        .withColumn(
            "directory", F.expr("slice(steps, 1, greatest(size(steps) - 1, 0))")
        )
        .withColumn("file_key", F.monotonically_increasing_id())
        .drop("steps")
    )
    matches = materialize(_find_best_matches(parsed_files, templates, min_similarity))
    has_terms_sql = "is_license_file OR size(restrictions) > 0"
    has_extra_restrictions = F.expr("size(restrictions) > 0") & ~F.col(
        "match.license"
    ).rlike(_RESTRICTIVE_LICENSE_PATTERN)
    match_details = (
        F.when(has_extra_restrictions, F.expr(_unrecognised_match_sql(_UNKNOWN_TERMS)))
        .otherwise(F.col("match"))
        .withField("restrictions", F.col("restrictions"))
        .withField("whole_similarity", F.col("whole_similarity"))
    )
    scanned_files = materialize(
        parsed_files.drop("passages")
        .join(matches, "file_key", "left")
        .withColumn(
            "match",
            F.expr(
                f"coalesce(match, if({has_terms_sql}, {_unrecognised_match_sql(_UNMATCHED)}, NULL))"
            ),
        )
        .withColumn("match", match_details)
    )
    release_tables(parsed_files, matches)
    return join_salted(
        scanned_files,
        _resolve_directory_licenses(scanned_files),
        ["repo", "directory"],
        "file_key",
        "n_files",
        "left",
    ).selectExpr(
        "doc_id",
        "repo",
        "path",
        "coalesce(match, nearest.match).license AS license",
        "1 - coalesce(match, nearest.match).distance AS similarity",
        """CASE WHEN is_license_file THEN 'license_file' WHEN match IS NOT NULL THEN 'header'
                WHEN nearest IS NOT NULL THEN 'inherited' END AS origin""",
        "if(match IS NULL, nearest.path, path) AS license_path",
        "coalesce(match, nearest.match).restrictions AS restrictions",
        "coalesce(match, nearest.match).whole_similarity AS whole_similarity",
    )


def _unrecognised_match_sql(priority: int) -> str:
    return f"({priority} AS standing, 1D AS distance, '{UNRECOGNISED}' AS license)"


def _extract_restrictions(passage: Column) -> Column:
    return F.regexp_extract_all(passage, F.lit(_RESTRICTION_PATTERN), 0)


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate license passages, each with its ``text`` and best possible match priority (``standing``)."""

    def with_priority(texts: Column, priority: int) -> Column:
        return F.transform(
            texts,
            lambda passage: F.struct(
                passage.alias("text"), F.lit(priority).alias("standing")
            ),
        )

    lowercase_text = F.lower(text)
    prefixes = F.when(is_license_file, _paragraph_prefixes(lowercase_text)).otherwise(
        F.array()
    )
    notices = F.when(
        _has_license_keyword(lowercase_text), _extract_notices(lowercase_text)
    ).otherwise(F.array())
    return F.concat(
        with_priority(prefixes, _OPENS_FILE), with_priority(notices, _GRANTS)
    ).alias("passages")


def _paragraph_prefixes(text: Column) -> Column:
    """Return prefixes with increasing paragraph counts, plus the full text."""
    paragraphs = F.split(
        F.regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, ""), r"\n\s*\n"
    )
    prefixes = F.transform(
        F.lit(list(_PREFIX_PARAGRAPH_COUNTS)),
        lambda n: F.array_join(F.slice(paragraphs, 1, n), "\n"),
    )
    return F.array_union(prefixes, F.array(F.array_join(paragraphs, "\n")))


def _extract_notices(text: Column) -> Column:
    """Extract runs of sentences containing a license keyword. Three consecutive sentences without one end a run."""
    cleaned_text = F.regexp_replace(
        F.regexp_replace(text, _COPYRIGHT_HOLDER_PATTERN, ""),
        _BREAK_BEFORE_VERSION,
        "$1 ",
    )
    sentences = F.split(cleaned_text, r"\n|(?<=\S\S[.!?]) ")
    license_sentences = F.transform(
        sentences,
        lambda sentence: F.when(_has_license_keyword(sentence), sentence).otherwise(""),
    )
    return F.filter(
        F.split(F.array_join(license_sentences, "\n"), r"\n{4,}"), _has_license_keyword
    )


def _has_license_keyword(text: Column) -> Column:
    return F.exists(
        F.array(text),
        lambda value: F.greatest(
            *(value.contains(keyword) for keyword in _LICENSE_KEYWORDS)
        ),
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram in ``text``. Versions like 2.0 are normalized to 2."""
    unigrams_sql = r"regexp_extract_all(regexp_replace(lower(text), r'(?<=\d)\.0\b', ''), r'\p{L}+|\d+(?:\.\d+)?', 0)"
    bigrams_sql = "transform(words, (word, at) -> word || ' ' || get(words, at + 1))"
    return (
        texts.selectExpr(
            *keys,
            f"explode(transform(array({unigrams_sql}), words -> concat(words, {bigrams_sql}))[0]) AS term",
        )
        .filter("term IS NOT NULL")
        .groupBy(*keys, F.xxhash64("term").alias("term"))
        .agg(F.expr("1 + ln(count(*)) AS tf"))
    )


def _with_postings(passage_terms: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each ``term`` to its ``idf`` and ``postings`` from an inverted index of L2-normalized template vectors.

    Out-of-vocabulary terms get the same IDF as terms that appear in exactly one license.
    """
    templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", F.xxhash64("text"))
    )
    template_terms = materialize(
        _compute_term_frequencies(templates, "license", "template")
    )
    n_postings, n_licenses = template_terms.selectExpr(
        "count(*)", "size(collect_set(license))"
    ).first()
    inverted_index = materialize(
        template_terms.withColumn(
            "idf",
            _idf(
                F.expr("size(collect_set(license) OVER (PARTITION BY term))"),
                n_licenses,
            ),
        )
        .withColumn(
            "weight",
            F.expr(
                "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY license, template))"
            ),
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("license", "template", "weight")).alias("postings")
        )
    )
    if n_postings <= _MAX_BROADCAST_POSTINGS:
        joined = passage_terms.join(F.broadcast(inverted_index), "term", "left")
    else:
        joined = join_salted(
            passage_terms, inverted_index, ["term"], "passage", how="left"
        )
    return joined.withColumn("idf", F.coalesce("idf", _idf(F.lit(1), n_licenses)))


def _idf(document_frequency: Column, n_licenses: int) -> Column:
    return F.log1p(max(n_licenses, 1) / document_frequency)


def _find_best_matches(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``match``, if any, per ``file_key``. Passages are deduplicated across files before scoring."""
    passages = files.selectExpr("file_key", "inline(passages)").withColumn(
        "passage", F.unhex(F.md5("text"))
    )
    distinct_passages = passages.select("passage", "text").distinct()
    scores = (
        _compute_term_frequencies(distinct_passages, "passage")
        .transform(_with_postings, templates)
        .withColumn("own", F.col("tf") * F.col("idf"))
        .withColumn(
            "own", F.expr("own / sqrt(sum(own * own) OVER (PARTITION BY passage))")
        )
        .select("passage", "own", F.inline("postings"))
        .groupBy("passage", "license", "template")
        .agg(F.expr("round(sum(own * weight), 9) AS similarity"))
    )
    candidate_sql = (
        f"(license = '{PROPRIETARY}' AS reserves, 1 - similarity AS distance, license)"
    )
    closest = F.expr(
        f"min(if(similarity >= {min_similarity!r}, {candidate_sql}, NULL)) AS closest"
    )
    known_licenses = templates.select(
        F.collect_set(F.regexp_replace(F.lower("license"), "-only$|-or-later$", ""))
    ).scalar()
    unknown_tags = F.array_except(
        F.regexp_extract_all("text", F.lit(_SPDX_TAG_PATTERN)), known_licenses
    )
    passage_matches = materialize(
        distinct_passages.withColumn("has_unknown_tag", F.size(unknown_tags) > 0)
        .select(
            "passage",
            "has_unknown_tag",
            F.col("text").rlike(_DECLARATION_PATTERN).alias("declares"),
        )
        .join(
            scores.groupBy("passage").agg(
                closest, F.max("similarity").alias("similarity")
            ),
            "passage",
            "left",
        )
    )
    match_sql = f"""min(CASE WHEN has_unknown_tag THEN {_unrecognised_match_sql(_UNKNOWN_TERMS)}
                         WHEN NOT closest.reserves THEN (standing, closest.distance, closest.license)
                         WHEN declares THEN {_unrecognised_match_sql(_UNKNOWN_NOTICE)}
                         WHEN closest.reserves THEN ({_RESERVES} AS standing, closest.distance, closest.license)
                    END) AS match"""
    whole_similarity_sql = f"max_by(similarity, if(standing = {_OPENS_FILE}, n_chars, NULL)) AS whole_similarity"
    file_passages = passages.select(
        "file_key", "standing", "passage", F.length("text").alias("n_chars")
    )
    return (
        join_salted(file_passages, passage_matches, ["passage"], "file_key")
        .groupBy("file_key")
        .agg(F.expr(match_sql), F.expr(whole_similarity_sql))
    )


def _resolve_directory_licenses(files: DataFrame) -> DataFrame:
    """Materialize one row per directory with ``n_files`` and the ``nearest`` license file in it or an ancestor."""
    directory_keys = ["repo", "directory"]
    directories = materialize(
        files.groupBy(*directory_keys).agg(
            F.count("*").alias("n_files"),
            F.expr("min(if(is_license_file, (match, path), NULL)) AS declared"),
        )
    )
    ancestors_sql = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    ancestors = directories.dropna(subset=directory_keys).selectExpr(
        *directory_keys, f"explode({ancestors_sql}) AS ancestor"
    )
    licensed_directories = directories.filter("declared IS NOT NULL").selectExpr(
        "repo", "directory AS ancestor", "declared"
    )
    nearest_licenses = (
        join_salted(ancestors, licensed_directories, ["repo", "ancestor"], "directory")
        .groupBy(*directory_keys)
        .agg(F.expr("max_by(declared, size(ancestor)) AS nearest"))
    )
    return materialize(
        directories.drop("declared").join(nearest_licenses, directory_keys, "left")
    )
