"""Extract the main text of web pages, using per-host voting to select the content container.

Scoring a page in isolation is unreliable: its article may be shorter than a notice or a comment thread. Since
pages on a host share templates, each page splits one vote across its containers, Spark aggregates the
votes by host and normalized tag-class path, and each page's text is extracted from the winning path.

Each page is parsed once. Its text blocks are materialized, and only paths and scores are shuffled.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railweave.llm.batches import iter_chunks
from railweave.llm.html_containers import ScoredPage
from railweave.parallel import join_salted
from railweave.storage.workspace import materialize, release_tables

_CANDIDATE_FIELDS = "path: long, score: double, vote: double, text_id: binary, spans: array<struct<first: int, n_blocks: int>>"
_PARSED_PAGE_SCHEMA = f"blocks array<string>, content_id binary, candidates array<struct<{_CANDIDATE_FIELDS}>>"

# A path with half the support of another needs eight times its score to outrank it on a page.
_SUPPORT_POWER = 3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from raw ``html``. Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``outvoted``.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and hidden elements are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Containers are ranked by their score and their path's support on the host; ``outvoted`` is true
    when this overrides the page's top-scoring container. With no support (e.g. the URL is null or has no host),
    the top-scoring container is used, with ties going to the first. Null or empty HTML yields empty text.

    Returns one row per input row, including null or duplicate ids, so empty input yields empty output. A host may
    have any number of templates, pages are parsed in full regardless of length or depth, and other columns are ignored.
    """
    parsed_pages = materialize(
        parse_pages(pages).withColumn("page_key", F.monotonically_increasing_id())
    )
    support = materialize(compute_path_support(parsed_pages).where("support > 0"))
    exploded = parsed_pages.select(
        "page_key", "site", F.posexplode("candidates").alias("place", "candidate")
    )
    candidates = exploded.select(
        "page_key", "site", "place", "candidate.path", "candidate.score"
    )
    overrides = materialize(
        join_salted(candidates, support, ["site", "path"], "page_key", "n_rows")
        .groupBy("page_key")
        .agg(
            F.expr(
                f"min_by(place, (-score * pow(support, {_SUPPORT_POWER}), place)) AS place"
            )
        )
        .where("place > 0")
    )
    release_tables(support)
    selected_blocks_sql = "transform(get(candidates.spans, coalesce(place, 0)), at -> slice(blocks, at.first + 1, at.n_blocks))"
    return (
        parsed_pages.join(overrides, "page_key", "left")
        .withColumn(
            "text",
            F.expr(
                rf"coalesce(array_join(flatten({selected_blocks_sql}), '\n\n'), '')"
            ),
        )
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "place IS NOT NULL AS outvoted",
        )
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its ``site`` (host hash), text ``blocks`` and ``candidates`` (the best one per path)."""
    host_sql = "regexp_extract(url, '://([^/?#]*)', 1)"
    pages_with_site = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        f"if({host_sql} <> '', xxhash64(lower({host_sql})), NULL) AS site",
        "make_valid_utf8(coalesce(string(html), '')) AS html",
    )
    schema = StructType.fromDDL(
        f"page_id long, url string, site long, {_PARSED_PAGE_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "html"):
            parsed_columns = map(
                list, zip(*map(_parse_page, batch["html"].to_pylist()))
            )
            yield pa.record_batch(
                [*batch.drop_columns("html").columns, *parsed_columns],
                schema=arrow_schema,
            )

    return pages_with_site.mapInArrow(parse_batches, schema)


def compute_path_support(parsed_pages: DataFrame) -> DataFrame:
    """Compute ``support`` per ``site`` and ``path`` as total votes / (pages containing the path + 1).

    Duplicate pages count once. Text repeated across distinct pages is template boilerplate, so its votes are
    discarded to stop a long notice from winning. ``n_rows`` counts all pages with the path, including duplicates.
    """
    return (
        parsed_pages.where("site IS NOT NULL")
        .select("site", "content_id", F.inline("candidates"))
        .groupBy("site", "path", "text_id", "content_id")
        .agg(
            F.max("vote").cast("decimal(10, 9)").alias("vote"),
            F.expr("count(*) AS n_rows"),
        )
        .groupBy("site", "path", "text_id")
        .agg(
            *map(
                F.expr,
                [
                    "if(count(*) = 1, max(vote), 0) AS vote",
                    "count(*) AS n_pages",
                    "sum(n_rows) AS n_rows",
                ],
            )
        )
        .groupBy("site", "path")
        .agg(
            F.expr("double(sum(vote)) / (sum(n_pages) + 1) AS support"),
            F.expr("sum(n_rows) AS n_rows"),
        )
    )


def _parse_page(html: str) -> tuple[list[str], bytes, list[tuple]]:
    """Parse a page and split its vote across its nominees in proportion to score. Other candidates get zero."""
    page = ScoredPage(html)
    nominees = {nominee.path: nominee for nominee in page.nominees()}
    total_score = sum(nominee.score for nominee in nominees.values())
    candidates_by_path = {}
    for candidate in page.candidates:
        if candidate.path not in candidates_by_path:
            nominee = nominees.get(candidate.path)
            vote_fields = (
                (
                    nominee.score / total_score,
                    _digest(page.text(nominee, with_lead=False)),
                )
                if nominee
                else (0.0, None)
            )
            candidates_by_path[candidate.path] = (
                candidate.path,
                candidate.score,
                *vote_fields,
                page.spans(candidate),
            )
    return (
        page.blocks,
        _digest("\n".join(page.blocks)),
        list(candidates_by_path.values()),
    )


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=8).digest()
