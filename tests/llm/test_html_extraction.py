"""Tests for single-page text extraction and per-host container voting. All pages are synthetic."""

import html
import random
import re
import time
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railweave.llm.html_containers import ScoredPage
from railweave.llm.html_extraction import extract_main_text
from railweave.llm.queries import main_texts
from tests.llm.corpus import make_prose, read_stored_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
BOILERPLATE = (
    "Words that are no part of the article, and that go on for longer than it does."
)
ARTICLE_HTML = "<h1>Title</h1><p>First paragraph.</p><p>Second paragraph.</p>"
H2_ARTICLE_HTML = ARTICLE_HTML.replace("h1", "h2")


def extract_locally(page: str) -> str:
    scored = ScoredPage(page)
    return scored.text(scored.candidates[0]) if scored.candidates else ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &#233;&#x1F600; &copy &nosuch;</p>", "a &lt; é😀 © &nosuch;"),
        (
            "<P> one\n\t two&nbsp;<B>th</B>ree<br>four <p><b>open<br><p>next",
            "one two three four\n\nopen\n\nnext",
        ),
        (
            "<script>'</p>x'</script><style>p{}</style><!-- <p>x --><p title='a>b'>1 < 2</p>",
            "1 < 2",
        ),
        (
            "<div>before<ul><li>one<li>two</ul>after<hr>end</div>",
            "before\n\none\n\ntwo\n\nafter\n\nend",
        ),
        (
            "<article><p>intro<table><tr><td>a<td>b<tr><td>c</table></article>",
            "intro\n\na\n\nb\n\nc",
        ),
        (
            "<p>seen<span hidden>x</span><svg/> too<p style='display: none'>x",
            "seen too",
        ),
        (
            "<article><p>text</p><p><a href=x>only a link</a></p></article>",
            "text\n\nonly a link",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        ("plain text", "plain text"),
        (
            "<pre><code>x = 1 <span class=hljs-comment># why</span></code></pre>",
            "x = 1 # why",
        ),
        (
            "<article><table><tr class=header><th class=col-header>Name<tr><td>v</table></article>",
            "Name\n\nv",
        ),
        (
            "<section id=binary-search-trees>Trees</section><section id=reader-comments-2>Nice</section>",
            "Trees",
        ),
        (
            f"<div id=comments><h2>Comments</h2><article>{BOILERPLATE}</article></div>",
            "",
        ),
        (
            "<p>At <b class=share-price>9</b>, said <a class=related>Al</a>.<p><b class=ad><i>Buy",
            "At 9, said Al.",
        ),
        (
            "<article><p>a<section id=binary-search>b</section><div class=social-impact>c</div>",
            "a\n\nb\n\nc",
        ),
        (
            "<article><p>Sources<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul></article>",
            "Sources\n\na\n\nb\n\nc",
        ),
        (f"<title>t</title><nav>{BOILERPLATE}</nav><footer>{BOILERPLATE}</footer>", ""),
    ],
)
def test_extracts_text_blocks(page, text):
    assert extract_locally(page) == text


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{BOILERPLATE}</nav><main>{ARTICLE_HTML}</main><aside>{BOILERPLATE}</aside>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{BOILERPLATE}</div><form>{BOILERPLATE}</form><footer>{BOILERPLATE}</footer></article>",
        f"<div id=cookieNotice>{BOILERPLATE}</div><div>{ARTICLE_HTML}</div><div id=comments><article>{BOILERPLATE}</article></div>",
        f"<div class='has-sidebar'><div>{ARTICLE_HTML}</div><div role=complementary>{BOILERPLATE}</div></div>",
        f"<form><div class='content-sidebar'><article>{ARTICLE_HTML}</article></div></form>",
        f"<nav>Home</nav><div class='layout sidebar-left'>{ARTICLE_HTML}<div class=sidebar>Links</div></div>",
        f"<div>{ARTICLE_HTML}<ul><li><a>Home</a><li><a>News</a><li><a>About</a></ul></div>",
        f"<div class=content-sidebar-wrap><article class=comments-open>{H2_ARTICLE_HTML}</article></div>",
        f"<form><div id=menu>Home</div><div id=content>{H2_ARTICLE_HTML}</div></form>",
        f"<div class=sidebar-right><div role=main>{H2_ARTICLE_HTML}</div><aside>{BOILERPLATE}</aside></div>",
        f"<article><a name=top>{ARTICLE_HTML}</article><div>{BOILERPLATE}</div>",
        f"<article>{ARTICLE_HTML}<div id=ad1>Buy</div><div aria-label=Advertisement>Buy</div><ol class=commentlist><li>Hi",
        "<article><header><h2>Title</h2></header><p>First paragraph.<p>Second paragraph.</article>",
        "<article><header><h1>Title</h1></header><div><p>First paragraph.<p>Second paragraph.</div></article>",
        "<div><h1>Title</h1><div class=content><p>First paragraph.<p>Second paragraph.</div></div>",
        f"<article>{ARTICLE_HTML}<div class=share-bar>Share</div><p class=related-reading><a>More</a></article>",
        f"<div class=cookie-policy>{BOILERPLATE}</div><div>{ARTICLE_HTML}<ins class=adsbygoogle><div>{BOILERPLATE}</div></ins></div>",
        "<section><h1>Title</h1><p>First paragraph.</section><div>Buy!</div><section>Second paragraph.</section>",
    ],
)
def test_removes_boilerplate_and_keeps_full_article(page):
    assert extract_locally(page) == "Title\n\nFirst paragraph.\n\nSecond paragraph."


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>x<p>", "<a x='", "<!--", "<li><ul>", "</i>", "<p>word word</p>"],
)
def test_runs_in_linear_time_on_nested_and_malformed_markup(unit):
    start_time = time.process_time()
    extract_locally(unit * 30_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"& x",
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a>",
                "<td>",
                "<h1>",
                "</body>",
            ]
        )
    )
)
def test_normalizes_block_whitespace_for_arbitrary_markup(parts):
    assert all(
        block == " ".join(block.split())
        for block in extract_locally("".join(parts)).split("\n\n")
    )


def test_host_voting_excludes_long_comments_and_repeated_notices(spark):
    rng, rows, articles = random.Random(0), [], []
    notice = make_prose(rng, 150)
    for page_id in range(400):
        articles.append(make_prose(rng, 10 if page_id % 10 == 0 else 100))
        layout = f"<div class='k1 item-{page_id}'>" if page_id % 4 else "<div class=k7>"
        page = f"<div class=k0><p>{notice}</div>{layout}<p>{articles[-1]}</div><div class=k2><p>{make_prose(rng, 15)}</div>"
        rows.append(
            (page_id, f"http://{'ab'[page_id % 4 == 0]}.example/{page_id}", page)
        )
    assert {extract_locally(page) for *_, page in rows}.isdisjoint(articles)
    actual = sorted(extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect())
    assert [row.text for row in actual] == articles
    assert all(row.outvoted for row in actual)


def extract_with_spark(spark, pages) -> list[str]:
    rows = [(page_id, "http://a.example/", page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect())
    ]


def test_keeps_headline_and_lead_outside_body_container():
    lead = make_prose(random.Random(0), 80)
    body = make_prose(random.Random(1), 300)
    page = f"<main><h1>Title</h1><div class=intro>{lead}</div><div class=text><p>{body}</div></main>"
    assert extract_locally(page) == f"Title\n\n{lead}\n\n{body}"


def test_keeps_article_text_repeated_across_host(spark):
    steps = [make_prose(random.Random(seed), 40) for seed in range(30)]
    recipe = "<article><p class=label>Ingredients</p><div class=step>Preheat the oven.</div><p>{}</article>"
    assert extract_with_spark(spark, map(recipe.format, steps)) == [
        f"Ingredients\n\nPreheat the oven.\n\n{s}" for s in steps
    ]


def test_supports_many_templates_per_host(spark):
    articles = [make_prose(random.Random(i), 100 if i % 3 else 8) for i in range(90)]
    boilerplate_divs = "".join(
        f"<div class=box{i}><p>{BOILERPLATE * 4}</div>" for i in range(3)
    )
    pages = [
        f"{boilerplate_divs}<div class=t{i // 3}><p>{article}</div>"
        for i, article in enumerate(articles)
    ]
    assert extract_with_spark(spark, pages) == articles


@pytest.mark.parametrize("n_second", [1, 10])
def test_majority_path_does_not_override_minority_template(spark, n_second):
    articles = [make_prose(random.Random(seed), 300) for seed in range(100)]
    layouts = [
        "<div class=content><p>Teaser.</div><article>{}</article>"
    ] * n_second + ["<div class=content>{}"] * 99
    assert extract_with_spark(spark, map(str.format, layouts, articles)) == articles


def test_host_voting_matches_reference_implementation(spark):
    rng, rows = random.Random(2), []
    for page_id in range(300):
        texts = [
            rng.choice([BOILERPLATE, make_prose(rng, rng.randint(1, 9 * size))])
            for size in range(1, 7)
        ]
        divs = [f"<div class=k{i}><p>{text}" for i, text in enumerate(texts)]
        page = "".join(
            div + "</div>" * (rng.random() < 0.9) for div in divs if rng.random() < 0.6
        )
        rows += [(page_id, f"http://h{page_id % 7}/", page)] * rng.randint(1, 2)
    scored_pages = [(url, ScoredPage(page)) for _, url, page in rows]
    votes = defaultdict(lambda: defaultdict(dict))
    for url, page in scored_pages:
        nominees = {nominee.path: nominee for nominee in page.nominees()}
        for path in {candidate.path for candidate in page.candidates}:
            vote = (
                nominees[path].score / sum(other.score for other in nominees.values())
                if path in nominees
                else 0
            )
            votes[url, path][vote and page.text(nominees[path])][
                tuple(page.blocks)
            ] = vote
    support = {
        key: sum(
            sum(by_page.values()) for by_page in by_text.values() if len(by_page) == 1
        )
        / (1 + sum(map(len, by_text.values())))
        for key, by_text in votes.items()
    }
    expected = [
        (
            page.text(
                max(page.candidates, key=lambda c: c.score * support[url, c.path] ** 3)
            )
            if page.blocks
            else ""
        )
        for url, page in scored_pages
    ]
    actual = sorted(extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect())
    assert [row.text for row in actual] == expected and 20 < sum(
        row.outvoted for row in actual
    ) < 400


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = make_prose(random.Random(0), 200_000)
    rows = [
        (1, "http://a/", None),
        (2, "no host", ""),
        (3, "http://a/", long_text),
        *[(None, None, "<p>😀")] * 2,
    ]
    actual = extract_main_text(
        table(spark, rows, PAGES_SCHEMA, clashing="text site paths")
    ).collect()
    assert (
        sorted((row.text, row.n_chars) for row in actual)
        == [("", 0)] * 2 + [(long_text, len(long_text))] + [("😀", 1)] * 2
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_articles_from_stored_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, text_blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(row[:4] for row in main_texts(spark, medium_dir).collect()) == sorted(
        expected
    )
