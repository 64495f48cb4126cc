"""Score the containers of an HTML page by how likely each is to hold the main content."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import accumulate
from typing import NamedTuple

from railweave.llm.html_outline import CONTAINER_TAGS, HEADING_TAGS, Element, outline

# Fraction of a container's score that propagates to its parent. An <article> counts all nested text in full.
_SCORE_DECAY = 0.3
_TAG_BONUS = {"article": 3.0, "main": 1.5}
_CLASS_BONUS = 1.3
_ARTICLE_CLASS = re.compile(r"article|content|entry|post|story|main", re.IGNORECASE)

# Class names that vary across pages sharing a template: serial numbers, topics and states.
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+$|\d{4,}")
_VARYING_CLASS = re.compile(r"(tag|category|author|lang|is|has)[-_]")


class Candidate(NamedTuple):
    """A main-content candidate: sibling containers with the same tag and classes, treated as one text."""

    path: int
    score: float
    parts: list[Element]


class ScoredPage:
    """A parsed page with its non-boilerplate ``blocks`` and its ``candidates``, sorted by descending score.

    A candidate's ``path`` is a hash of the tags and normalized classes from the root to the container.
    """

    def __init__(self, html: str):
        page = outline(html)
        self._elements = page.elements
        self._blocks = page.blocks
        self._titled = self._headlines()
        self._settle_furniture()
        self.blocks = [text for element, text in page.blocks if not element.furniture]
        self._kept_before = [
            0,
            *accumulate(int(not element.furniture) for element, _ in page.blocks),
        ]
        self._headline_at = {
            element.parent: element.first
            for element in reversed(self._elements[1:])
            if element in self._titled and not element.furniture
        }
        self.candidates = sorted(
            self._score_containers(), key=lambda candidate: -candidate.score
        )

    def spans(
        self, candidate: Candidate, with_lead: bool = True
    ) -> list[tuple[int, int]]:
        """Return the start index in ``blocks`` and the block count for each part of a candidate.

        An article body may be a sibling of its headline and lead. ``with_lead`` extends the first span to cover them.
        """
        bounds = [[part.first, part.end] for part in candidate.parts]
        body = candidate.parts[0]
        if (
            with_lead
            and body not in self._titled
            and body.parent in self._headline_at
            and _is_main_content(body.parent)
        ):
            bounds[0][0] = min(body.first, self._headline_at[body.parent])
        return [
            (
                self._kept_before[start],
                self._kept_before[end] - self._kept_before[start],
            )
            for start, end in bounds
        ]

    def text(self, candidate: Candidate, with_lead: bool = True) -> str:
        """Return the candidate's text blocks, separated by blank lines."""
        spans = self.spans(candidate, with_lead)
        return "\n\n".join(
            block
            for start, n_blocks in spans
            for block in self.blocks[start : start + n_blocks]
        )

    def nominees(self) -> list[Candidate]:
        """Greedily select non-overlapping candidates by descending score, at most one per path."""
        covered = bytearray(len(self._blocks))
        selected = {}
        for candidate in self.candidates:
            start = candidate.parts[0].first
            end = candidate.parts[-1].end
            if candidate.path not in selected and covered.find(1, start, end) < 0:
                covered[start:end], selected[candidate.path] = (
                    b"\1" * (end - start),
                    candidate,
                )
        return list(selected.values())

    def _headlines(self) -> set[Element]:
        """Return every ``h1``, plus each ``h2`` with an article-like parent if all text is flagged as boilerplate."""
        boilerplate = set()
        for element in self._elements:
            if element.furniture or element.parent in boilerplate:
                boilerplate.add(element)
        all_boilerplate = all(element in boilerplate for element, _ in self._blocks)
        return {
            element
            for element in self._elements
            if element.tag == "h1"
            or all_boilerplate
            and element.tag == "h2"
            and _looks_like_article(element.parent)
        }

    def _settle_furniture(self) -> None:
        """Flag link lists as boilerplate, exempt article wrappers and headings, and propagate flags to descendants."""
        chars = Counter()
        link_chars = Counter()
        links = Counter()
        with_headline = self._titled
        wrappers = set()
        page_chars = sum(element.own_chars for element in self._elements)
        heading_parents = {
            element.parent for element in self._elements if element.tag in HEADING_TAGS
        }
        in_article, in_content = set(), set()
        for element in self._elements[1:]:
            if element.parent.tag == "article" or element.parent in in_article:
                in_article.add(element)
            if (
                _is_main_content(element.parent)
                or element.parent in heading_parents
                or element.parent in in_content
            ):
                in_content.add(element)
        for element in reversed(self._elements[1:]):
            if element in with_headline:
                with_headline.add(element.parent)
            if (
                element.is_main
                or element.tag == "article"
                and element in with_headline
                or element in wrappers
            ):
                wrappers |= {element, element.parent}
            own_counts = element.own_chars, element.own_link_chars, element.own_links
            n_chars, n_link_chars, n_links = (
                totals[element] + n
                for totals, n in zip((chars, link_chars, links), own_counts)
            )
            is_menu = (
                element.tag in ("ul", "ol", "div", "section", "td")
                and n_links >= 3
                and n_link_chars > 0.7 * n_chars
            )
            has_heading = (
                element in with_headline
                or element.tag == "header"
                and element in heading_parents
            )
            is_heading = (
                has_heading and element.parent.tag in _TAG_BONUS and not is_menu
            )
            is_body = (
                element in with_headline
                and element.tag in ("div", "form")
                and n_chars - n_link_chars > page_chars / 2
            )
            # Inside an article, neither an ambiguous name nor high link density alone indicates boilerplate.
            is_likely_boilerplate = element.suspect and (
                element not in in_content or n_link_chars > n_chars / 2
            )
            element.furniture |= (
                is_likely_boilerplate or is_menu and element not in in_article
            )
            element.furniture &= not (element in wrappers or is_heading or is_body)
            if not element.furniture:
                for totals, n in zip(
                    (chars, link_chars, links), (n_chars, n_link_chars, n_links)
                ):
                    totals[element.parent] += n
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture

    def _score_containers(self) -> list[Candidate]:
        content = [element for element in self._elements if not element.furniture]
        scores, containers = _score_text_content(content)
        paths: dict[Element | None, bytes] = {None: b""}
        siblings = defaultdict(list)
        for element in content:
            if element in containers:
                path_bytes = paths[element.parent] + _path_segment(element).encode()
                paths[element] = hashlib.blake2b(path_bytes, digest_size=8).digest()
                is_groupable = element.classes or element.tag == "section"
                siblings[
                    (
                        (element.parent, element.tag, element.classes)
                        if is_groupable
                        else element
                    )
                ].append(element)
            else:
                paths[element] = paths[element.parent]
        return [
            Candidate(
                int.from_bytes(paths[parts[0]], signed=True),
                score * _element_bonus(parts[0]),
                parts,
            )
            for parts in siblings.values()
            if (score := sum(scores[part] for part in parts))
        ]


def _score_text_content(content: list[Element]) -> tuple[Counter, set[Element]]:
    """Score each element by the non-link text in its subtree. Return the scores and the set of containers."""
    scores = Counter()
    text_chars = Counter()
    heading_scores = Counter()
    best_child_score = Counter()
    containers = {content[0]}
    for element in reversed(content):
        # Treat a text-only div with no class or id as a paragraph.
        is_container = element.tag in CONTAINER_TAGS and (
            element.tag != "div" or element.classes or element in scores
        )
        own_text_chars = max(element.own_chars - element.own_link_chars, 0)
        scores[element] += own_text_chars
        text_chars[element] += own_text_chars
        if element.tag in HEADING_TAGS:
            heading_scores[element] = scores[element]
        elif element.tag == "article":
            scores[element] = text_chars[element]
        elif (
            heading_scores[element]
            and scores[element] - heading_scores[element]
            < 1.2 * _SCORE_DECAY * best_child_score[element]
        ):
            # Prefer a container over its best child when it adds little more than a headline.
            scores[element] = best_child_score[element] + heading_scores[element]
        text_chars[element.parent] += text_chars[element]
        if is_container:
            containers.add(element)
            scores[element.parent] += _SCORE_DECAY * scores[element]
            best_child_score[element.parent] = max(
                best_child_score[element.parent],
                scores[element] * _class_bonus(element),
            )
        else:
            scores[element.parent] += scores[element]
            heading_scores[element.parent] += heading_scores[element]
    return scores, containers


def _path_segment(element: Element) -> str:
    return f"{element.tag}.{'.'.join(_normalize_classes(element.classes))}"


def _normalize_classes(classes: tuple[str, ...]) -> list[str]:
    return sorted(
        {
            _SERIAL_NUMBER.sub("", name)
            for name in classes
            if not _VARYING_CLASS.match(name)
        }
    )


def _class_bonus(element: Element) -> float:
    return _CLASS_BONUS if any(map(_ARTICLE_CLASS.search, element.classes)) else 1.0


def _looks_like_article(element: Element) -> bool:
    return (
        element.tag == "article" or not element.furniture and _class_bonus(element) > 1
    )


def _is_main_content(element: Element) -> bool:
    return element.is_main or _looks_like_article(element)


def _element_bonus(element: Element) -> float:
    return _TAG_BONUS.get(element.tag, 1.0) * _class_bonus(element)
