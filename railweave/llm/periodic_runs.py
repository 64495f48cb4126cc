"""Find and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

Crawled and machine-generated text contains such repetition, and a model trained on it learns to
reproduce it. A *run* is a maximal span of words with smallest period ``period``: no adjacent word
extends it with that period. Runs may overlap or be nested. Words are split on ASCII
whitespace and compared exactly.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railweave.llm.batches import normalize_documents, iter_chunks
from railweave.llm.suffix_automaton import find_leftmost_squares


class Run(NamedTuple):
    """A span of ``length`` words, beginning at word index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


_RUNS_TYPE = pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": _RUNS_TYPE,
        "collapsed": pa.string(),
    }
)

# Split and join in chunks: processing a long text at once would use many times its size in memory.
_WORD_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_WORDS_PER_JOIN = 1 << 14


def find_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find the runs in each ``text``, returning ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text.

    A run needs at least ``min_words`` words and ``min_repeats`` full periods. Runs are sorted by
    start, then period. The collapsed text omits every word that falls after the first period of any run, and
    joins the remaining words with single spaces.

    Requires no shuffle. A null or empty text has no words, no runs and an empty collapsed text. Each input row
    produces one output row, including duplicates and null ids, so empty input produces empty output. Texts are
    never truncated; n words take O(n log n) time and, for prose, about 160 bytes of memory per word.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two periods")

    def find_runs_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            results = [
                find_runs_in_text(text, min_words, min_repeats) for text in texts
            ]
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*results))], schema=_RESULT_SCHEMA
            )

    return normalize_documents(docs).mapInArrow(
        find_runs_in_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def find_runs_in_text(
    text: bytes, min_words: int, min_repeats: int
) -> tuple[int, list[Run], bytes]:
    """Return a text's word count, runs and collapsed form. Words are interned to save memory."""
    interned: dict[bytes, bytes] = {}
    words = [
        interned.setdefault(word, word)
        for chunk in _WORD_CHUNK_PATTERN.finditer(text)
        for word in chunk[0].split()
    ]
    runs = find_maximal_runs(words, min_words, min_repeats)
    return (
        len(words),
        runs,
        b" ".join(
            map(b" ".join, batched(remove_repeats(words, runs), _WORDS_PER_JOIN))
        ),
    )


def find_maximal_runs(
    words: Sequence[bytes], min_words: int, min_repeats: int
) -> list[Run]:
    """Extend each leftmost square (tandem repeat) to a maximal run, and keep the runs that meet both minimums."""
    runs = []
    for start, period in find_leftmost_squares(words):
        end = start + 2 * period
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        if end - start >= max(min_words, min_repeats * period):
            runs.append(Run(start, end - start, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def remove_repeats(words: list[bytes], runs: Sequence[Run]) -> list[bytes]:
    """Return ``words`` without those that fall after the first period of any run."""
    retained, cursor = [], 0
    for start, end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        retained += words[cursor:start]
        cursor = max(cursor, end)
    return retained + words[cursor:]
