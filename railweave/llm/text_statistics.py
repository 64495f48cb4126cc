"""Text quality statistics as a single native column expression, with no shuffle or Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3

# An n-gram's sort key packs its position into the low 31 bits and its hash into the rest.
_POSITION_MASK = (1 << 31) - 1


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text. Null text is treated as empty.

    ``n_words`` counts tokens delimited by ASCII whitespace, ``word_chars`` their code points and
    ``n_distinct_words`` the distinct tokens. ``n_symbols`` counts ``#*$%&|<>``, and ``n_capitals``,
    ``n_digits`` and ``n_marks`` (``!?``) count ASCII characters. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    trigram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def count_chars(char_class: str) -> Column:
        return F.octet_length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_capitals": count_chars("A-Z"),
            "n_digits": count_chars("0-9"),
            "n_marks": count_chars("!?"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_stats)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Find candidates by hash, then compare their text to rule out collisions."""

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("words"), pos.alias("place")
        )

    positions = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    keys = F.transform(
        positions,
        lambda pos: F.xxhash64(*ngram_at(pos))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(pos),
    )
    candidate_keys = _filter_repeated_items(
        keys, lambda key: key.bitwiseAND(~_POSITION_MASK)
    )
    repeated = _filter_repeated_items(
        F.transform(candidate_keys, decode_key), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        repeated["place"],
        lambda pos: F.array(*(pos + offset for offset in range(_WINDOW_WORDS))),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. The key must be the leading part of their sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return _let(F.sort_array(items), keep_adjacent_duplicates)
