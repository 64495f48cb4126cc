"""Expressions for ids and names."""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; Spark's ``trim`` removes only the ASCII space.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_CASE_RUN_PATTERN = (
    r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]+|[^\p{IsLowercase}\p{IsUppercase}\p{Lt}]+"
)


def trimmed(value: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def trim_to_null(column: str) -> Column:
    """Trim a column and convert empty strings to null.

    Nearly all values start and end with visible ASCII. A fast path of two byte comparisons skips the
    trim for those values, since trimming costs several times as much as reading the column.
    """
    return F.expr(f"""CASE WHEN `{column}` >= '!' AND `{column}` <= '~'
                  AND substring(CAST(`{column}` AS BINARY), -1) BETWEEN X'21' AND X'7E' THEN `{column}`
                 ELSE nullif(btrim(`{column}`, '{WHITE_SPACE}'), '') END""")


def prefixed_id(feed: Column, source_id: Column, separator: str = "") -> Column:
    """Prefix an id with its feed code. Null ids stay null."""
    return F.concat(feed, F.lit(separator), source_id.cast("string"))


def station_id(stop_id: Column, prefix: str = "n_") -> Column:
    """Build a station id by prefixing the id of its representative stop."""
    return F.concat(F.lit(prefix), stop_id)


def title_case(name: Column) -> Column:
    """Capitalise after every character that has no case, not only after spaces: ``Bielsko-Biała``."""
    tokens = F.regexp_extract_all(name, F.lit(_CASE_RUN_PATTERN), 0)
    return F.array_join(F.transform(tokens, F.initcap), "")


def normalize_name(name: Column) -> Column:
    """Normalize a name to ``a-z`` and ``0-9`` so that comparisons ignore case, accents and punctuation."""
    accented, unaccented = _build_accent_table()
    return F.regexp_replace(
        F.translate(F.lower(name), accented, unaccented), "[^a-z0-9]", ""
    )


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return accented characters and their ASCII base letters. ``ł`` does not decompose, so it is hardcoded."""
    base_letters = {"ł": "l"}
    for character in map(chr, range(0x80, 0x2200)):
        base = unicodedata.normalize("NFD", character)[0]
        if base in string.ascii_lowercase:
            base_letters[character] = base
    return "".join(base_letters), "".join(base_letters.values())
