r"""Vectorized pre-tokenization for byte-level BPE: split a whole batch of texts into words.

The result is equivalent to matching the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

whose boundaries depend only on a few adjacent characters, so they can be found with array operations.
"""

import sys

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the ``tokenizers`` library's Unicode version, not Python's."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 0x10000):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for char_class, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                characters
            )
            classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a word boundary mask over positions 0 to ``len(data)`` for UTF-8 texts delimited by ``offsets``."""
    byte_class = _byte_classes(data, classes)
    is_text_edge = np.zeros(len(data) + 1, bool)
    is_text_edge[offsets] = True
    is_boundary = is_text_edge.copy()
    is_boundary[1:-1] |= byte_class[1:] != byte_class[:-1]

    # Split off the last whitespace character before a word. A space prefixes the word; any other is its own word.
    after_space = (
        np.flatnonzero(
            (byte_class[:-1] == SPACE) & (byte_class[1:] != SPACE) & ~is_text_edge[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    last_byte = data[last_space]
    multibyte_idx = np.flatnonzero(last_byte >= 0x80)
    last_space[multibyte_idx] -= 1 + (data[last_space[multibyte_idx] - 1] < 0xC0)
    is_boundary[last_space] = True
    is_boundary[after_space] = last_byte != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_edge[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    byte_class = np.frombuffer(
        data.tobytes().translate(classes[:256].tobytes()), np.uint8
    ).copy()
    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_idx[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for byte_offset in range(1, width):
            code_points = code_points << 6 | data[starts + byte_offset] & 0x3F
        byte_class[starts[:, None] + np.arange(width)] = classes[code_points][:, None]
    return byte_class
