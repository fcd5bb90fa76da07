r"""Vectorized pre-tokenization for byte-level BPE over a batch of texts.

Word boundaries match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from filmroom.llm import ragged

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Classify every code point using the Unicode tables of ``tokenizers``, which defines the vocabulary format."""
    code_points = np.r_[:0xD800, 0xE000 : ragged.CODE_POINTS].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    class_lookup = np.full(ragged.CODE_POINTS, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_members = Replace(Regex(negated_pattern), "").normalize_str(all_chars)
        class_lookup[np.frombuffer(class_members.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return class_lookup


def word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of the words in UTF-8 ``data``. ``text_offsets`` marks the boundaries between texts."""
    code_points, byte_offsets = ragged.decode_code_points(data)
    char_classes = class_lookup[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

    is_word_start = np.append(ragged.run_start_mask(char_classes), True)
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_start[:-2] |= is_last_space
    is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_word_start |= is_text_boundary

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(suffix) + 1] = True
    return byte_offsets[is_word_start]
