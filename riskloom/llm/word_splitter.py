"""Vectorised pre-tokenization for byte-level BPE, with no per-word Python loop."""

from __future__ import annotations

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    r"""Finds the matches of this pattern by comparing the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """

    def __init__(self) -> None:
        self._known = np.full(0x110000, _UNSEEN, np.uint8)
        # Use the tokenizer library's own regex engine, because engines disagree on which recently
        # added Unicode code points are letters.
        self._removers = {
            char_class: Split(Regex(pattern), "removed")
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
        }

    def offsets(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word boundary byte offsets for valid UTF-8 texts delimited by ``text_offsets``."""
        codepoints = np.frombuffer(
            content.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.flatnonzero(np.append(content & 0xC0 != 0x80, True))
        char_classes = self._kinds(codepoints)
        is_text_start = np.zeros(len(byte_offsets), bool)
        is_text_start[byte_offsets.searchsorted(text_offsets)] = True

        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:-1]
        )
        is_boundary[:-2] |= is_last_space
        is_boundary[1:-1] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))

        after_apostrophe = (
            np.flatnonzero(is_boundary[:-1] & (codepoints == ord("'"))) + 1
        )
        for suffix in _CONTRACTIONS:
            positions = after_apostrophe
            for letter in suffix:
                positions = positions[~is_text_start[positions]]
                positions = positions[codepoints[positions] == ord(letter)] + 1
            is_boundary[positions - len(suffix)], is_boundary[positions] = False, True
        return byte_offsets[is_boundary]

    def _kinds(self, codepoints: np.ndarray) -> np.ndarray:
        if (char_classes := self._known.take(codepoints)).all():
            return char_classes
        for codepoint in np.unique(codepoints[char_classes == _UNSEEN]).tolist():
            self._known[codepoint] = self._kind_of(chr(codepoint))
        return self._known.take(codepoints)

    def _kind_of(self, character: str) -> int:
        for char_class, remover in self._removers.items():
            if not remover.pre_tokenize_str(character):
                return char_class
        return _OTHER
