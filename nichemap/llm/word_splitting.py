r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A vectorized equivalent of this regex, computed from the character class of each byte:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

from nichemap.llm.texts import Texts

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)
_NEGATED_CLASS_PATTERNS = {_SPACE: r"\S+", _LETTER: r"\P{L}+", _NUMBER: r"\P{N}+"}


class WordSplitter:
    """A pre-tokenizer that always splits each of `special_tokens` into its own word, which no other word can span."""

    def __init__(self, special_tokens: Sequence[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._learn_kinds(np.arange(128))

    def word_offsets(self, texts: Texts) -> np.ndarray:
        """Return the start offset of each word in `texts.data`, followed by the end offset of the last word."""
        data = texts.data
        char_classes = self._byte_kinds(texts.data)
        special_spans = self._find_specials(texts)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[texts.offsets] = hard_boundaries[special_spans] = True
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~hard_boundaries[1:-1]
        )
        boundaries[last_spaces + 1] = data[last_spaces] != ord(" ")
        while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation_byte
        boundaries[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(data)]
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == byte)
                    & ~hard_boundaries[matches + offset]
                ]
            boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True

        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        return np.flatnonzero(boundaries)

    def _find_specials(self, texts: Texts) -> np.ndarray:
        spans = []
        if self._specials and self._specials.search(texts.data):
            for start, end in pairwise(texts.offsets):
                spans += [
                    match.span()
                    for match in self._specials.finditer(texts.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the UTF-8 character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256]), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn_kinds(code_points)
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return char_classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        """Cache the classes of new code points. These vary by Unicode version, so match the `tokenizers` regex engine."""
        unseen = np.unique(code_points[self._kinds[code_points] == _UNSEEN])
        self._kinds[unseen] = _OTHER
        for char_class, negated_pattern in (
            _NEGATED_CLASS_PATTERNS.items() if len(unseen) else ()
        ):
            class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                "".join(map(chr, unseen))
            )
            self._kinds[list(map(ord, class_chars))] = char_class
