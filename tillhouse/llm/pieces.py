"""Batch pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently.

A pre-token is a run of letters, digits or other symbols, with an optional leading space; an English contraction; a
run of whitespace; or a special token.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import TextBatch

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class PreTokenizer:
    """Splits valid UTF-8 at exactly the same boundaries as the tokenizers library's pre-tokenizer."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kind_of_point = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._kind_of_ascii = bytes(map(_classify_codepoint, range(128))).ljust(
            256, b"\0"
        )

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the end offset of the last."""
        char_classes = self._kinds(texts)
        byte_values = texts.codes
        is_hard_boundary = np.zeros(len(byte_values) + 1, bool)
        is_hard_boundary[texts.bounds] = True
        text_spans = zip(texts.bounds.tolist(), texts.bounds[1:].tolist())
        special_spans = [
            match.span()
            for start, stop in text_spans
            for match in self._special.finditer(texts.data, start, stop)
        ]
        for start, stop in special_spans:
            is_hard_boundary[start] = is_hard_boundary[stop] = True

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before non-whitespace. A plain space prefixes the next pre-token.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces + 1] = byte_values[last_spaces] != ord(" ")
        while (is_continuation := byte_values[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_boundary[last_spaces] = True

        for start, stop in (
            match.span() for match in _CONTRACTION.finditer(texts.data)
        ):
            if is_boundary[start] and not is_hard_boundary[start + 1 : stop].any():
                is_boundary[start + 1], is_boundary[stop] = False, True
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        return np.flatnonzero(is_boundary)

    def _kinds(self, texts: TextBatch) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(texts.data.translate(self._kind_of_ascii)), np.uint8
        )
        non_ascii = np.flatnonzero(texts.codes >= 0x80)
        codepoints = np.frombuffer(
            texts.codes[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for point in np.unique(
            codepoints[self._kind_of_point[codepoints] == _UNSEEN]
        ).tolist():
            self._kind_of_point[point] = _classify_codepoint(point)
        char_classes[non_ascii] = self._kind_of_point[codepoints][
            np.cumsum(texts.codes[non_ascii] >= 0xC0) - 1
        ]
        return char_classes


def _classify_codepoint(point: int) -> int:
    """Classify a code point by probing the tokenizers library, since Python may use a different Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return _SPACE
