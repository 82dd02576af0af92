"""Pre-tokenization: split texts into the words within which a byte-level tokenizer applies merges.

Follows the `ByteLevel` pre-tokenizer: a word is an English contraction, a run of letters, numbers or other
characters with at most one leading space, or a run of whitespace. The rules are vectorised over whole byte arrays,
which is many times faster than a regular expression.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from kinledger.llm.kernels.text import Ragged

LETTER, NUMBER, OTHER, SPACE = range(4)

# Suffixes that follow the apostrophe in a contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Splits texts into words, treating every occurrence of a special token as a separate word."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._special = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._known: dict[int, int] = {}
        self._ascii = bytes(map(self._class_of, range(128))) + bytes(128)

    def split(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the words of all texts and the word offset at which each text starts."""
        data = texts.values
        special_spans = self._special_spans(texts)
        # Words never cross the boundary of a text or special token.
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True

        classes = self._classes(data)
        is_word_start = is_boundary.copy()
        is_word_start[1 : len(data)] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE)
            & (classes[1:] != SPACE)
            & ~is_boundary[1 : len(data)]
        )
        is_word_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation
        is_word_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[: len(data)])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    ~is_boundary[matches + offset]
                    & (data.take(matches + offset, mode="clip") == letter)
                ]
            is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return Ragged(data, word_offsets), np.searchsorted(word_offsets, texts.offsets)

    def _special_spans(self, texts: Ragged) -> np.ndarray:
        offsets = texts.offsets.tolist()
        matches_by_text = (
            self._special.finditer(texts.values, start, end)
            for start, end in zip(offsets, offsets[1:])
        )
        return np.array(
            [match.span() for matches in matches_by_text for match in matches], np.int64
        ).reshape(-1, 2)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        char_classes = np.array(
            [self._class_of(point) for point in unique_points.tolist()], np.uint8
        )[inverse]
        classes[non_ascii_idx] = np.repeat(
            char_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    def _class_of(self, code_point: int) -> int:
        """Classify a code point by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
        if code_point not in self._known:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            class_matches = [
                len(pre_tokenize(example + chr(code_point))) == 1 for example in "a1!"
            ]
            self._known[code_point] = (
                class_matches.index(True) if any(class_matches) else SPACE
            )
        return self._known[code_point]
