"""Byte-pair encoding (BPE) and token counting with the vocabulary from a `tokenizers` file."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pandas as pd

from kinledger.llm.kernels.pretokens import WordSplitter
from kinledger.llm.kernels.text import Ragged

REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 32
# Vectorised merging takes one pass over a word per merge rank, so longer words use the heap-based merge instead.
LONG_WORD_THRESHOLD = 256
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass
class BytePairs:
    """A byte-level BPE tokenizer. Row ``r`` of ``merges`` holds the left, right and merged token ids for rank r."""

    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]
    size: int
    _counted: dict[bytes, int] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Load a tokenizer file, rejecting anything but plain byte-level BPE to avoid incorrect token counts."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(settings):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = settings["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        # The file stores printable bytes as is, and remaps space and non-printable bytes to code points from U+0100.
        remapped = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_ids = [
            vocab[chr(256 + remapped.index(byte) if byte in remapped else byte)]
            for byte in range(256)
        ]
        special_ids = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        vocab_size = max([*vocab.values(), *special_ids.values()]) + 1
        return cls(
            np.array(byte_ids, np.int32), merges.reshape(-1, 3), special_ids, vocab_size
        )

    def count(self, texts: Ragged) -> np.ndarray:
        """Count the tokens in each text, using a bounded cache to reuse per-word counts across chunks."""
        words, text_offsets = self._splitter.split(texts)
        unique_words, codes = words.distinct()
        unique_words = unique_words.to_numpy(zero_copy_only=False)
        if not 0 < len(self._counted) <= REMEMBERED_WORDS:
            self._counted = dict.fromkeys(self.special_ids, 1)
        counts = np.fromiter(
            map(self._counted.get, unique_words, repeat(0)), np.int64, len(unique_words)
        )
        for word_idx in np.flatnonzero(counts == 0).tolist():
            word = unique_words[word_idx]
            counts[word_idx] = num_tokens = len(word) - self.merges_in(word)
            if len(word) <= REMEMBERED_LENGTH:
                self._counted[word] = num_tokens
        return Ragged(counts[codes], text_offsets).sums()

    def merges_in(self, word: bytes) -> int:
        """Return the number of merges that apply to a word."""
        return self._merge_word(list(map(self._id_of_byte, word)))

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text. Each distinct word in the chunk is encoded only once."""
        words, text_offsets = self._splitter.split(texts)
        unique_words, codes = words.distinct()
        word_bytes = Ragged.of_bytes(unique_words)
        symbols = Ragged(self.byte_ids[word_bytes.values], word_bytes.offsets)
        for word_idx in np.flatnonzero(word_bytes.lengths > LONG_WORD_THRESHOLD):
            self._merge_word(merged := symbols[word_idx].tolist())
            symbols[word_idx][:] = merged
        for special_token, special_id in self.special_ids.items():
            if (word_idx := unique_words.index(special_token).as_py()) >= 0:
                symbols[word_idx][:] = [special_id, *repeat(-1, len(special_token) - 1)]
        self._merge_all(symbols)
        is_token = symbols.values >= 0
        tokens = Ragged.of_lengths(
            symbols.values[is_token], Ragged(is_token, symbols.offsets).sums()
        ).take(codes)
        return Ragged(tokens.values, tokens.offsets[text_offsets])

    def _merge_word(self, symbols: list[int]) -> int:
        """Merge one word in place in O(n log n) time and return the merge count. Removed symbols are set to -1.

        The symbols form a doubly linked list, and a heap orders adjacent pairs by rank and position. Entries
        invalidated by a merge are deleted lazily: they stay in the heap and are skipped when popped.
        """
        get_rank, merges = self._tables
        prev_positions = list(range(-1, len(symbols)))
        next_positions = list(range(1, len(symbols) + 1))
        # A trailing -1 sentinel acts as the neighbour of both ends and never merges.
        symbols.append(-1)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_positions[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, -1
            prev_pos = prev_positions[pos]
            next_pos = next_positions[right_pos]
            next_positions[pos], prev_positions[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        symbols.pop()
        return num_merges

    def _merge_all(self, words: Ragged) -> None:
        """Merge all words in place, taking each word's lowest-ranked pair per step. Removed symbols are set to -1."""
        symbols = words.values
        positions = np.flatnonzero(symbols >= 0)
        is_last = np.diff(words.owners()[positions], append=-1) != 0
        ranks = np.full(len(positions), _NO_MERGE, np.uint32)
        stale_idx = np.flatnonzero(~is_last)
        while len(positions):
            pair_keys = (
                symbols[positions[stale_idx]].astype(np.int64) * self.size
                + symbols[positions[stale_idx + 1]]
            )
            ranks[stale_idx] = self._pair_index.get_indexer(pair_keys)
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths), lengths
            )
            is_active = min_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )

            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self.merges[ranks[merge_idx], 2],
                -1,
            )
            is_last[merge_idx], ranks[merge_idx], is_active[merge_idx + 1] = (
                is_last[merge_idx + 1],
                _NO_MERGE,
                False,
            )
            is_stale = np.zeros(len(positions), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            is_last = is_last[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(is_stale[active_idx] & ~is_last)

    @cached_property
    def _splitter(self) -> WordSplitter:
        return WordSplitter(self.special_ids)

    @cached_property
    def _id_of_byte(self) -> Callable[[int], int]:
        return self.byte_ids.tolist().__getitem__

    @cached_property
    def _tables(self) -> tuple:
        merges = list(map(tuple, self.merges.tolist()))
        return {merge[:2]: rank for rank, merge in enumerate(merges)}.get, merges

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(
            self.merges[:, 0].astype(np.int64) * self.size + self.merges[:, 1]
        )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive start positions, as in ``aaaa``, starting from the left."""
    is_run_start = np.diff(starts, prepend=-2) != 1
    return (
        starts
        if is_run_start.all()
        else starts[(starts - np.maximum.accumulate(starts * is_run_start)) & 1 == 0]
    )


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = [
        settings["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in settings["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
