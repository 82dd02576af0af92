"""An array-backed SentencePiece vocabulary, with a trie for matching pieces and a lookup table for decoding them."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kinledger.llm.kernels.text import Ragged

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class PieceVocabulary:
    """A vocabulary with a log-probability per piece.

    A unigram model's scores are already log-probabilities. A BPE model's scores are merge ranks, which are converted
    to probabilities using Zipf's law, in inverse proportion to the piece's position in the vocabulary.
    """

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_bytes = [self._spelling(piece_id) for piece_id in ids]
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._byte_ids = np.array(
            [piece_id for piece_id in ids if model.is_byte(piece_id)], np.int32
        )

        scores = np.array([model.get_score(piece_id) for piece_id in regular_ids])
        if (scores == np.round(scores)).all():
            zipf_weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(ids), scores.min())
        self.scores[regular_ids] = scores

        # The n-th transition leads to trie node n + 1 and is keyed by 256 * parent node + byte.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[:, 0x80:0xC0] = True
        for piece_id in regular_ids:
            node = 0
            for byte in piece_bytes[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = np.array(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = regular_ids
        non_root_transitions = self._steps[self._steps >= 256]
        self._adjacent[
            self._steps[non_root_transitions // 256 - 1] % 256,
            non_root_transitions % 256,
        ] = True

    def normalise(self, texts: pa.Array) -> Ragged:
        """Apply the model's normalisation and return the UTF-8 bytes, with space markers replaced by plain spaces."""
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return Ragged.of_bytes(pa.array(normalised, pa.large_string()))

    def words(self, texts: Ragged) -> Ragged:
        """Split texts between adjacent characters that no piece spans. All segmentations share these boundaries."""
        data = texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[texts.offsets] = True
        return Ragged(data, np.flatnonzero(is_boundary))

    def occurrences(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, length and id of every piece in the words, with a fallback where no piece starts."""
        data = words.values
        remaining_bytes = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(data)
        )
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        matches = []
        is_unmatched = np.ones(len(data), bool)
        while len(positions):
            nodes = (
                self._step_index.get_indexer(256 * nodes + data[positions + length]) + 1
            )
            length += 1
            ids = self._piece_at[nodes]
            match_idx = np.flatnonzero(ids >= 0)
            matches.append(
                (
                    positions[match_idx],
                    np.full(len(match_idx), length, np.int32),
                    ids[match_idx],
                )
            )
            is_unmatched[matches[-1][0]] = False
            active_idx = np.flatnonzero(
                (nodes > 0) & (remaining_bytes[positions] > length)
            )
            positions = positions[active_idx]
            nodes = nodes[active_idx]
        matches.append(self._fallbacks(data, np.flatnonzero(is_unmatched)))
        return tuple(
            np.concatenate(column, dtype=np.int32) for column in zip(*reversed(matches))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Out-of-vocabulary ids decode as unknown, and null lists return null."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._model.unk_id(),
        )
        rows = Ragged.of_lengths(
            flat_ids, pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        pieces = Ragged.of_bytes(self._spellings.take(flat_ids))
        texts = (
            str(text, "utf-8", "replace")
            for text in Ragged(pieces.values, pieces.offsets[rows.offsets])
        )
        texts = [text.removeprefix(" ") if self._adds_space else text for text in texts]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _fallbacks(
        self, data: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one byte piece per byte if the model has byte fallback, otherwise one unknown piece per character."""
        if len(self._byte_ids):
            return positions, np.ones_like(positions), self._byte_ids[data[positions]]
        widths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], data[positions], "right")
        return positions, widths, np.full_like(positions, self._model.unk_id())

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    @cached_property
    def _step_index(self) -> pd.Index:
        return pd.Index(self._steps)
