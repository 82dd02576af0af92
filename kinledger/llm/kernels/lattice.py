"""Segmentation lattice for a chunk of texts, with Gumbel top-k sampling by A* search.

Adding Gumbel noise to the log-probability of every path and taking the k highest samples k paths without
replacement (Kool, van Hoof and Welling, 2019). The noise is drawn top-down (Maddison, Tarlow and Minka,
2014): a search node is a set of paths with a common prefix, and its priority is their highest perturbed score.
A backward pass gives each set's exact probability mass, so every popped node leads directly to the next sample.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from math import exp, expm1, inf, log

import numpy as np

from kinledger.llm.kernels.pieces import PieceVocabulary
from kinledger.llm.kernels.text import Ragged


@dataclass(frozen=True)
class SegmentationSample:
    """A sampled segmentation with its log-probability and log inclusion probability."""

    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class Lattice:
    """A segmentation lattice with one node per byte of each distinct word and one edge per piece starting there.

    Node n's outgoing edges are ``range(first[n], first[n + 1])``. Each edge has a ``piece`` of ``length`` bytes,
    a target node ``leads_to`` (-1 at the end of the word) and a log transition probability ``log_chance``.
    """

    def __init__(self, vocab: PieceVocabulary, texts: Ragged, alpha: float):
        words = vocab.words(texts)
        unique_words, codes = words.distinct()
        unique_words = Ragged.of_bytes(unique_words)
        self.texts = texts
        self.word_starts = words.offsets[:-1]
        self.word_nodes = unique_words.offsets[codes]

        nodes, lengths, ids = vocab.occurrences(unique_words)
        order = np.argsort(nodes, kind="stable")
        nodes = nodes[order]
        self.length = lengths[order]
        self.piece = ids[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(nodes))])
        remaining_bytes = np.repeat(
            unique_words.offsets[1:], unique_words.lengths
        ) - np.arange(len(unique_words.values))
        self.leads_to = np.where(
            self.length < remaining_bytes[nodes], nodes + self.length, -1
        )
        self.log_chance = self._log_chances(alpha * vocab.scores, remaining_bytes)
        self.chance = np.exp(self.log_chance, dtype=np.float32)
        # Assign any probability mass lost to rounding to each node's last edge.
        self.chance[self.first[1:] - 1] = inf

    def sample(self, k: int, seeds: np.ndarray) -> list[list[SegmentationSample]]:
        """Sample up to ``k`` distinct segmentations per text. Results depend only on the text and its seed."""
        rngs = [np.random.default_rng(seed) for seed in seeds.tolist()]
        walks = [self._walks(rngs) for _ in range(k)]
        return [
            self._search([walk[row] for walk in walks], rng)
            for row, rng in enumerate(rngs)
        ]

    def _log_chances(
        self, scores: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Compute log transition probabilities in a backward pass, batching nodes by distance to the word's end."""
        log_mass = np.zeros(len(remaining_bytes) + 1)
        log_probs = scores[self.piece]
        order = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        for nodes in Ragged.of_lengths(order, np.bincount(remaining_bytes)[1:]):
            degrees = self.first[nodes + 1] - self.first[nodes]
            starts = np.cumsum(degrees) - degrees
            edges = np.repeat(self.first[nodes] - starts, degrees) + np.arange(
                starts[-1] + degrees[-1]
            )
            edge_log_mass = log_probs[edges] + log_mass[self.leads_to[edges]]
            log_mass[nodes] = node_log_mass = np.logaddexp.reduceat(
                edge_log_mass, starts
            )
            log_probs[edges] = edge_log_mass - np.repeat(node_log_mass, degrees)
        return log_probs

    def _walks(self, rngs: list[np.random.Generator]) -> Ragged:
        """Return the edges of one random path per text. All words advance together, one piece per step."""
        noise = np.concatenate(
            [
                rng.random(size, np.float32)
                for rng, size in zip(rngs, self.texts.lengths)
            ]
        )
        sampled_edges = np.full(len(noise), -1, np.int32)
        positions = self.word_starts
        nodes = self.word_nodes
        while len(positions):
            edges = self.first[nodes]
            residuals = noise[positions] - self.chance[edges]
            pending_idx = np.flatnonzero(residuals >= 0)
            while len(pending_idx):
                edges[pending_idx] = next_edges = edges[pending_idx] + 1
                residuals[pending_idx] = next_residuals = (
                    residuals[pending_idx] - self.chance[next_edges]
                )
                pending_idx = pending_idx[next_residuals >= 0]
            sampled_edges[positions] = edges
            nodes = self.leads_to[edges]
            active_idx = np.flatnonzero(nodes >= 0)
            positions = positions[active_idx] + self.length[edges[active_idx]]
            nodes = nodes[active_idx]
        starts = np.flatnonzero(sampled_edges >= 0)
        return Ragged(
            sampled_edges[starts], np.searchsorted(starts, self.texts.offsets)
        )

    def _search(
        self, walks: list[np.ndarray], rng: np.random.Generator
    ) -> list[SegmentationSample]:
        """Run the perturbed A* search for one text, completing each popped node from an unused random walk.

        Each heap entry represents the paths that start with ``prefix`` and whose next edge is not in ``excluded``.
        """
        tiebreaker = count()
        heap = [(-rng.gumbel(), next(tiebreaker), walks[0][:0], [])]
        samples = []
        while heap and len(samples) < len(walks):
            priority, _, prefix, excluded = heappop(heap)
            path = (
                self._completed(prefix, excluded, walks[len(samples)], rng)
                if excluded
                else walks[0]
            )
            log_probs = self.log_chance[path]
            cumulative = np.cumsum(log_probs)
            samples.append((self.piece[path], float(log_probs.sum())))

            # Partition the node's remaining paths by the step at which they diverge from this one.
            depth = len(prefix)
            with np.errstate(divide="ignore"):
                log_diverge = np.log(-np.expm1(log_probs[depth:]))
            if excluded:
                log_diverge[0] = np.logaddexp.reduce(
                    self.log_chance[self._siblings([*excluded, path[depth]])]
                )
            perturbed = (
                (cumulative - log_probs)[depth:]
                + log_diverge
                - np.log(rng.standard_exponential(len(log_diverge)))
            )
            # Only a limited number of further nodes will be examined, so prune this path's lower-scoring branches.
            for _ in range(min(len(walks) - len(samples) + 1, len(perturbed))):
                step = perturbed.argmax()
                if perturbed[step] > -inf:
                    truncated = np.logaddexp(priority, -perturbed[step])
                    child_excluded = [
                        *(excluded if step == 0 else []),
                        path[depth + step],
                    ]
                    heappush(
                        heap,
                        (
                            truncated,
                            next(tiebreaker),
                            path[: depth + step],
                            child_excluded,
                        ),
                    )
                    perturbed[step] = -inf
        threshold = -heap[0][0] if heap else -inf
        return [
            SegmentationSample(ids, score, _gumbel_log_survival(score - threshold))
            for ids, score in samples
        ]

    def _completed(
        self,
        prefix: np.ndarray,
        excluded: list,
        walk: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Complete ``prefix`` by sampling non-excluded edges to the end of the word, then following ``walk``."""
        sampled_edges = []
        candidates = self._siblings(excluded)
        while len(candidates):
            sampled_edges.append(
                candidates[
                    (
                        self.log_chance[candidates] + rng.gumbel(size=len(candidates))
                    ).argmax()
                ]
            )
            node = self.leads_to[sampled_edges[-1]]
            candidates = (
                np.arange(self.first[node], self.first[node + 1]) if node >= 0 else ()
            )
        extended_prefix = np.concatenate([prefix, sampled_edges])
        suffix_start = np.searchsorted(
            np.cumsum(self.length[walk]), self.length[extended_prefix].sum(), "right"
        )
        return np.concatenate([extended_prefix, walk[suffix_start:]])

    def _siblings(self, excluded: list) -> list[int]:
        """Return the other edges that share a source node with the ``excluded`` edges."""
        node = self.first.searchsorted(int(excluded[0]), "right") - 1
        return [
            edge
            for edge in range(self.first[node], self.first[node + 1])
            if edge not in excluded
        ]


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a Gumbel variable with location ``margin`` above a threshold exceeds it."""
    return margin if margin < -30 else log(-expm1(-exp(min(margin, 30))))
