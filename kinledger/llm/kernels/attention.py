"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only bags have labels. With passage features x the model is

    h = tanh(x E + e)                                   passage encoding
    a = softmax over the bag of (tanh(h V) * sigmoid(h U)) w     attention weight
    score = sigmoid((sum of a h) c + b)
"""

from dataclasses import dataclass

import numpy as np

from kinledger.llm.kernels.text import Ragged

ENCODING, ATTENTION = 24, 12
STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class GatedAttention:
    """Model ``weights``, keyed by the symbols above, and the feature mean (``centre``) subtracted from the inputs."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray

    @classmethod
    def fit(cls, bags: Ragged, labels: np.ndarray, seed: int = 0) -> "GatedAttention":
        """Minimise cross-entropy loss with Adam. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = bags.values.shape[1]
        shapes = {
            "E": (num_features, ENCODING),
            "V": (ENCODING, ATTENTION),
            "U": (ENCODING, ATTENTION),
            "w": (ATTENTION,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {"e": np.zeros(ENCODING), "c": np.zeros(ENCODING), "b": np.zeros(1)}
        model = cls(
            weights,
            bags.values.sum(axis=0, dtype=np.float64) / max(len(bags.values), 1),
        )

        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, STEPS + 1) if len(bags) else ():
            # Weight repeatedly sampled bags instead of copying them, so a batch never exceeds the training sample.
            indices, counts = np.unique(
                rng.integers(len(bags), size=BAGS_PER_STEP), return_counts=True
            )
            batch = Ragged.of_lengths(
                np.concatenate([bags[i] for i in indices]), bags.lengths[indices]
            )
            step_size = (
                LEARNING_RATE
                * (1 - step / STEPS)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                batch, labels[indices], counts
            ).items():
                gradient = gradient + (name != "b") * WEIGHT_DECAY * weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def judge(self, bags: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return each bag's predicted score and the attention weights of its passages."""
        *_, attention, _, scores = self._forward(bags)
        return scores, Ragged(attention, bags.offsets)

    def gradients(
        self, bags: Ragged, labels: np.ndarray, counts: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Compute the mean cross-entropy gradient for each parameter, optionally weighting bags by ``counts``."""
        x, h, activation, gate, attention, pooled, scores = self._forward(bags)
        weights, bag_ids = self.weights, bags.owners()
        error = (scores - labels) * (
            1 / len(bags) if counts is None else counts / counts.sum()
        )
        grad_logit = attention * error[bag_ids] * ((h - pooled[bag_ids]) @ weights["c"])
        grad_gated = np.outer(grad_logit, weights["w"])
        grad_hv = grad_gated * gate * (1 - activation**2)
        grad_hu = grad_gated * activation * gate * (1 - gate)
        grad_h = (
            np.outer(attention * error[bag_ids], weights["c"])
            + grad_hv @ weights["V"].T
            + grad_hu @ weights["U"].T
        )
        grad_encoding = grad_h * (1 - h**2)
        return {
            "E": x.T @ grad_encoding,
            "e": grad_encoding.sum(axis=0),
            "V": h.T @ grad_hv,
            "U": h.T @ grad_hu,
            "w": grad_logit @ (activation * gate),
            "c": error @ pooled,
            "b": error.sum(keepdims=True),
        }

    def _forward(self, bags: Ragged) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_starts = bags.offsets[:-1]
        bag_ids = bags.owners()
        x = bags.values - self.centre
        h = np.tanh(x @ weights["E"] + weights["e"])
        activation = np.tanh(h @ weights["V"])
        gate = _sigmoid(h @ weights["U"])
        exp_logits = np.exp((activation * gate) @ weights["w"])
        attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * h, bag_starts)
        return (
            x,
            h,
            activation,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["c"] + weights["b"]),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
