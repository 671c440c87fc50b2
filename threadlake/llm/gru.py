"""A small bidirectional gated recurrent unit (GRU) network for per-byte text classification.

The gates use a hard sigmoid and the candidate state uses softsign. Unlike exp and tanh, these are
cheap enough to run on every byte of a corpus. Arrays have shape (time, direction, unit, sequence),
so each time step is a few operations vectorized over the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Padding token for short sequences. Its update gate is 0, so it leaves the hidden state unchanged.
PADDING = 256

_DIRECTIONS = 2


@dataclass(frozen=True)
class ByteTagger:
    """GRU weights. ``inputs`` and ``recurrent`` concatenate update, reset and candidate weights."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, units: int, num_classes: int, rng: np.random.Generator
    ) -> ByteTagger:
        """Initialize random weights with ``units`` per direction and gates biased to 0.5."""
        inputs = rng.normal(0, 0.1, (_DIRECTIONS, PADDING + 1, 3 * units))
        inputs[:, :, : 2 * units] += 0.5
        inputs[:, PADDING, :units] = -1e4
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (_DIRECTIONS, 3 * units, units))
        outputs = rng.normal(0, 1 / np.sqrt(units), (_DIRECTIONS, num_classes, units))
        weights = (inputs, recurrent, outputs, np.zeros((num_classes, 1)))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return (time, class, sequence) probabilities for (time, sequence) byte tokens."""
        logits = np.zeros(
            (len(tokens), len(self.bias), tokens.shape[1]), self.bias.dtype
        )
        for t, (state, *_) in enumerate(self._steps(tokens)):
            forward, backward = self.outputs @ state
            logits[t] += forward
            logits[-1 - t] += backward
        return _softmax(logits + self.bias)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate mean per-byte cross-entropy through time; return gradients in field order."""
        states, prev_states, gates, candidates, candidate_projs = map(
            np.array, zip(*self._steps(tokens))
        )
        units = states.shape[2]
        valid_mask = (tokens != PADDING)[:, None]
        direction_logits = self.outputs @ states
        grad_logits = _softmax(
            direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        )
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (valid_mask / valid_mask.sum()).astype(grad_logits.dtype)
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = self.outputs.mT @ grad_direction_logits

        # Local derivatives of each new state w.r.t. its step's inputs, independent of later steps.
        update = gates[:, :, :units]
        reset = gates[:, :, units:]
        grad_candidate = update * (1 - np.abs(candidates)) ** 2
        grad_input_proj = np.concatenate(
            [
                candidates - prev_states,
                grad_candidate * candidate_projs,
                grad_candidate,
            ],
            2,
        )
        grad_input_proj[:, :, : 2 * units] *= (gates > 0) & (gates < 1)
        grad_recurrent_proj = grad_input_proj.copy()
        grad_recurrent_proj[:, :, 2 * units :] *= reset

        grad_from_next_step = np.zeros_like(states[0])
        for t in reversed(range(len(tokens))):
            grad_state = grad_from_outputs[t] + grad_from_next_step
            grad_state_tiled = np.tile(grad_state, (1, 3, 1))
            grad_input_proj[t] *= grad_state_tiled
            grad_recurrent_proj[t] *= grad_state_tiled
            grad_from_next_step = (
                grad_state * (1 - update[t])
                + self.recurrent.mT @ grad_recurrent_proj[t]
            )

        flat_indices = (
            _embedding_indices(tokens)[:, :, None] * (3 * units)
            + np.arange(3 * units)[:, None]
        )
        grad_embeddings = np.bincount(
            flat_indices.ravel(), grad_input_proj.ravel(), self.inputs.size
        )
        return [
            grad_embeddings.reshape(self.inputs.shape),
            (grad_recurrent_proj @ prev_states.mT).sum(axis=0),
            (grad_direction_logits @ states.mT).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.04,
    ) -> None:
        """Train the weights in place with Adam on batches of sequences and their labels."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            gradients = self.gradients(*next_batch())
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
            step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                clipped = gradient / max(1, grad_norm)
                first_moment += 0.1 * (clipped - first_moment)
                second_moment += 0.01 * (clipped**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _steps(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Run both directions, yielding each step's hidden state and intermediates for backprop."""
        units = self.recurrent.shape[-1]
        embeddings = self.inputs.reshape(-1, 3 * units)
        state = np.zeros((_DIRECTIONS, units, tokens.shape[1]), embeddings.dtype)
        for indices in _embedding_indices(tokens):
            input_proj = np.ascontiguousarray(embeddings.take(indices, axis=0).mT)
            recurrent_proj = self.recurrent @ state
            gates = (input_proj[:, : 2 * units] + recurrent_proj[:, : 2 * units]).clip(
                0, 1
            )
            candidate = (
                input_proj[:, 2 * units :]
                + gates[:, units:] * recurrent_proj[:, 2 * units :]
            )
            candidate /= 1 + np.abs(candidate)
            prev_state = state
            state = state + gates[:, :units] * (candidate - state)
            yield state, prev_state, gates, candidate, recurrent_proj[:, 2 * units :]


def _embedding_indices(tokens: np.ndarray) -> np.ndarray:
    """Return row indices into the two stacked embedding tables, per time step and direction."""
    return np.stack([tokens, tokens[::-1] + (PADDING + 1)], axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
