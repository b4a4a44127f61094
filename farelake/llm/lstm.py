"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class SequenceLabeller:
    """A dense layer, a bidirectional LSTM and a logistic output layer.

    Sequences are passed concatenated in one matrix, along with their ``lengths``. There is no padding, so one very
    long sequence does not increase the cost of the others in its batch.
    """

    weights: Weights

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "SequenceLabeller":
        def init_weights(rows: int, columns: int) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) / np.sqrt(rows)).astype(
                np.float32
            )

        weights = {
            "embed": init_weights(input_size, hidden_size),
            "output": init_weights(3 * hidden_size, 1)[:, 0],
        }
        for direction in _DIRECTIONS:
            unit_forget_bias = np.repeat(np.float32([0, 1, 0, 0]), hidden_size)
            weights |= {
                direction: init_weights(2 * hidden_size, 4 * hidden_size),
                f"{direction}_bias": unit_forget_bias,
            }
        return cls(weights)

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Project each item to a low-dimensional embedding, independently of the rest of its sequence."""
        return np.tanh(vectors @ self.weights["embed"])

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's positive-class logit, conditioned on its whole sequence."""
        states = [
            self._read(direction, embedded, lengths, None) for direction in _DIRECTIONS
        ]
        return np.hstack([embedded, *states]) @ self.weights["output"]

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        embedded = self.embed(vectors)
        tapes = {direction: [] for direction in _DIRECTIONS}
        features = np.hstack(
            [
                embedded,
                *(
                    self._read(name, embedded, lengths, tape)
                    for name, tape in tapes.items()
                ),
            ]
        )
        d_logits = (_sigmoid(features @ self.weights["output"]) - labels) / len(labels)
        d_embedded, *d_states = np.hsplit(np.outer(d_logits, self.weights["output"]), 3)
        gradients = {"output": d_logits @ features}
        for direction, d_state in zip(_DIRECTIONS, d_states):
            gradients |= self._unread(direction, tapes[direction], d_state, d_embedded)
        return gradients | {"embed": vectors.T @ (d_embedded * (1 - embedded**2))}

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Train on batches of (vectors, lengths, labels) using Adam with linear learning rate decay."""
        first_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-7)
                )

    def _read(
        self,
        direction: str,
        embedded: np.ndarray,
        lengths: np.ndarray,
        tape: list | None,
    ) -> np.ndarray:
        """Run the LSTM in one direction and return each item's hidden state.

        Sequences are sorted by descending length and processed as one batch, which shrinks as they end.
        """
        hidden_size = embedded.shape[1]
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        lengths = lengths[order]
        starts, stride = (
            (ends - lengths, 1) if direction == "forward" else (ends - 1, -1)
        )
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        states = np.empty_like(embedded)
        state = cell = np.zeros((len(lengths), hidden_size), embedded.dtype)
        for step, batch_size in enumerate(batch_sizes):
            indices = starts[:batch_size] + stride * step
            inputs = np.concatenate([embedded[indices], state[:batch_size]], axis=1)
            preactivations = (
                inputs @ self.weights[direction] + self.weights[f"{direction}_bias"]
            )
            gates = _sigmoid(preactivations[:, : 3 * hidden_size])
            candidate = np.tanh(preactivations[:, 3 * hidden_size :])
            prev_cell = cell[:batch_size]
            cell = (
                gates[:, :hidden_size] * candidate
                + gates[:, hidden_size : 2 * hidden_size] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            states[indices] = state = gates[:, 2 * hidden_size :] * tanh_cell
            if tape is not None:
                tape.append((indices, inputs, gates, candidate, prev_cell, tanh_cell))
        return states

    def _unread(
        self, direction: str, tape: list, d_states: np.ndarray, d_embedded: np.ndarray
    ) -> Weights:
        """Backpropagate one direction: return its weight gradients and add its input gradients to ``d_embedded``."""
        hidden_size = d_states.shape[1]
        d_weights = np.zeros_like(self.weights[direction])
        d_bias = np.zeros_like(self.weights[f"{direction}_bias"])
        d_state_next, d_cell_next = np.zeros(
            (2, len(tape[0][0]), hidden_size), d_states.dtype
        )
        for indices, inputs, gates, candidate, prev_cell, tanh_cell in reversed(tape):
            batch_size = len(indices)
            d_state = d_states[indices] + d_state_next[:batch_size]
            d_cell = (
                d_state * gates[:, 2 * hidden_size :] * (1 - tanh_cell**2)
                + d_cell_next[:batch_size]
            )
            d_gates = (
                np.hstack([d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell])
                * gates
                * (1 - gates)
            )
            d_preactivations = np.concatenate(
                [d_gates, d_cell * gates[:, :hidden_size] * (1 - candidate**2)], axis=1
            )
            d_weights += inputs.T @ d_preactivations
            d_bias += d_preactivations.sum(axis=0)
            d_inputs = d_preactivations @ self.weights[direction].T
            d_embedded[indices] += d_inputs[:, :hidden_size]
            d_state_next[:batch_size], d_cell_next[:batch_size] = (
                d_inputs[:, hidden_size:],
                d_cell * gates[:, hidden_size : 2 * hidden_size],
            )
        return {direction: d_weights, f"{direction}_bias": d_bias}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
