"""A small bidirectional LSTM in NumPy for binary sequence labeling."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from chattally.llm.batches import lengths_to_offsets, offsets_to_parent_indices

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class EmbeddingBags:
    """Embedding indices per item. An item's embeddings are summed and multiplied by ``scale``."""

    rows: np.ndarray
    offsets: np.ndarray
    scale: np.ndarray

    def embed(self, table: np.ndarray) -> np.ndarray:
        bag_indices = offsets_to_parent_indices(self.offsets)
        n_bags = len(self.scale)
        sums = [np.bincount(bag_indices, column[self.rows], n_bags) for column in table]
        return (np.array(sums) * self.scale).T

    def gradient(self, table: np.ndarray, grad_embeddings: np.ndarray) -> np.ndarray:
        grad_rows = np.repeat(
            grad_embeddings.T * self.scale, np.diff(self.offsets), axis=1
        )
        sums = [np.bincount(self.rows, grad, table.shape[1]) for grad in grad_rows]
        return np.array(sums, table.dtype)


@dataclass(frozen=True)
class Sequences:
    """A batch of sequences, where sequence ``s`` spans items ``offsets[s]:offsets[s + 1]``."""

    offsets: np.ndarray
    numbers: np.ndarray
    bags: dict[str, EmbeddingBags]


def init_weights(
    n_numeric_features: int,
    table_shapes: dict[str, tuple[int, int]],
    hidden: int,
    seed: int,
) -> Weights:
    """Initialize the weights. Embeddings start at zero so that unseen features have no effect."""
    rng = np.random.default_rng(seed)
    input_size = n_numeric_features + sum(
        dimension for dimension, _ in table_shapes.values()
    )
    weights = {name: np.zeros(shape) for name, shape in table_shapes.items()} | {
        "from_input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden)),
        "from_state": rng.normal(0, 0.5 * hidden**-0.5, (2, hidden, 4 * hidden)),
        "gate_bias": np.zeros((2, 1, 4 * hidden)),
        "state_vote": rng.normal(0, hidden**-0.5, (2, hidden, 1)),
        "input_vote": rng.normal(0, input_size**-0.5, input_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, batch: Sequences) -> tuple[np.ndarray, Callable]:
    """Return each item's logit and a function that maps logit gradients to weight gradients.

    Each time step is vectorized over all sequences and both directions. Axis 0 is the direction.
    """
    embeddings = [bags.embed(weights[name]) for name, bags in batch.bags.items()]
    inputs = np.hstack([*embeddings, batch.numbers], dtype=weights["bias"].dtype)
    order, steps = _pack_sequences(batch.offsets)
    gates = inputs[order] @ weights["from_input"] + weights["gate_bias"]
    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
    cells, states, prev_cells, prev_states = (np.zeros_like(in_gate) for _ in range(4))
    sigmoid_slice = slice(3 * in_gate.shape[2])
    for prev, curr in steps:
        prev_cells[:, curr], prev_states[:, curr] = cells[:, prev], states[:, prev]
        preactivations = gates[:, curr] + prev_states[:, curr] @ weights["from_state"]
        gates[:, curr] = np.tanh(preactivations)
        gates[:, curr, sigmoid_slice] = (
            1 + np.tanh(preactivations[:, :, sigmoid_slice] / 2)
        ) / 2
        cells[:, curr] = (
            forget_gate[:, curr] * prev_cells[:, curr]
            + in_gate[:, curr] * candidate[:, curr]
        )
        states[:, curr] = out_gate[:, curr] * np.tanh(cells[:, curr])
    state_logits = np.bincount(
        order.ravel(), (states @ weights["state_vote"]).ravel(), len(inputs)
    )

    def backward(grad_logits: np.ndarray) -> Weights:
        grad_state_logits = grad_logits.astype(gates.dtype)[order][:, :, None]
        grad_states = grad_state_logits * weights["state_vote"].mT
        grad_cells = np.zeros_like(cells)
        tanh_cells = np.tanh(cells)
        grad_gates = 1 - gates**2
        grad_gates[:, :, sigmoid_slice] = (gates * (1 - gates))[:, :, sigmoid_slice]
        grad_gates *= np.concatenate(
            (candidate, prev_cells, tanh_cells, in_gate), axis=2
        )
        for prev, curr in reversed(steps):
            grad_state = grad_states[:, curr]
            grad_cell = grad_cells[:, curr] + grad_state * out_gate[:, curr] * (
                1 - tanh_cells[:, curr] ** 2
            )
            grad_gates[:, curr] *= np.concatenate(
                (grad_cell, grad_cell, grad_state, grad_cell), axis=2
            )
            grad_states[:, prev] += grad_gates[:, curr] @ weights["from_state"].mT
            grad_cells[:, prev] = grad_cell * forget_gate[:, curr]
        grad_inputs = np.outer(grad_logits, weights["input_vote"])
        for item_indices, grad in zip(order, grad_gates @ weights["from_input"].mT):
            grad_inputs[item_indices] += grad
        grad_embeddings = np.split(
            grad_inputs, np.cumsum([emb.shape[1] for emb in embeddings]), axis=1
        )
        return {
            name: bags.gradient(weights[name], grad_embedding)
            for (name, bags), grad_embedding in zip(batch.bags.items(), grad_embeddings)
        } | {
            "from_input": inputs[order].mT @ grad_gates,
            "from_state": prev_states.mT @ grad_gates,
            "gate_bias": grad_gates.sum(axis=1, keepdims=True),
            "state_vote": states.mT @ grad_state_logits,
            "input_vote": grad_logits @ inputs,
            "bias": grad_logits.sum(keepdims=True),
        }

    return state_logits + inputs @ weights["input_vote"] + weights["bias"], backward


def train(
    weights: Weights,
    batches: Iterable[tuple[Sequences, np.ndarray]],
    steps: int,
    rate: float,
) -> Weights:
    """Minimize logistic loss using Adam with weight decay and linear learning rate decay."""
    weights = {name: values.copy() for name, values in weights.items()}
    moments = {
        name: np.zeros((2, *values.shape), values.dtype)
        for name, values in weights.items()
    }
    for step, (batch, labels) in zip(range(1, steps + 1), batches):
        logits, backward = forward(weights, batch)
        learning_rate = rate * (1 - (step - 1) / steps)
        for name, gradient in backward(
            ((1 + np.tanh(logits / 2)) / 2 - labels) / len(logits)
        ).items():
            exp_avg, exp_avg_sq = moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
            weights[name] -= learning_rate * (update + 0.02 * weights[name])
    return weights


def _pack_sequences(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the time-major item order for each direction and each step's (previous, current)
    slices into it. The first step is its own predecessor, which gives it a zero initial state.
    """
    sequence_ids = offsets_to_parent_indices(offsets)
    positions = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    forward_order = np.lexsort((-np.diff(offsets)[sequence_ids], positions))
    reverse_order = (offsets[sequence_ids + 1] - 1 - positions)[forward_order]
    step_offsets = lengths_to_offsets(np.bincount(positions)).tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip([0, *step_offsets], pairwise(step_offsets))
    ]
    return np.stack((forward_order, reverse_order)), steps
