"""A long short-term memory layer (Hochreiter and Schmidhuber, 1997) over padded sequences of word indexes."""

from dataclasses import dataclass

import numpy as np

from tallymill.models.layers import Layer

# Added to every gate's pre-activation, so that the gates start mostly open and an untrained layer retains its state.
_GATE_OFFSET = 1


@dataclass(frozen=True)
class _PackedWords:
    """A mini-batch of word sequences, packed in time-major order with the padding removed.

    ``order`` sorts the sequences by descending length, so those active at any time step form a prefix of the batch.
    Each entry of ``steps`` pairs that slice of active sequences with the corresponding slice of ``words``.
    """

    order: np.ndarray
    words: np.ndarray
    steps: list[tuple[slice, slice]]

    @classmethod
    def of(cls, indexes: np.ndarray, reverse: bool) -> "_PackedWords":
        lengths = np.count_nonzero(indexes, axis=1)
        order = np.argsort(-lengths, kind="stable")
        timesteps, positions = np.nonzero(
            np.arange(lengths.max())[:, None] < lengths[order]
        )
        seq_ids = order[positions]
        sizes = np.bincount(timesteps)
        steps = [
            (slice(size), slice(end - size, end))
            for size, end in zip(sizes.tolist(), sizes.cumsum().tolist())
        ]
        return cls(
            order,
            indexes[
                seq_ids, lengths[seq_ids] - 1 - timesteps if reverse else timesteps
            ],
            steps,
        )


def word_lstm(
    name: str, vocab_size: int, embedding_dim: int, units: int, reverse: bool
) -> Layer:
    """Build an LSTM layer that embeds each word sequence and outputs its final hidden state.

    All such layers in a network share one embedding matrix.
    """
    input_key = f"{name}.entry"
    recurrent_key = f"{name}.loop"
    bias_key = f"{name}.bias"

    def forward(weights, indexes):
        packed = _PackedWords.of(indexes, reverse)
        # Compute the input projection only once per distinct word in the mini-batch.
        unique_words, inverse_indexes = np.unique(packed.words, return_inverse=True)
        embedded = weights["embedding"][unique_words]
        gates = (embedded @ weights[input_key] + weights[bias_key])[inverse_indexes]
        input_gate, forget_gate, output_gate, candidate = np.hsplit(gates, 4)
        hidden, cell = np.zeros((2, len(indexes), units), gates.dtype)
        prev_hidden, prev_cell, tanh_cell = np.empty(
            (3, len(gates), units), gates.dtype
        )
        # A sigmoid is a shifted and scaled tanh, so one tanh over whole rows activates the gates and the candidate.
        activation_params = np.array(
            [[_GATE_OFFSET, 0], [0.5, 1], [0.5, 0]], gates.dtype
        )
        offset, scale, shift = activation_params.repeat([3 * units, units], axis=1)
        for active, step in packed.steps:
            step_gates = gates[step]
            step_hidden = hidden[active]
            step_cell = cell[active]
            prev_hidden[step], prev_cell[step] = step_hidden, step_cell
            step_gates += step_hidden @ weights[recurrent_key]
            step_gates += offset
            step_gates *= scale
            np.tanh(step_gates, step_gates)
            step_gates *= scale
            step_gates += shift
            step_cell *= forget_gate[step]
            step_cell += input_gate[step] * candidate[step]
            np.multiply(
                output_gate[step], np.tanh(step_cell, tanh_cell[step]), step_hidden
            )

        def backward(d_output, gradients):
            # The factors that do not depend on later steps are applied to all steps at once.
            d_preact = 1 - gates
            d_preact *= gates
            d_gates = d_preact.reshape(-1, 4, units)
            d_gates[:, 3] = 1 - candidate**2
            for gate, factor in enumerate(
                [candidate, prev_cell, tanh_cell, input_gate]
            ):
                d_gates[:, gate] *= factor
            d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
            d_hidden = d_output[packed.order]
            d_cell = np.zeros_like(cell)
            recurrent_t = weights[recurrent_key].T
            for active, step in reversed(packed.steps):
                d_step_preact = d_preact[step]
                d_step_hidden = d_hidden[active]
                d_step_cell = d_cell[active]
                d_step_cell += d_step_hidden * d_hidden_d_cell[step]
                d_step_preact *= np.concatenate(
                    [d_step_cell, d_step_cell, d_step_hidden, d_step_cell], axis=1
                )
                np.matmul(d_step_preact, recurrent_t, d_step_hidden)
                d_step_cell *= forget_gate[step]
            d_projection = _sum_rows_by_group(d_preact, inverse_indexes)
            gradients[recurrent_key] += prev_hidden.T @ d_preact
            gradients[input_key] += embedded.T @ d_projection
            gradients[bias_key] += d_projection.sum(axis=0)
            gradients["embedding"][unique_words] += d_projection @ weights[input_key].T

        return hidden[np.argsort(packed.order)], backward

    shapes = {
        "embedding": ((vocab_size, embedding_dim), 0.05),
        input_key: ((embedding_dim, 4 * units), embedding_dim**-0.5),
        recurrent_key: ((units, 4 * units), (4 * units) ** -0.5),
        bias_key: ((4 * units,), 0),
    }
    return Layer(forward, shapes)


def _sum_rows_by_group(rows: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sum rows by group, batching groups of equal size. Group IDs must be consecutive integers starting at 0."""
    order = np.argsort(group_ids, kind="stable")
    sizes = np.bincount(group_ids)
    starts = sizes.cumsum() - sizes
    sums = np.empty((len(sizes), rows.shape[1]), rows.dtype)
    for size in np.unique(sizes):
        batch_groups = np.flatnonzero(sizes == size)
        sums[batch_groups] = rows[
            order[starts[batch_groups] + np.arange(size)[:, None]]
        ].sum(axis=0, dtype=float)
    return sums
