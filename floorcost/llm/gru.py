"""A small gated recurrent unit (GRU) network over symbols, run by each task on its partition.

The softmax is class-factored: one over symbol classes, and one within the target's class.
A symbol stream contains whole documents, each terminated by ``EOS_SYMBOL``, which also resets the
hidden state.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

NUM_CLASSES = 32
CLASS_SIZE = 32
NUM_SYMBOLS = NUM_CLASSES * CLASS_SIZE
EOS_SYMBOL = 0

EMBEDDING_DIM = 16
HIDDEN_DIM = 24
# Backpropagation is truncated to this many steps. The hidden state still carries across windows.
BPTT_STEPS = 16
# Lanes are contiguous stream segments processed as one batch. Short streams use fewer lanes to get
# more updates.
MAX_LANES = 256
MIN_LANE_LENGTH = 2_048

# A leading dimension of 3 indexes the reset gate, the update gate and the candidate state.
PARAM_SHAPES = {
    "embedding": (NUM_SYMBOLS, EMBEDDING_DIM),
    "input": (3, EMBEDDING_DIM, HIDDEN_DIM),
    "bias": (3, 1, HIDDEN_DIM),
    "recurrent": (3, HIDDEN_DIM, HIDDEN_DIM),
    "to_class": (NUM_CLASSES, HIDDEN_DIM),
    "class_bias": (NUM_CLASSES, 1),
    "to_member": (NUM_CLASSES, CLASS_SIZE, HIDDEN_DIM),
    "member_bias": (NUM_CLASSES, CLASS_SIZE, 1),
}
PARAM_SIZES = [math.prod(shape) for shape in PARAM_SHAPES.values()]
# The gate sigmoid is computed as (1 + tanh(x / 2)) / 2 to avoid overflow.
GATE_SCALES = np.array([0.5, 0.5, 1], np.float32).reshape(3, 1, 1)


def unpack_weights(weights: np.ndarray) -> SimpleNamespace:
    """Split a flat weight vector into named parameter views."""
    params = zip(PARAM_SHAPES.items(), np.split(weights, np.cumsum(PARAM_SIZES)))
    return SimpleNamespace(
        **{name: param.reshape(shape) for (name, shape), param in params}
    )


def init_weights(counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialize weights to predict the smoothed unigram distribution of ``counts``.

    Update-gate biases are spread out so that the hidden units cover short to long timescales.
    """
    weights = (
        np.random.default_rng(seed).normal(0, 0.2, sum(PARAM_SIZES)).astype(np.float32)
    )
    w = unpack_weights(weights)
    counts_by_class = (counts + 0.5).reshape(NUM_CLASSES, CLASS_SIZE, 1)
    w.to_class[:], w.to_member[:], w.bias[:] = 0, 0, 0
    w.bias[1] = np.linspace(-1, 3, HIDDEN_DIM)
    w.class_bias[:] = np.log(counts_by_class.sum(axis=1) / counts_by_class.sum())
    w.member_bias[:] = np.log(
        counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
    )
    return weights


def _forward(
    w: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
) -> SimpleNamespace:
    """Run the forward pass on (steps, lanes) inputs, caching activations for backpropagation."""
    gates = np.take(
        w.embedding @ (w.input * GATE_SCALES) + w.bias * GATE_SCALES, inputs, axis=1
    )
    recurrent = w.recurrent * GATE_SCALES
    is_eos = inputs == EOS_SYMBOL
    h_prev, gated_proj, h_next = np.empty_like(gates)
    for step in range(len(inputs)):
        h_prev[step] = state
        h_prev[step][is_eos[step]] = 0
        h_proj = h_prev[step] @ recurrent
        sigmoid_gates = gates[:2, step]
        candidate = gates[2, step]
        sigmoid_gates += h_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        reset, update = np.multiply(sigmoid_gates, 0.5, out=sigmoid_gates)
        candidate += np.multiply(reset, h_proj[2], out=gated_proj[step])
        np.tanh(candidate, out=candidate)
        state = np.subtract(h_prev[step], candidate, out=h_next[step])
        state *= update
        state += candidate
    return SimpleNamespace(
        gates=gates, fresh=is_eos, before=h_prev, recalled=gated_proj, after=h_next
    )


def _log_softmax(
    logits: np.ndarray, targets: np.ndarray, with_errors: bool
) -> np.ndarray:
    """Return the log-probability of the target row in each column.

    Overwrites ``logits``. If ``with_errors`` is set, it ends up holding the loss gradient: the
    probabilities minus the one-hot targets.
    """
    flat_idx = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_idx)
    sum_exp = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    if with_errors:
        logits *= 1 / sum_exp
        logits.ravel()[flat_idx] -= 1
    return target_logits - np.log(sum_exp)


def _predict(
    w: SimpleNamespace,
    states: np.ndarray,
    targets: np.ndarray,
    with_errors: bool = False,
) -> SimpleNamespace:
    """Evaluate the class and within-class softmaxes for all states.

    The returned ``states`` and ``errors`` are sorted by target class, as given by ``order``.
    The log-probabilities in ``logs`` stay in input order.
    """
    order = np.argsort((targets // CLASS_SIZE).astype(np.uint8), kind="stable")
    classes, members = np.divmod(targets[order], CLASS_SIZE)
    bounds = np.searchsorted(classes, np.arange(NUM_CLASSES + 1)).tolist()
    groups = [
        (class_id, slice(*span))
        for class_id, span in enumerate(pairwise(bounds))
        if span[0] < span[1]
    ]
    # A trailing row of ones folds the biases into the matrix products.
    augmented_states = np.ones((HIDDEN_DIM + 1, len(order)), states.dtype)
    augmented_states[:-1] = states.take(order, axis=0).T
    class_logits = np.hstack([w.to_class, w.class_bias]) @ augmented_states
    member_logits = np.empty((CLASS_SIZE, len(order)), states.dtype)
    member_weights = np.dstack([w.to_member, w.member_bias])
    for class_id, class_slice in groups:
        np.matmul(
            member_weights[class_id],
            augmented_states[:, class_slice],
            out=member_logits[:, class_slice],
        )
    log_probs = np.empty(len(order), states.dtype)
    log_probs[order] = _log_softmax(class_logits, classes, with_errors)
    log_probs[order] += _log_softmax(member_logits, members, with_errors)
    return SimpleNamespace(
        logs=log_probs,
        order=order,
        states=augmented_states.T,
        groups=groups,
        errors=(class_logits, member_logits),
    )


def compute_gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of a window's mean negative log-likelihood and its final hidden state."""
    gradient = np.zeros_like(weights)
    w = unpack_weights(weights)
    dw = unpack_weights(gradient)
    cache = _forward(w, inputs, state)
    output = _predict(
        w, cache.after.reshape(-1, HIDDEN_DIM), targets.ravel(), with_errors=True
    )

    d_class_logits, d_member_logits = output.errors
    dw.to_class[:], dw.class_bias[:] = np.hsplit(
        d_class_logits @ output.states, [HIDDEN_DIM]
    )
    d_member_weights = np.zeros(
        (NUM_CLASSES, CLASS_SIZE, HIDDEN_DIM + 1), weights.dtype
    )
    d_sorted_states = d_class_logits.T @ w.to_class
    for class_id, class_slice in output.groups:
        np.matmul(
            d_member_logits[:, class_slice],
            output.states[class_slice],
            out=d_member_weights[class_id],
        )
        d_sorted_states[class_slice] += (
            d_member_logits[:, class_slice].T @ w.to_member[class_id]
        )
    dw.to_member[:], dw.member_bias[:] = np.dsplit(d_member_weights, [HIDDEN_DIM])
    d_h_next = np.empty_like(cache.after)
    d_h_next.reshape(-1, HIDDEN_DIM)[output.order] = d_sorted_states

    # This is the last use of each step's gate activations, so their gradients overwrite them.
    recurrent_transposed = np.ascontiguousarray(w.recurrent.swapaxes(1, 2))
    d_state = 0
    d_h_proj = np.empty_like(cache.gates[:, 0])
    for step in reversed(range(len(inputs))):
        (reset, update, candidate), d_state = (
            cache.gates[:, step],
            d_state + d_h_next[step],
        )
        d_carry = d_state * update
        np.multiply(d_carry, cache.before[step] - cache.after[step], out=d_h_proj[1])
        d_candidate = np.multiply(
            d_state - d_carry, 1 - candidate * candidate, out=candidate
        )
        np.multiply(d_candidate, reset, out=d_h_proj[2])
        np.multiply(d_candidate - d_h_proj[2], cache.recalled[step], out=d_h_proj[0])
        cache.gates[:2, step] = d_h_proj[:2]
        dw.recurrent += cache.before[step].T @ d_h_proj
        d_state = sum(d_h_proj @ recurrent_transposed, d_carry)
        d_state[cache.fresh[step]] = 0

    d_gates = cache.gates.reshape(3, -1, HIDDEN_DIM)
    symbols = inputs.ravel()
    dw.input[:] = w.embedding.take(symbols, axis=0).T @ d_gates
    dw.bias[:] = np.ones((1, len(symbols)), weights.dtype) @ d_gates
    d_inputs = sum(d_gates @ np.ascontiguousarray(w.input.swapaxes(1, 2)))
    for dim in range(EMBEDDING_DIM):
        dw.embedding[:, dim] = np.bincount(symbols, d_inputs[:, dim], NUM_SYMBOLS)
    return gradient / targets.size, cache.after[-1]


def _iter_windows(
    lane_bounds: np.ndarray, cells: int, max_steps: int
) -> Iterator[np.ndarray]:
    """Yield (steps, lanes) arrays of stream positions that cover each lane once, in order.

    Lanes are sorted longest first, so finished lanes drop off the end of the batch.
    """
    longest_first = np.argsort(-np.diff(lane_bounds), kind="stable")
    starts = lane_bounds[longest_first]
    lengths = np.diff(lane_bounds)[longest_first]
    offset = 0
    while n_lanes := np.count_nonzero(lengths > offset):
        n_steps = min(
            max(cells // n_lanes, 1), max_steps, lengths[n_lanes - 1] - offset
        )
        yield starts[:n_lanes] + np.arange(offset, offset + n_steps)[:, None]
        offset += n_steps


def train(
    weights: np.ndarray, streams: Iterable[np.ndarray], rate: float
) -> tuple[np.ndarray, int]:
    """Train for one epoch with Adam and truncated BPTT. Return the new weights and symbol count."""
    weights, first_moment, second_moment = (
        weights.copy(),
        np.zeros_like(weights),
        np.zeros_like(weights),
    )
    n_updates = n_symbols = 0
    for stream in streams:
        n_lanes = min(max(len(stream) // MIN_LANE_LENGTH, 1), MAX_LANES)
        lane_bounds = np.arange(n_lanes + 1) * len(stream) // n_lanes
        inputs = np.roll(stream, 1)
        state = np.zeros((n_lanes, HIDDEN_DIM), weights.dtype)
        for positions in _iter_windows(lane_bounds, n_lanes * BPTT_STEPS, BPTT_STEPS):
            gradient, state = compute_gradient(
                weights,
                inputs[positions],
                stream[positions],
                state[: positions.shape[1]],
            )
            gradient /= max(float(np.linalg.norm(gradient)), 1)
            n_updates += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - 0.99**n_updates) / (1 - 0.9**n_updates)
            # Small windows have noisier gradients, so scale down the step size.
            step_size = (
                rate
                * bias_correction
                * math.sqrt(positions.size / (MAX_LANES * BPTT_STEPS))
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        n_symbols += len(stream)
    return weights, n_symbols


def compute_log_probabilities(weights: np.ndarray, stream: np.ndarray) -> np.ndarray:
    """Return each symbol's natural log-probability given the preceding symbols in its document."""
    w = unpack_weights(weights)
    log_probs = np.empty(len(stream), weights.dtype)
    doc_starts = np.concatenate([[0], np.flatnonzero(stream == EOS_SYMBOL) + 1])
    lane_bounds = np.unique(
        doc_starts[
            np.searchsorted(doc_starts, np.linspace(0, len(stream), MAX_LANES + 1))
        ]
    )
    inputs = np.roll(stream, 1)
    state = np.zeros((len(lane_bounds) - 1, HIDDEN_DIM), weights.dtype)
    for positions in _iter_windows(lane_bounds, MAX_LANES * BPTT_STEPS, len(stream)):
        states = _forward(w, inputs[positions], state[: positions.shape[1]]).after
        log_probs[positions.ravel()] = _predict(
            w, states.reshape(-1, HIDDEN_DIM), stream[positions].ravel()
        ).logs
        state = states[-1]
    return log_probs
