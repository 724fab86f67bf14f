"""A character-level bidirectional LSTM with a CRF layer, run on batches of equal-length windows.

Arrays are laid out as (position, ..., window), so one time step across all windows is a single matrix product. Tags use
BIO encoding: 0 is "outside", and entity type ``k`` has begin tag ``2k + 1`` and inside tag ``2k + 2``. See Lample et
al., "Neural architectures for named entity recognition", 2016.

Gates use a hard sigmoid and the other activations use softsign. Each character in the corpus needs 80 activations,
and on common processors using tanh instead would cost more than the rest of the computation combined.
"""

from __future__ import annotations

import string

import numpy as np

from reelatlas.llm.learning import Weights, optimize_adam, init_weights

# A character's code is its first UTF-8 byte, except that space has code 0, which is also used to pad windows.
_BYTE_TO_CODE = bytes.maketrans(b" \0", b"\0 ")
# A character's embedding is its class embedding plus its own, so rare characters still get a useful representation.
# The last class covers all unlisted characters.
_CHAR_CLASSES = [
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_CODE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in _BYTE_TO_CODE
    ]
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_EMBEDDING, _HIDDEN = 7, 8
_WINDOWS_PER_STEP, _RATE = 48, 0.03
# A character has far fewer training examples than its class, so its own embedding is updated more slowly.
_CHAR_EMBEDDING_SCALE = 0.3
# Gates output 0.5 at 0 and are clipped below 1, so cell states stay bounded on windows longer than those in training.
_GATE_SLOPE, _WIDEST_OPENING = 0.2, 0.95


def encode_characters(text: bytes) -> np.ndarray:
    """Return the code of each character in a UTF-8 text."""
    return np.frombuffer(text.translate(_BYTE_TO_CODE, _CONTINUATION_BYTES), np.uint8)


def has_digit_or_punctuation(codes: np.ndarray) -> bool:
    char_classes = _CODE_TO_CHAR_CLASS[codes]
    return bool(
        (
            (char_classes >= _CHAR_CLASSES.index(string.digits))
            & (char_classes < len(_CHAR_CLASSES))
        ).any()
    )


def train(
    codes: np.ndarray, tags: np.ndarray, n_entity_types: int, steps: int, seed: int
) -> Weights:
    """Fit weights to tagged windows. If there are no tagged spans, the resulting model tags nothing."""
    rng = np.random.default_rng(seed)
    n_tags = 2 * n_entity_types + 1
    initial_weights = init_weights(
        rng, gates=(2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1)
    )
    initial_weights["gates"][:, _HIDDEN : 2 * _HIDDEN, -1] = 1
    initial_weights["embedding"] = rng.normal(
        size=(_EMBEDDING, len(_CHAR_CLASSES) + 1)
    ).astype(np.float32)
    initial_weights["characters"] = np.zeros(
        (_EMBEDDING, len(_BYTE_TO_CODE)), np.float32
    )
    initial_weights["output"] = np.zeros((2, n_tags, _HIDDEN), np.float32)
    initial_weights["output_bias"] = np.eye(n_tags, 1, dtype=np.float32)
    initial_weights["transitions"] = np.zeros((n_tags, n_tags), np.float32)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(codes.shape[1], size=_WINDOWS_PER_STEP)
        return compute_loss_and_gradients(
            weights, codes[:, batch_indices], tags[:, batch_indices]
        )[1]

    return optimize_adam(
        initial_weights, compute_batch_gradients, steps if tags.any() else 0, _RATE
    )


def compute_emissions(
    weights: Weights, codes: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute emission scores of shape (position, tag, window). ``tape`` records activations for backpropagation."""
    length, n_windows = codes.shape
    dtype = weights["gates"].dtype
    # Fold the linear part of the hard sigmoid into the gate weights, so only the clipping remains.
    folded_weights = weights["gates"].copy()
    folded_weights[:, : 3 * _HIDDEN] *= _GATE_SLOPE
    folded_weights[:, : 3 * _HIDDEN, -1] += 0.5
    embedding = (
        weights["embedding"].take(_CODE_TO_CHAR_CLASS, axis=1)
        + _CHAR_EMBEDDING_SCALE * weights["characters"]
    )
    inputs = np.zeros((2, _EMBEDDING + _HIDDEN + 1, n_windows), dtype)
    inputs[:, -1] = 1
    hidden = inputs[:, _EMBEDDING:-1]
    gates = np.empty((2, 4 * _HIDDEN, n_windows), dtype)
    sigmoid_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, : 3 * _HIDDEN
    ], _split_gates(gates)
    cell, cell_activation, scratch = np.zeros((3, 2, _HIDDEN, n_windows), dtype)
    scores = np.empty((length, len(weights["output_bias"]), n_windows), dtype)
    scores[:] = weights["output_bias"]

    for step in range(length):
        for direction, position in enumerate((step, -1 - step)):
            embedding.take(
                codes[position], axis=1, out=inputs[direction, :_EMBEDDING], mode="wrap"
            )
        np.matmul(folded_weights, inputs, out=gates)
        sigmoid_gates.clip(0, _WIDEST_OPENING, out=sigmoid_gates)
        _softsign(candidate, candidate, scratch)
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=scratch)
        _softsign(cell, cell_activation, scratch)
        if tape is not None:
            tape.append(
                (inputs.copy(), gates.copy(), cell.copy(), cell_activation.copy())
            )
        np.multiply(output_gate, cell_activation, out=hidden)
        forward_scores, backward_scores = weights["output"] @ hidden
        scores[step] += forward_scores
        scores[-1 - step] += backward_scores
    return scores


def decode_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path of each window, with shape (position, window)."""
    path = np.zeros(scores.shape[::2], np.uint8)
    # A span can only outscore "outside" if one of its positions does under best-case transitions. Skip other windows.
    gain = transitions - transitions[0, 0]
    max_gain = gain[:, 1:].max(axis=0, initial=0) + np.maximum(gain[1:, 0], 0)
    candidates = np.flatnonzero(
        ((scores[:, 1:] - scores[:, :1]).max(axis=0) + max_gain[:, None] > 0).any(
            axis=0
        )
    )
    if len(candidates):
        path[:, candidates] = viterbi(scores.take(candidates, axis=2), transitions)
    return path


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    best_scores = scores.copy()
    for step in range(1, len(scores)):
        best_scores[step] += (
            best_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    path = np.empty(scores.shape[::2], np.uint8)
    path[-1] = best_scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        path[step] = (best_scores[step] + transitions[:, path[step + 1]]).argmax(axis=0)
    return path


def compute_loss_and_gradients(
    weights: Weights, codes: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean negative log-likelihood per window, and its gradients by backpropagation through time."""
    tape, dtype = [], weights["gates"].dtype
    loss, d_scores, d_transitions = _crf_loss(
        compute_emissions(weights, codes, tape), weights["transitions"], tags
    )
    inputs, gates, cells, cell_activations = map(np.array, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
    d_output = np.stack([d_scores, d_scores[::-1]], axis=1, dtype=dtype)

    # Terms that do not depend on later time steps are vectorized across all steps.
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_gates = np.concatenate(
        [
            candidate,
            prev_cells,
            cell_activations,
            input_gate * _softsign_derivative(candidate),
        ],
        axis=2,
    )
    sigmoid_gates = gates[:, :, : 3 * _HIDDEN]
    d_gates[:, :, : 3 * _HIDDEN] *= (
        (sigmoid_gates > 0) & (sigmoid_gates < _WIDEST_OPENING)
    ) * dtype.type(_GATE_SLOPE)
    d_hidden_from_scores = weights["output"].mT @ d_output
    d_hidden_d_cell = output_gate * _softsign_derivative(cell_activations)

    d_inputs = np.empty_like(inputs)
    d_hidden = 0
    d_cell = 0
    for step in reversed(range(len(codes))):
        d_hidden = d_hidden + d_hidden_from_scores[step]
        d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(weights["gates"].mT, d_gates[step], out=d_inputs[step])
        d_hidden = d_inputs[step, :, _EMBEDDING:-1]
        d_cell = d_cell * forget_gate[step]

    d_embedded = (
        d_inputs[:, 0, :_EMBEDDING] + d_inputs[::-1, 1, :_EMBEDDING]
    ).swapaxes(0, 1)
    d_codes = np.array(
        [
            np.bincount(codes.ravel(), row.ravel(), len(_BYTE_TO_CODE))
            for row in d_embedded
        ]
    )
    gradients = {
        "gates": (d_gates @ inputs.mT).sum(axis=0),
        "embedding": np.array(
            [np.bincount(_CODE_TO_CHAR_CLASS, row) for row in d_codes]
        ),
        "characters": _CHAR_EMBEDDING_SCALE * d_codes,
        "output": (d_output @ (output_gate * cell_activations).mT).sum(axis=0),
        "output_bias": d_scores.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }
    return loss, {name: gradient.astype(dtype) for name, gradient in gradients.items()}


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return np.split(gates, 4, axis=-2)


def _softsign(values: np.ndarray, out: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    np.divide(values, scratch, out=out)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients (expected minus true counts) by forward-backward."""
    length, n_tags, n_windows = scores.shape
    potentials = np.exp(scores, dtype=np.float64)
    transition_potentials = np.exp(transitions, dtype=np.float64)
    alpha = potentials.copy()
    beta = np.ones_like(potentials)
    normalizers = np.empty((length, n_windows))
    for step in range(length):
        if step:
            alpha[step] *= transition_potentials.T @ alpha[step - 1]
        normalizers[step] = alpha[step].sum(axis=0)
        alpha[step] /= normalizers[step]
    pair_weights = np.zeros_like(transition_potentials)
    for step in range(length - 1, 0, -1):
        backward_message = potentials[step] * beta[step] / normalizers[step]
        beta[step - 1] = transition_potentials @ backward_message
        pair_weights += alpha[step - 1] @ backward_message.T

    true_tags = tags[:, None] == np.arange(n_tags)[:, None]
    true_pair_counts = np.bincount(
        (tags[:-1].astype(np.intp) * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    )
    true_pair_counts = true_pair_counts.reshape(n_tags, n_tags)
    loss = (
        np.log(normalizers).sum()
        - scores[true_tags].sum()
        - (true_pair_counts * transitions).sum()
    )
    return (
        loss / n_windows,
        (alpha * beta - true_tags) / n_windows,
        (pair_weights * transition_potentials - true_pair_counts) / n_windows,
    )
