"""A small character-level BiLSTM-CRF for tagging spans in text.

Tags use BIO encoding: 0 is outside, and kind k has begin tag 2k + 1 and inside tag 2k + 2. Gates and cells
use clipping instead of sigmoid and tanh, which makes the network cheap enough to run over an entire corpus.
Arrays batch windows along the last axis and stack the forward and backward directions. A state vector
concatenates the hidden units, a constant 1 for the bias, and the embedding of the next input character.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

from backsight.llm.tasks import lengths_to_offsets, code_points, chunk_ranges

EMBEDDING, HIDDEN = 8, 12
# Adjacent windows overlap by 2 * MARGIN. Each character is scored by the window whose core contains it.
CORE, MARGIN = 320, 32
_WINDOW_BATCH_SIZE = 1200
_TRAINING_WINDOW, _TRAINING_BATCH = 80, 48
_NOT_ASCII, _EDGE = 128, 129


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Weights(NamedTuple):
    """Trainable parameters. Per direction, `gates` projects the full state and `outputs` the hidden and bias units."""

    embedding: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray


def _build_symbol_features() -> np.ndarray:
    """Build embedding inputs: character class flags plus a one-hot encoding, downweighted if the symbol has a class."""
    predicates = (str.islower, str.isupper, str.isalpha, str.isdigit, str.isspace)
    characters = [*map(chr, range(_NOT_ASCII)), "é", " "]
    class_flags = np.array(
        [[predicate(character) for predicate in predicates] for character in characters]
    )
    return np.hstack(
        [class_flags, np.diag(np.where(class_flags.any(1), 0.15, 1.0))]
    ).astype(np.float32)


_SYMBOL_FEATURES = _build_symbol_features()


@dataclass(frozen=True)
class Tagger:
    """A trained model and the span kinds it predicts."""

    kinds: tuple[str, ...]
    weights: Weights

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict spans for each text. Scores from overlapping windows are concatenated and decoded as one sequence."""
        lengths = np.array([len(text) for text in texts], np.int64)
        # Align each text to a core boundary and pad it by at least one margin, so no window covers two texts.
        offsets = lengths_to_offsets(-(-(lengths + MARGIN) // CORE) * CORE)
        # Scores take tens of bytes per character, so process texts in batches to limit memory use.
        batches = chunk_ranges(offsets, _WINDOW_BATCH_SIZE * CORE)
        return [
            spans
            for lo, hi in batches
            for spans in self._tag_together(
                texts[lo:hi], offsets[lo : hi + 1] - offsets[lo]
            )
        ]

    def _tag_together(
        self, texts: Sequence[str], offsets: np.ndarray
    ) -> list[list[Span]]:
        symbols = np.full(offsets[-1] + 2 * MARGIN, _EDGE, np.uint8)
        for text, start in zip(texts, offsets + MARGIN):
            symbols[start : start + len(text)] = _encode_symbols(text)

        spans: list[list[Span]] = [[] for _ in texts]
        for tag, start, end in _tags_to_spans(self._best_tags(symbols)):
            text_idx = np.searchsorted(offsets, start, "right") - 1
            spans[text_idx].append(
                Span(
                    self.kinds[(tag - 1) // 2],
                    int(start - offsets[text_idx]),
                    int(end - offsets[text_idx]),
                )
            )
        return spans

    def _best_tags(self, symbols: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(symbols, CORE + 2 * MARGIN)[
            ::CORE
        ]
        scores = np.zeros(
            (CORE, len(self.weights.transitions), len(windows)), np.float32
        )
        for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            core_steps = islice(
                _read(self.weights, windows[batch].T), MARGIN, MARGIN + CORE
            )
            for pos, (_, _, hidden) in enumerate(core_steps):
                forward_scores, backward_scores = self.weights.outputs @ hidden
                scores[pos, :, batch] += forward_scores
                scores[-1 - pos, :, batch] += backward_scores
        # Force the outside tag on the padding between texts.
        scores[:, 0][windows.T[MARGIN:-MARGIN] == _EDGE] = 1e6
        return decode_best_path(scores, self.weights.transitions)


def decode_best_path(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for `scores` of shape (position, tag, window), with outside as the start and end state.

    A position can be in a span only if some segment containing it could outscore the all-outside path.
    Prefix sums identify these candidate regions, and Viterbi runs only on them. The result is exact.
    """
    outside_transition = transitions[0, 0]
    gains = np.full_like(scores[:, 0], -np.inf)
    for tag in range(1, len(transitions)):
        np.maximum(
            gains,
            scores[:, tag] + (transitions[:, tag].max() - outside_transition),
            out=gains,
        )
    prefix_sums = np.concatenate([[0.0], (gains - scores[:, 0]).T.ravel()]).cumsum()
    max_segment_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    is_candidate = (
        max_segment_gain + (transitions[1:, 0].max() - outside_transition) >= -1e-3
    )

    path = np.zeros(len(is_candidate), np.uint8)
    for start, end in np.flatnonzero(
        np.diff(is_candidate, prepend=False, append=False)
    ).reshape(-1, 2):
        window_indices, positions = np.divmod(np.arange(start, end), len(scores))
        path[start:end] = _viterbi(scores[positions, :, window_indices], transitions)
    return path


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 400, seed: int = 0
) -> Tagger:
    """Train a tagger on short labelled texts, using Adam on the CRF loss of randomly sampled windows."""
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    rng = np.random.default_rng(seed)
    weights = initial_weights(1 + 2 * len(kinds), rng)
    lengths = np.array([len(text) for text, _ in examples])
    offsets = lengths_to_offsets(lengths + _TRAINING_WINDOW) + _TRAINING_WINDOW
    symbols = np.full(offsets[-1], _EDGE, np.uint8)
    tags = np.zeros(offsets[-1], np.intp)
    for (text, spans), offset in zip(examples, offsets):
        symbols[offset : offset + len(text)] = _encode_symbols(text)
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1

    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=_TRAINING_BATCH)
        shifts = rng.integers(
            -MARGIN,
            np.maximum(lengths[batch_indices] + MARGIN - _TRAINING_WINDOW, 0),
            endpoint=True,
        )
        positions = (
            offsets[batch_indices] + shifts + np.arange(_TRAINING_WINDOW)[:, None]
        )
        _, gradients = loss_and_gradients(weights, symbols[positions], tags[positions])
        clip_scale = min(
            1.0,
            5
            / (
                1e-9
                + sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            ),
        )
        learning_rate = (
            0.02
            * min(1.0, 2 * (1 - step / steps) + 0.02)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * gradient) - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return Tagger(kinds, weights)


def initial_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    """Return small random weights, with biases that leave the gates roughly half open."""

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    gates = np.concatenate(
        [
            sample_normal(0.05, 2, 4 * HIDDEN, HIDDEN + 1),
            sample_normal(0.1, 2, 4 * HIDDEN, EMBEDDING),
        ],
        2,
    )
    gates[..., HIDDEN] = np.repeat([0.5, 0.7, 0.6, 0.0], HIDDEN)
    outputs = sample_normal(0.5, 2, n_tags, HIDDEN + 1)
    outputs[:, 0, HIDDEN] = 2.0
    return Weights(
        sample_normal(0.5, _SYMBOL_FEATURES.shape[1], EMBEDDING),
        gates,
        outputs,
        sample_normal(0.01, n_tags, n_tags),
    )


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean negative log-likelihood and its gradients for a batch of shape (position, window)."""
    gates, cells, hidden = map(
        np.stack, zip(*(list(map(np.copy, step)) for step in _read(weights, symbols)))
    )
    direction_scores = weights.outputs @ hidden
    loss, d_scores, d_transitions = _crf_forward_backward(
        direction_scores[:, 0] + direction_scores[::-1, 1], weights.transitions, tags
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], 1)
    d_hidden_states = weights.outputs[..., :HIDDEN].mT @ d_scores

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, 2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    unclipped = (gates < 1) & (gates > np.repeat([0, 0, 0, -1], HIDDEN)[:, None])
    d_gates = np.concatenate([candidate, prev_cells, cells, input_gate], 2) * unclipped
    d_hidden = d_cell = 0
    for pos in reversed(range(len(symbols))):
        d_hidden = d_hidden + d_hidden_states[pos]
        d_cell = (d_cell + d_hidden * output_gate[pos]) * (np.abs(cells[pos]) < 1)
        d_gates[pos] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], 1)
        d_hidden = weights.gates[..., :HIDDEN].mT @ d_gates[pos]
        d_cell = d_cell * forget_gate[pos]

    inputs = np.stack([symbols, symbols[::-1]], 1)
    d_embedded = (d_gates.mT @ weights.gates[..., -EMBEDDING:]).reshape(-1, EMBEDDING)
    d_embedding_table = np.stack(
        [
            np.bincount(inputs.ravel(), column, len(_SYMBOL_FEATURES))
            for column in d_embedded.T
        ],
        1,
    )
    states = np.concatenate(
        [np.roll(hidden, 1, 0), (_SYMBOL_FEATURES @ weights.embedding)[inputs].mT], 2
    )
    states[0, :, :HIDDEN] = 0
    d_weights = (d_gates @ states.mT).sum(0), (d_scores @ hidden.mT).sum(0)
    return loss, Weights(
        _SYMBOL_FEATURES.T @ d_embedding_table, *d_weights, d_transitions
    )


def _encode_symbols(text: str) -> np.ndarray:
    return np.minimum(code_points(text), _NOT_ASCII)


def _read(
    weights: Weights, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the BiLSTM, yielding gates, cells, and hidden units plus the bias unit. Each step overwrites these arrays."""
    embedding_table = _SYMBOL_FEATURES @ weights.embedding
    dims = (HIDDEN + 1 + EMBEDDING, 4 * HIDDEN, HIDDEN)
    state, gates, cell = (
        np.zeros((2, dim, symbols.shape[1]), embedding_table.dtype) for dim in dims
    )
    state[:, HIDDEN] = 1
    control_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, :-HIDDEN
    ], np.split(gates, 4, 1)
    for step_symbols in np.stack([symbols, symbols[::-1]], 1):
        state[:, -EMBEDDING:] = embedding_table.take(step_symbols, 0).mT
        np.matmul(weights.gates, state, out=gates)
        control_gates.clip(0, 1, out=control_gates)
        candidate.clip(-1, 1, out=candidate)
        cell *= forget_gate
        cell += candidate * input_gate
        cell.clip(-1, 1, out=cell)
        np.multiply(cell, output_gate, out=state[:, :HIDDEN])
        yield gates, cell, state[:, : HIDDEN + 1]


def _crf_forward_backward(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward and return the mean loss and its gradients with respect to `scores` and `transitions`."""
    seq_len, n_tags, batch_size = scores.shape
    shifted_scores = scores - scores.max(1, keepdims=True)
    exp_scores = np.exp(shifted_scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((seq_len, 1, batch_size))
    for pos in range(seq_len):
        if pos:
            forward[pos] *= exp_transitions.T @ forward[pos - 1]
        scales[pos] = forward[pos].sum(0)
        forward[pos] /= scales[pos]
    exp_scores /= scales
    for pos in range(seq_len - 1, 0, -1):
        backward[pos - 1] = exp_transitions @ (exp_scores[pos] * backward[pos])

    one_hot_tags = tags[:, None] == np.arange(n_tags)[:, None]
    observed_counts = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(0)
    loss = (
        np.log(scales).sum()
        - shifted_scores[one_hot_tags].sum()
        - (observed_counts * transitions).sum()
    )
    d_scores = ((forward * backward - one_hot_tags) / batch_size).astype(scores.dtype)
    return loss / batch_size, d_scores, (expected_counts - observed_counts) / batch_size


def _viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores = transitions[0] + scores[0].astype(float)
    for pos in range(1, len(scores)):
        candidate_scores = best_scores[:, None] + transitions
        backpointers[pos], best_scores = (
            candidate_scores.argmax(0),
            candidate_scores.max(0) + scores[pos],
        )
    path = np.empty(len(scores), np.uint8)
    tag = (best_scores + transitions[:, 0]).argmax()
    for pos in reversed(range(len(scores))):
        path[pos], tag = tag, backpointers[pos, tag]
    return path


def _tags_to_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield the first tag, start and end of each span."""
    positions = np.flatnonzero(tags)
    span_tags = tags[positions].astype(int)
    is_continuation = (np.diff(positions) == 1) & (
        span_tags[1:] == span_tags[:-1] + span_tags[:-1] % 2
    )
    for span_positions in (
        np.split(positions, np.flatnonzero(~is_continuation) + 1)
        if len(positions)
        else ()
    ):
        yield int(tags[span_positions[0]]), int(span_positions[0]), int(
            span_positions[-1]
        ) + 1
