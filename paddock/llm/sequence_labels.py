"""A character-level tagger: a bidirectional LSTM scores labels, a conditional random field chooses the sequence.

Trained and applied with numpy alone.  Labels come in pairs that begin and
continue a span; the transitions of the field rule out a span that continues
without having begun.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Printable ASCII characters have their own symbol; so have ends of text, line breaks, other letters and the rest.
PADDING, BREAK, LETTER, OTHER = 0, 1, 2, 3
SYMBOLS = 4 + 95
HIDDEN = 24
IMPOSSIBLE = -1e4


def encode(text: str, length: int) -> np.ndarray:
    """Symbols of a text, filled up to a length."""
    codes = np.frombuffer(text[:length].encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    symbols = np.where((codes >= 32) & (codes < 127), codes - 28, OTHER)
    symbols[(codes == 9) | (codes == 10) | (codes == 13)] = BREAK
    for place in np.flatnonzero(codes >= 128):
        symbols[place] = LETTER if text[place].isalpha() else OTHER
    return np.pad(symbols, (0, length - len(symbols)), constant_values=PADDING)


class Tagger(NamedTuple):
    """Weights: input and recurrent ones for each direction, label scores, and label transitions.

    Label 0 is outside any span; labels 2k + 1 and 2k + 2 begin and continue a span of kind k.
    """

    inputs: np.ndarray  # direction, symbol, 4 gates x hidden
    recurrent: np.ndarray  # direction, hidden, 4 gates x hidden
    output: np.ndarray  # 2 x hidden, labels
    bias: np.ndarray
    transitions: np.ndarray


def allowed(labels: int) -> np.ndarray:
    """Which label may follow which: a span continues only where one of its kind is open."""
    after = np.arange(labels)
    continues = (after > 0) & (after % 2 == 0)
    return ~continues | (after[:, None] == after) | (after[:, None] == after - 1)


def new_tagger(kinds: int, seed: int = 1) -> Tagger:
    draw, labels = np.random.default_rng(seed), 2 * kinds + 1
    random = lambda *shape: (draw.normal(size=shape) / np.sqrt(HIDDEN)).astype(np.float32)
    inputs = random(2, SYMBOLS, 4 * HIDDEN)
    inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember by default
    return Tagger(inputs, random(2, HIDDEN, 4 * HIDDEN), random(2 * HIDDEN, labels), np.zeros(labels, np.float32), np.zeros((labels, labels), np.float32))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class _Pass:
    """One run of both directions over a batch of symbol rows, kept for the way back if it is for training."""

    def __init__(self, tagger: Tagger, symbols: np.ndarray, training: bool = False):
        self.both = np.stack([symbols, symbols[:, ::-1]])
        _, rows, self.length = self.both.shape
        hidden = np.zeros((2, rows, HIDDEN), np.float32)
        cell, self.steps, states = hidden, [], np.empty((self.length, 2, rows, HIDDEN), np.float32)
        for t in range(self.length):
            gates = tagger.inputs[np.arange(2)[:, None], self.both[:, :, t]] + hidden @ tagger.recurrent
            gates[..., : 3 * HIDDEN] = _sigmoid(gates[..., : 3 * HIDDEN])
            gates[..., 3 * HIDDEN :] = np.tanh(gates[..., 3 * HIDDEN :])
            take, keep, show, new = np.split(gates, 4, axis=-1)
            before, cell = cell, keep * cell + take * new
            shown = np.tanh(cell)
            if training:
                self.steps.append((gates, before, shown, hidden))
            hidden = states[t] = show * shown
        self.states = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)  # position, row, 2 x hidden
        self.scores = self.states @ tagger.output + tagger.bias

    def gradients(self, tagger: Tagger, scores: np.ndarray) -> list[np.ndarray]:
        """Gradients of the first four weights from those of the label scores."""
        output = np.tensordot(self.states, scores, ((0, 1), (0, 1)))
        down = scores @ tagger.output.T
        down = np.stack([down[..., :HIDDEN], down[::-1, :, HIDDEN:]], axis=1)
        changes, recurrent = np.empty((self.length, *self.steps[0][0].shape), np.float32), np.zeros_like(tagger.recurrent)
        hidden = cell = np.zeros_like(down[0])
        for t in reversed(range(self.length)):
            gates, before, shown, previous = self.steps[t]
            take, keep, show, new = np.split(gates, 4, axis=-1)
            hidden = hidden + down[t]
            cell = cell + hidden * show * (1 - shown**2)
            change = np.concatenate([cell * new * take * (1 - take), cell * before * keep * (1 - keep), hidden * shown * show * (1 - show), cell * take * (1 - new**2)], axis=-1)
            changes[t] = change
            recurrent += previous.transpose(0, 2, 1) @ change
            hidden, cell = change @ tagger.recurrent.transpose(0, 2, 1), cell * keep
        inputs = np.stack([
            (np.arange(SYMBOLS)[:, None] == self.both[d].T.reshape(-1)).astype(np.float32) @ changes[:, d].reshape(-1, 4 * HIDDEN) for d in range(2)
        ])
        return [inputs, recurrent, output, scores.sum((0, 1))]


def _weights(tagger: Tagger) -> np.ndarray:
    return np.where(allowed(len(tagger.bias)), np.exp(tagger.transitions), 0).astype(np.float32)


def _field(tagger: Tagger, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label at every position, and the expected number of each transition."""
    weights = _weights(tagger)
    local = np.exp(scores - scores.max(-1, keepdims=True)) + 1e-12
    local[0] *= allowed(len(tagger.bias))[0]  # the text begins as if outside
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(-1, keepdims=True)
    for t in range(1, len(local)):
        now = ahead[t - 1] @ weights * local[t]
        ahead[t] = now / now.sum(-1, keepdims=True)
    expected = np.zeros_like(weights)
    for t in reversed(range(len(local) - 1)):
        coming = local[t + 1] * back[t + 1]
        now = coming @ weights.T
        total = (ahead[t] * now).sum(-1, keepdims=True)
        expected += ahead[t].T @ (coming / total) * weights
        back[t] = now / now.sum(-1, keepdims=True)
    likely = ahead * back
    return likely / likely.sum(-1, keepdims=True), expected


def train(symbols: np.ndarray, labels: np.ndarray, kinds: int, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 1) -> Tagger:
    """Fit a tagger to rows of symbols and labels by gradient descent (Adam) on the field's likelihood."""
    tagger, draw = new_tagger(kinds, seed), np.random.default_rng(seed)
    means, squares = ([np.zeros_like(weight) for weight in tagger] for _ in range(2))
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(symbols), batch)
        run, told = _Pass(tagger, symbols[rows], training=True), labels[rows].T
        likely, expected = _field(tagger, run.scores)
        likely[np.arange(len(told))[:, None], np.arange(batch), told] -= 1
        np.subtract.at(expected, (told[:-1].ravel(), told[1:].ravel()), 1)
        gradients = [gradient / batch for gradient in (*run.gradients(tagger, likely), expected)]
        norm = np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients))
        speed = rate * min(1, 5 * (1 - (step - 1) / steps)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weight, gradient, mean, square in zip(tagger, gradients, means, squares, strict=True):
            gradient = gradient * min(1.0, 5.0 / norm)
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weight -= (speed * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)
    return tagger


def best_labels(tagger: Tagger, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest label sequence of each row (Viterbi), and the probability of each of its labels."""
    scores = _Pass(tagger, symbols).scores
    transitions = np.where(allowed(len(tagger.bias)), tagger.transitions, IMPOSSIBLE)
    total = scores[0] + np.where(allowed(len(tagger.bias))[0], 0, IMPOSSIBLE)
    came = np.empty(scores.shape, np.int8)
    for t in range(1, len(scores)):
        paths = total[:, :, None] + transitions
        came[t] = paths.argmax(1)
        total = paths.max(1) + scores[t]
    labels = np.empty(scores.shape[:2], np.int64)
    labels[-1] = total.argmax(1)
    for t in reversed(range(1, len(scores))):
        labels[t - 1] = came[t][np.arange(len(total)), labels[t]]
    likely, _ = _field(tagger, scores)
    return labels.T, np.take_along_axis(likely, labels[:, :, None], 2)[:, :, 0].T
