"""A small gated recurrent network over word codes, in NumPy.

A word's probability is that of its class times its share of the class. Frequent
words have codes below ``n_words`` and stand in classes of ``CLASS`` words; each
further code is a class of its own, the last one the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CLASS = 128
# Texts read side by side, and words per window: errors are carried back through
# one window, states through all. For learning, long texts are cut into pieces.
LANES = 512
WINDOW = 16
# Words that a lane should have for learning; few texts fill fewer lanes.
FILLED = 1024
PIECE = 256
BLOCK = 512
RATE = 0.3
# Exponentials of scores up to this size fit in 32-bit numbers, sums included.
TAME = 80
NAMES = ("inputs", "recurrent", "classes", "class_bias", "words", "word_bias")


@dataclass
class Network:
    n_words: int
    weights: dict[str, np.ndarray]
    squares: dict[str, np.ndarray]

    @property
    def end(self) -> int:
        """The code that ends a text, and that a text begins after."""
        return len(self.weights["inputs"]) - 1


def new_network(counts: np.ndarray, n_words: int, hidden: int) -> Network:
    """A network that starts from the frequencies of all codes."""
    rng = np.random.default_rng(7)
    share = (counts + 0.1) / (counts + 0.1).sum()
    in_class = share[:n_words].reshape(-1, CLASS)
    class_share = np.concatenate([in_class.sum(axis=1), share[n_words:]])
    weights = {
        "inputs": rng.normal(0, 0.1, (len(counts), 3 * hidden)),
        "recurrent": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
        "classes": np.zeros((hidden, len(class_share))), "class_bias": np.log(class_share),
        "words": np.zeros((n_words, hidden)), "word_bias": np.log(in_class / in_class.sum(axis=1, keepdims=True)).ravel()}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    return Network(n_words, weights, {k: np.full_like(v, 1.0) for k, v in weights.items()})


@dataclass
class Lanes:
    """Pieces of texts side by side, as tables of steps by lanes: the code to read,
    the one to predict (-1 where a lane has ended), whether a piece begins, and the
    text. Longer lanes come first."""
    read: np.ndarray
    said: np.ndarray
    fresh: np.ndarray
    text: np.ndarray

    def windows(self, size: int, tokens: int) -> Iterator[tuple[slice, slice]]:
        """Steps and lanes of one window after the other: ``size`` steps, or more
        where few lanes are left to make up ``tokens``."""
        at = 0
        while at < len(self.read):
            active = int((self.said[at] >= 0).sum())
            steps = max(size, tokens // active)
            yield slice(at, at + steps), slice(active)
            at += steps


def side_by_side(codes: np.ndarray, bounds: np.ndarray, end: int, width: int, longest: int | None = None) -> Lanes:
    """Deal texts to ``width`` lanes. ``bounds`` are their borders in ``codes``;
    each is followed by its end. Texts above ``longest`` are cut into pieces."""
    sizes = np.diff(bounds) + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.cumsum(sizes) - sizes
    at = np.arange(len(text)) - start[text]
    told = np.full(len(text), end, np.int32)
    told[at < sizes[text] - 1] = codes
    before = np.roll(told, 1)
    before[start] = end
    begins = at == 0 if longest is None else at % longest == 0
    start = np.flatnonzero(begins)
    sizes = np.diff(start, append=len(text))
    width = min(width, len(sizes))
    # Pieces are dealt from long to short, to and fro.
    turn = np.arange(len(sizes))
    lane = np.empty(len(sizes), np.int64)
    lane[np.argsort(-sizes, kind="stable")] = np.where(turn // width % 2 == 0, turn % width, width - 1 - turn % width)
    load = np.bincount(lane, sizes, width).astype(np.int64)
    rank = np.empty(width, np.int64)
    rank[np.argsort(-load, kind="stable")] = np.arange(width)
    lane = rank[lane]
    by_lane = np.argsort(lane, kind="stable")
    ahead = np.cumsum(sizes[by_lane]) - sizes[by_lane]
    offset = np.empty(len(sizes), np.int64)
    offset[by_lane] = ahead - ahead[np.searchsorted(lane[by_lane], np.arange(width))][lane[by_lane]]
    place = (np.arange(len(text)) + np.repeat(offset - start, sizes), np.repeat(lane, sizes))
    shape = (int(load.max()), width)
    dealt = Lanes(np.full(shape, end, np.int32), np.full(shape, -1, np.int32), np.zeros(shape, bool), np.zeros(shape, np.int32))
    dealt.read[place], dealt.said[place], dealt.fresh[place], dealt.text[place] = before, told, begins, text
    return dealt


def states(net: Network, read: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """The state before each prediction, and what the way back needs."""
    hidden = state.shape[1]
    given = net.weights["inputs"][read]
    recurrent = net.weights["recurrent"]
    out = np.empty((*read.shape, hidden), np.float32)
    trace = []
    for t in range(len(read)):
        if fresh[t].any():
            state = np.where(fresh[t][:, None], np.float32(0), state)
        own = state @ recurrent
        gates = 1 / (1 + np.exp(-(given[t, :, :2 * hidden] + own[:, :2 * hidden])))
        keep, use = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[t, :, 2 * hidden:] + use * own[:, 2 * hidden:])
        trace.append((state, keep, use, new, own[:, 2 * hidden:]))
        state = new + keep * (state - new)
        out[t] = state
    return out, trace


def blocks(n: int) -> Iterator[slice]:
    """Rows whose scores fit in the processor's cache."""
    return (slice(at, at + BLOCK) for at in range(0, n, BLOCK))


def with_bias(weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, bool]:
    """Weights (states by codes) with the bias as a last row, and whether scores can
    grow so large that exponentials need a shift. States lie between -1 and 1."""
    joined = np.concatenate([weights, bias[None]])
    return joined, bool(np.abs(joined).sum(axis=0).max() > TAME)


def exponentials(scores: np.ndarray, shift: bool) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of scores, in their place, and the sum of each row."""
    if shift:
        scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def log_shares(scores: np.ndarray, at: np.ndarray, shift: bool) -> np.ndarray:
    """The log-probability of one code in each row."""
    rows = np.arange(len(scores))
    if shift:
        scores -= scores.max(axis=1, keepdims=True)
    own = scores[rows, at]
    return own - np.log(exponentials(scores, False)[1])


def probabilities(scores: np.ndarray, shift: bool) -> np.ndarray:
    scores, total = exponentials(scores, shift)
    scores *= (1 / total)[:, None]
    return scores


def word_classes(net: Network, said: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """The class of each code, and the rows that hold words of each class."""
    n = net.n_words // CLASS
    of = np.where(said < net.n_words, said // CLASS, said - net.n_words + n)
    order = np.argsort(of, kind="stable")
    borders = np.searchsorted(of[order], np.arange(n + 1))
    return of, ((k, order[borders[k]:borders[k + 1]]) for k in range(n) if borders[k] < borders[k + 1])


def log_likelihood(net: Network, state: np.ndarray, said: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each code, from its state."""
    w = net.weights
    of, groups = word_classes(net, said)
    out = np.empty(len(said))
    state = np.concatenate([state, np.ones((len(state), 1), state.dtype)], axis=1)
    classes, shift = with_bias(w["classes"], w["class_bias"])
    for rows in blocks(len(said)):
        out[rows] = log_shares(state[rows] @ classes, of[rows], shift)
    for k, rows in groups:
        own = slice(k * CLASS, (k + 1) * CLASS)
        words, shift = with_bias(w["words"][own].T, w["word_bias"][own])
        for part in blocks(len(rows)):
            out[rows[part]] += log_shares(state[rows[part]] @ words, said[rows[part]] - k * CLASS, shift)
    return out


def learn_window(net: Network, read: np.ndarray, said: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> np.ndarray:
    """One step of learning from a window. Returns the state after it."""
    w, hidden = net.weights, state.shape[1]
    out, trace = states(net, read, fresh, state)
    there = said.ravel() >= 0
    known, told = out.reshape(-1, hidden)[there], said.ravel()[there]
    of, groups = word_classes(net, told)
    back = np.empty_like(known)
    known = np.concatenate([known, np.ones((len(known), 1), known.dtype)], axis=1)
    classes, shift = with_bias(w["classes"], w["class_bias"])
    change = np.zeros_like(classes)
    for rows in blocks(len(told)):
        error = probabilities(known[rows] @ classes, shift)
        error[np.arange(len(error)), of[rows]] -= 1
        change += known[rows].T @ error
        back[rows] = error @ w["classes"].T
    changes = {"classes": change[:-1], "class_bias": change[-1]}
    touched = []
    for k, rows in groups:
        own = slice(k * CLASS, (k + 1) * CLASS)
        words, shift = with_bias(w["words"][own].T, w["word_bias"][own])
        error = probabilities(known[rows] @ words, shift)
        error[np.arange(len(rows)), told[rows] - k * CLASS] -= 1
        back[rows] += error @ w["words"][own]
        change = error.T @ known[rows]
        touched.append((own, change[:, :-1], change[:, -1]))
    full = np.zeros((read.size, hidden), np.float32)
    full[there] = back
    full = full.reshape(*read.shape, hidden)
    given = np.empty((*read.shape, 3 * hidden), np.float32)
    recurrent = np.zeros_like(w["recurrent"])
    later = np.zeros_like(state)
    for t in range(len(read) - 1, -1, -1):
        before, keep, use, new, own = trace[t]
        later = later + full[t]
        d_new = later * (1 - keep) * (1 - new * new)
        d_own = np.concatenate([later * (before - new) * keep * (1 - keep), d_new * own * use * (1 - use), d_new], axis=1)
        given[t] = d_own
        d_own[:, 2 * hidden:] *= use
        recurrent += before.T @ d_own
        later = later * keep + d_own @ w["recurrent"].T
        if fresh[t].any():
            later[fresh[t]] = 0
    changes["recurrent"] = recurrent
    order = np.argsort(read.ravel(), kind="stable")
    codes = read.ravel()[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    update(net, "inputs", codes[first], np.add.reduceat(given.reshape(-1, 3 * hidden)[order], first, axis=0))
    for own, words, bias in touched:
        update(net, "words", own, words)
        update(net, "word_bias", own, bias)
    for name, change in changes.items():
        update(net, name, slice(None), change)
    return out[-1]


def update(net: Network, name: str, rows, change: np.ndarray) -> None:
    """Step against the gradient, shorter where steps were large before."""
    squares = net.squares[name][rows] + change * change
    net.squares[name][rows] = squares
    net.weights[name][rows] -= RATE * change / np.sqrt(squares)


def learn(net: Network, codes: np.ndarray, bounds: np.ndarray) -> None:
    """Learn from whole texts, window by window."""
    if len(bounds) < 2:
        return
    width = min(max(len(codes) // FILLED, 8), LANES)
    dealt = side_by_side(codes, bounds, net.end, width, PIECE)
    state = np.zeros((dealt.read.shape[1], net.weights["recurrent"].shape[0]), np.float32)
    for steps, active in dealt.windows(WINDOW, 0):
        state = learn_window(net, *(x[steps, active] for x in (dealt.read, dealt.said, dealt.fresh)), state[active])


def score(net: Network, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each whole text and its end."""
    total = np.zeros(len(bounds) - 1)
    if not len(total):
        return total
    dealt = side_by_side(codes, bounds, net.end, LANES)
    state = np.zeros((dealt.read.shape[1], net.weights["recurrent"].shape[0]), np.float32)
    for steps, active in dealt.windows(WINDOW, LANES * WINDOW):
        said = dealt.said[steps, active]
        out, _ = states(net, dealt.read[steps, active], dealt.fresh[steps, active], state[active])
        state, there = out[-1], said >= 0
        total += np.bincount(dealt.text[steps, active][there], log_likelihood(net, out[there], said[there]), len(total))
    return total
