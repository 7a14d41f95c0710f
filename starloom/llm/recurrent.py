"""A small gated recurrent language model in numpy.

A text is a sequence of word ids that ends in the id :data:`END`; the id
:data:`RARE` stands for every word outside the vocabulary. The network reads one
id a step and predicts the next one in two steps: first its class, then the
word within the class, so that a step weighs classes and one class's words, not
the whole vocabulary. ``RARE`` is a class of its own, and words of similar
frequency share a class.

Texts of a batch lie end to end in lanes, which are worked side by side. The
state is carried from one window of steps to the next and cleared where a new
text starts, so a text of any length is read whole. Training follows the error
back to the start of the window (truncated backpropagation).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

RARE, END = 0, 1
CLASS_WORDS = 64
#: Steps of a window.
STEPS = 32


@dataclass
class Network:
    """Weights of a network, and the summed squared gradients that set the step size of each."""

    weights: list[np.ndarray]
    squares: list[np.ndarray]

    @property
    def words(self) -> int:
        return len(self.weights[0])


def new_network(counts: np.ndarray, hidden: int, seed: int = 1) -> Network:
    """A network for the ids 0 to ``len(counts) - 1`` that at first predicts each as often as ``counts`` says."""
    draw = np.random.default_rng(seed)
    words = len(counts)
    classes = 1 + -(-(words - 1) // CLASS_WORDS)
    seen = np.full((classes, CLASS_WORDS), 1e-9)
    seen[0, 0] = counts[0] + 0.5
    seen[1:].reshape(-1)[:words - 1] = counts[1:] + 0.5
    of_class = seen.sum(axis=1)
    weights = [draw.standard_normal((words, 3 * hidden)) * 0.3, draw.standard_normal((hidden, 3 * hidden)) * 0.2,
               np.zeros((classes, hidden)), np.log(of_class / of_class.sum()),
               np.zeros((classes, CLASS_WORDS, hidden)), np.log(seen / of_class[:, None])]
    weights = [w.astype(np.float32) for w in weights]
    return Network(weights, [np.full_like(w, 1e-6) for w in weights])


def class_of(ids: np.ndarray) -> np.ndarray:
    return (ids + CLASS_WORDS - 1) // CLASS_WORDS


@dataclass
class Window:
    """Some steps of the lanes that still have text: what is read, what follows, whose text it is.

    ``text`` is -1 where a lane has ended.
    """

    read: np.ndarray
    follows: np.ndarray
    starts: np.ndarray
    text: np.ndarray


def windows(texts: Sequence[np.ndarray], lanes: int, steps: int = STEPS) -> Iterator[Window]:
    """All ``texts`` in windows. Texts are whole within a lane, the longest placed first; lanes never get
    more, so that the state of the first lanes carries over."""
    lanes = max(1, min(lanes, len(texts)))
    heap = [(0, lane) for lane in range(lanes)]
    held: list[list[int]] = [[] for _ in range(lanes)]
    for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
        size, lane = heap[0]
        heapq.heapreplace(heap, (size + len(texts[k]), lane))
        held[lane].append(k)
    sizes = [sum(len(texts[k]) for k in lane) for lane in held]
    order = sorted(range(lanes), key=lambda lane: -sizes[lane])
    height = -(-sizes[order[0]] // steps) * steps if texts else 0
    follows = np.full((lanes, height), END, np.int32)
    text = np.full((lanes, height), -1, np.int32)
    starts = np.zeros((lanes, height), bool)
    for row, lane in enumerate(order):
        if held[lane]:
            follows[row, :sizes[lane]] = np.concatenate([texts[k] for k in held[lane]])
            text[row, :sizes[lane]] = np.repeat(held[lane], [len(texts[k]) for k in held[lane]])
            starts[row, np.cumsum([0, *(len(texts[k]) for k in held[lane][:-1])])] = True
    # A text ends in END, which is also what its successor's first step reads.
    read = np.full_like(follows, END)
    read[:, 1:] = follows[:, :-1]
    lengths = np.array([sizes[lane] for lane in order])
    for at in range(0, height, steps):
        live = int((lengths > at).sum())
        yield Window(*(np.ascontiguousarray(x[:live, at:at + steps].T) for x in (read, follows, starts, text)))


def _given(net: Network, window: Window) -> np.ndarray:
    """What the words read add to both gates and to the fresh state: ``(step, 3, lane, hidden)``."""
    enter, recur = net.weights[:2]
    return np.ascontiguousarray(enter.reshape(len(enter), 3, len(recur))[window.read].transpose(0, 2, 1, 3))


def _run(net: Network, window: Window, state: np.ndarray, given: np.ndarray | None = None) -> np.ndarray:
    """The state after each step, from ``state`` before the first.

    ``given`` comes from :func:`_given` and afterwards holds both gates and the fresh state of each step.
    """
    given = _given(net, window) if given is None else given
    recur = net.weights[1]
    recur = np.ascontiguousarray(recur.reshape(len(recur), 3, -1).transpose(1, 0, 2))
    past = np.empty_like(given[0])
    out = np.empty_like(given[:, 0])
    for t, starts in enumerate(window.starts.any(axis=1).tolist()):
        if starts:
            state = state * ~window.starts[t][:, None]
        np.matmul(state, recur, out=past)
        gates, fresh = given[t, :2], given[t, 2]
        gates += past[:2]
        # The logistic function, in place.
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        past[2] *= gates[1]
        fresh += past[2]
        np.tanh(fresh, out=fresh)
        step = np.subtract(fresh, state, out=out[t])
        step *= gates[0]
        step += state
        state = step
    return out


def _shares(scores: np.ndarray) -> np.ndarray:
    """Probabilities that go with each column of ``scores``, in the same memory."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _log_share(scores: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Logarithm of the probability that goes with one place in each column of ``scores``."""
    scores -= scores.max(axis=0)
    chosen = scores[place, np.arange(len(place))]
    np.exp(scores, out=scores)
    return chosen - np.log(scores.sum(axis=0))


def _by_class(classes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The rows of all classes but that of ``RARE``, class by class, and where each class lies among them."""
    rows = np.argsort(classes.astype(np.int16), kind="stable")
    sizes = np.bincount(classes, minlength=1)
    ends = np.cumsum(sizes) - sizes[0]
    return rows[sizes[0]:], [(c, slice(ends[c - 1], ends[c])) for c in np.flatnonzero(sizes).tolist() if c]


def _word_scores(net: Network, states: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """How each word of its class scores after each state, a column for each state."""
    to_word, word_bias = net.weights[4:]
    scores = np.empty((CLASS_WORDS, len(states)), states.dtype)
    for c, part in parts:
        np.add(to_word[c] @ states[part].T, word_bias[c][:, None], out=scores[:, part])
    return scores


def _log_chances(net: Network, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each id after each state."""
    to_class, class_bias = net.weights[2:4]
    classes = class_of(ids)
    out = _log_share(to_class @ states.T + class_bias[:, None], classes)
    rows, parts = _by_class(classes)
    out[rows] += _log_share(_word_scores(net, states[rows], parts), (ids[rows] - 1) % CLASS_WORDS)
    return out


def log_likelihoods(net: Network, texts: Sequence[np.ndarray], lanes: int = 256) -> np.ndarray:
    """Natural logarithm of the probability of each whole text; each ends in ``END``."""
    out = np.zeros(len(texts))
    state = None
    for window in windows(texts, lanes):
        live = window.read.shape[1]
        state = np.zeros((live, net.weights[1].shape[0]), np.float32) if state is None else state[:live]
        states = _run(net, window, state)
        state = states[-1]
        real = window.text >= 0
        chances = _log_chances(net, states[real], window.follows[real])
        out += np.bincount(window.text[real], chances, len(texts))
    return out


def _sums_by(keys: np.ndarray, rows: np.ndarray, few: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, the most frequent first, and the sum of the ``rows`` of each.

    Keys of up to ``few`` rows are summed side by side, the others one by one.
    """
    order = np.argsort(keys, kind="stable")
    found, first, sizes = np.unique(keys[order], return_index=True, return_counts=True)
    by_size = np.argsort(-sizes, kind="stable")
    found, first, sizes = found[by_size], first[by_size], sizes[by_size]
    rows = rows[order]
    sums = rows[first]
    many = int((sizes > few).sum())
    for k, (at, size) in enumerate(zip(first[:many].tolist(), sizes[:many].tolist())):
        np.add.reduce(rows[at:at + size], axis=0, out=sums[k])
    for k in range(1, few):
        more = int((sizes > k).sum())
        sums[many:more] += rows[first[many:more] + k]
    return found, sums


def gradients(net: Network, window: Window, state: np.ndarray) -> tuple[list, np.ndarray]:
    """``(place, gradient)`` for each weight array or the parts of it that the window touches, and the last state.

    The gradient is that of the mean negative log probability.
    """
    recur, to_class, class_bias, to_word = net.weights[1:5]
    hidden = len(recur)
    given = _given(net, window)
    states = _run(net, window, state, given)
    real = window.text >= 0
    flat, ids = states[real], window.follows[real]
    share = np.float32(1 / max(len(ids), 1))
    classes = class_of(ids)

    wrong = _shares(to_class @ flat.T + class_bias[:, None])
    wrong[classes, np.arange(len(ids))] -= 1
    wrong *= share
    found = [((2, slice(None)), wrong @ flat), ((3, slice(None)), wrong.sum(axis=1))]
    back = wrong.T @ to_class
    rows, parts = _by_class(classes)
    of_rows = flat[rows]
    wrong = _shares(_word_scores(net, of_rows, parts))
    wrong[(ids[rows] - 1) % CLASS_WORDS, np.arange(len(rows))] -= 1
    wrong *= share
    at_word = np.empty((len(parts), *to_word.shape[1:]), to_word.dtype)
    at_rows = np.empty_like(of_rows)
    for k, (c, part) in enumerate(parts):
        np.matmul(wrong[:, part], of_rows[part], out=at_word[k])
        np.matmul(wrong[:, part].T, to_word[c], out=at_rows[part])
    back[rows] += at_rows
    if parts:
        touched = [c for c, _ in parts]
        found += [((4, touched), at_word), ((5, touched), np.add.reduceat(wrong, [part.start for _, part in parts], axis=1).T)]

    at_state = np.zeros_like(states)
    at_state[real] = back
    entered = np.concatenate([state[None], states[:-1]])
    entered[window.starts] = 0
    take, reset, fresh = given[:, 0], given[:, 1], given[:, 2]
    stay = 1 - take
    into = take * (1 - fresh * fresh)
    # How far each step's state moves with its gates and its fresh state; times the error, that is the error there.
    at_past = np.empty((*states.shape[:2], 3, hidden), states.dtype)
    at_past[:, :, 0] = (fresh - entered) * take * stay
    by_past = into * reset
    at_past[:, :, 1] = by_past * (1 - reset) * (entered @ recur[:, 2 * hidden:])
    at_past[:, :, 2] = by_past
    to_past = np.ascontiguousarray(recur.T)
    starts = window.starts.any(axis=1).tolist()
    for t in range(len(states) - 1, -1, -1):
        at = at_state[t]
        at_past[t] *= at[:, None]
        if t:
            carried = at_past[t].reshape(-1, 3 * hidden) @ to_past
            carried += np.multiply(at, stay[t], out=stay[t])
            if starts[t]:
                carried[window.starts[t]] = 0
            at_state[t - 1] += carried
    found.append(((1, slice(None)), entered.reshape(-1, hidden).T @ at_past.reshape(-1, 3 * hidden)))
    at_past[:, :, 2] = at_state * into
    words, sums = _sums_by(window.read.ravel(), at_past.reshape(-1, 3 * hidden))
    found.append(((0, words), sums))
    return found, states[-1]


def learn(net: Network, texts: Sequence[np.ndarray], rate: float, lanes: int = 64) -> None:
    """Fit ``net`` in place to all ``texts``, window by window, once."""
    state = None
    for window in windows(texts, lanes):
        live = window.read.shape[1]
        state = np.zeros((live, net.weights[1].shape[0]), np.float32) if state is None else state[:live]
        found, state = gradients(net, window, state)
        for (array, place), gradient in found:
            squares = net.squares[array][place] + gradient * gradient
            net.squares[array][place] = squares
            np.sqrt(squares, out=squares)
            gradient *= rate
            gradient /= squares
            net.weights[array][place] -= gradient
