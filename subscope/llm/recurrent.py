"""A small gated recurrent network over word units, in numpy.

Units are grouped into classes of equal size, so a step's softmax covers the
classes and the members of one class instead of all units.  The state runs on
from window to window, in training (where gradients stop at a window's start) and in
scoring (where a document is scored as a whole, however long it is).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 32
MEMBERS = 32


def _softmax(x: np.ndarray, chosen: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """The logarithm of each column's probability in its chosen row.

    With ``weight``, the gradients of the columns' losses, times it, take the place of ``x``.
    """
    *outer, rows, columns = x.shape
    places = chosen * columns + np.arange(columns)
    if outer:
        places += np.arange(0, x.size, rows * columns)[:, None]
    values = x.reshape(-1)
    x -= x.max(axis=-2, keepdims=True)
    picked = values[places]
    np.exp(x, out=x)
    total = x.sum(axis=-2)
    if weight is not None:
        x *= (weight / total)[..., None, :]
        values[places] -= weight
    return picked - np.log(total)


def _by_class(units: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The places of all units but -1 in the order of their classes, and each class with its part of them."""
    classes = units // MEMBERS
    # Small integers are sorted in linear time.
    order = np.argsort(classes.astype(np.int16), kind="stable")
    order = order[np.count_nonzero(classes < 0):]
    sizes = np.bincount(classes[order])
    ends = np.cumsum(sizes)
    return order, [(g, slice(end - size, end)) for g, (size, end) in
                   enumerate(zip(sizes.tolist(), ends.tolist(), strict=True)) if size]


def _windows(texts: list[np.ndarray], lanes: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The units of all texts (-1: none), window by window, and the text each belongs to.

    Texts are dealt whole to lanes of about equal length, one after the other.  A
    lane is a column; the longest come first, and those that are over are left out.
    """
    lanes = max(1, min(lanes, len(texts)))
    heap = [(0, k) for k in range(lanes)]
    dealt: list[list[int]] = [[] for _ in range(lanes)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        size, k = heapq.heappop(heap)
        dealt[k].append(i)
        heapq.heappush(heap, (size + len(texts[i]), k))
    dealt = sorted((own for own in dealt if own), key=lambda own: -sum(len(texts[i]) for i in own))
    rows = [(np.concatenate([texts[i] for i in own]), np.repeat(own, [len(texts[i]) for i in own])) for own in dealt]
    lengths = np.array([len(r[0]) for r in rows])
    # Many windows are laid out at a time.
    wide = 64 * window
    for start in range(0, int(lengths[0]) if len(lengths) else 0, wide):
        sizes = np.minimum(lengths - start, wide)
        sizes = sizes[sizes > 0]
        units, owner = np.full((len(sizes), sizes[0]), -1), np.zeros((len(sizes), sizes[0]), np.int64)
        for k, size in enumerate(sizes.tolist()):
            units[k, :size], owner[k, :size] = (r[start:start + size] for r in rows[k])
        for at in range(0, int(sizes[0]), window):
            active = np.count_nonzero(sizes > at)
            yield tuple(np.ascontiguousarray(x[:active, at:at + window].T) for x in (units, owner))


class UnitModel:
    """Probabilities of the next unit given all before it; unit 0 is the end of a text."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        classes = -(-len(counts) // MEMBERS)
        random = np.random.default_rng(seed)
        padded = np.zeros(classes * MEMBERS)
        padded[:len(counts)] = counts + 0.5
        grid = padded.reshape(classes, MEMBERS)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        # The two gates and the new state have a matrix each; biases are the last row of the outputs' matrices.
        gates = lambda values: np.stack(np.split(values, 3, axis=1))
        parts = {
            "x": gates(draw(classes * MEMBERS, 3 * HIDDEN)), "h": gates(draw(HIDDEN, 3 * HIDDEN)),
            "c": np.append(draw(HIDDEN, classes), np.log(grid.sum(axis=1) / grid.sum() + 1e-9)[None], axis=0),
            "m": np.append(draw(classes, HIDDEN, MEMBERS),
                           np.log(grid / grid.sum(axis=1, keepdims=True) + 1e-9)[:, None], axis=1),
        }
        self.shapes = {k: v.shape for k, v in parts.items()}
        self.set_flat(np.concatenate([v.ravel() for v in parts.values()]))

    def copy(self) -> UnitModel:
        other = object.__new__(UnitModel)
        other.shapes = self.shapes
        other.set_flat(self.values)
        return other

    def flat(self) -> np.ndarray:
        """All parameters in a row."""
        return self.values

    def set_flat(self, values: np.ndarray) -> None:
        self.values = np.array(values, np.float32)

    def _parts(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Views of the parameters, or of as many other values, by name."""
        ends = np.cumsum([np.prod(shape) for shape in self.shapes.values()])[:-1]
        return {k: part.reshape(shape) for (k, shape), part in zip(self.shapes.items(), np.split(values, ends), strict=True)}

    @staticmethod
    def _step(p: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray, old: np.ndarray, own: np.ndarray,
              gates: np.ndarray, new: np.ndarray, after: np.ndarray) -> None:
        """Take all lanes from ``state`` to ``after``; the other arrays get what it takes to go back."""
        old[:] = state
        # The end of a text clears its lane's state.
        old[inputs == 0] = 0
        given = np.take(p["x"], inputs, axis=1)
        np.matmul(old, p["h"], out=own)
        # The logistic function of both gates.
        np.add(own[:2], given[:2], out=gates)
        gates *= np.float32(0.5)
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        np.multiply(own[2], gates[1], out=new)
        new += given[2]
        np.tanh(new, out=new)
        np.subtract(old, new, out=after)
        after *= gates[0]
        after += new

    @staticmethod
    def _outputs(p: dict[str, np.ndarray], states: np.ndarray, units: np.ndarray, weight: float = 0,
                 errors: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logarithms of the units' probabilities, 0 for -1.

        With ``errors``, gradients of the outputs' parameters, and those of the states, too.
        """
        real = units >= 0
        weights = None if errors is None else real * np.float32(weight)
        by_class = p["c"][:HIDDEN].T @ states.transpose(0, 2, 1)
        by_class += p["c"][HIDDEN][:, None]
        logs = _softmax(by_class, np.maximum(units, 0) // MEMBERS, weights) * real
        # Sorted by class, so that each class has its states next to each other.
        order, classes = _by_class(units.ravel())
        ordered = np.ones((len(order), HIDDEN + 1), np.float32)
        ordered[:, :HIDDEN] = states.reshape(-1, HIDDEN)[order]
        by_member = np.empty((MEMBERS, len(order)), np.float32)
        for g, at in classes:
            np.matmul(p["m"][g].T, ordered[at].T, out=by_member[:, at])
        logs.reshape(-1)[order] += _softmax(by_member, units.ravel()[order] % MEMBERS,
                                            None if weights is None else weights.ravel()[order])
        if errors is None:
            return logs, None
        errors["c"][:HIDDEN] = (by_class @ states).sum(axis=0).T
        errors["c"][HIDDEN] = by_class.sum(axis=(0, 2))
        back = by_class.transpose(0, 2, 1) @ p["c"][:HIDDEN].T
        errors["m"][:] = 0
        found = np.empty((len(order), HIDDEN), np.float32)
        for g, at in classes:
            np.matmul(ordered[at].T, by_member[:, at].T, out=errors["m"][g])
            np.matmul(by_member[:, at].T, p["m"][g, :HIDDEN].T, out=found[at])
        by_order = np.zeros_like(back)
        by_order.reshape(-1, HIDDEN)[order] = found
        back += by_order
        return logs, back

    @staticmethod
    def _backward(p: dict[str, np.ndarray], inputs: np.ndarray, trace: list[np.ndarray], back: np.ndarray,
                  errors: dict[str, np.ndarray]) -> None:
        """Gradients of the state's parameters, from those of the states of a window."""
        turned = np.ascontiguousarray(p["h"].transpose(0, 2, 1))
        flow, through = np.zeros_like(back[0]), np.empty((3, *back[0].shape), np.float32)
        change, by_new = np.empty_like(flow), np.empty_like(flow)
        given = np.empty((3, *back.shape), np.float32)
        errors["h"][:] = 0
        for t in reversed(range(len(inputs))):
            old, own, (keep, reset), new = (x[t] for x in trace)
            slopes = given[:, t]
            flow += back[t]
            np.subtract(1, keep, out=change)
            np.subtract(old, new, out=slopes[0])
            slopes[0] *= keep
            slopes[0] *= change
            np.multiply(new, new, out=by_new)
            np.subtract(1, by_new, out=by_new)
            by_new *= change
            by_new *= flow
            np.multiply(by_new, reset, out=slopes[2])
            np.multiply(own[2], slopes[2], out=slopes[1])
            slopes[1] *= np.subtract(1, reset, out=change)
            slopes[0] *= flow
            errors["h"] += old.T @ slopes
            np.matmul(slopes, turned, out=through)
            slopes[2] = by_new
            flow *= keep
            for part in through:
                flow += part
            # Nothing flows back over the end of a text.
            flow[inputs[t] == 0] = 0
        # Rows of the same unit are added up by a product with the units' places in their class.
        order, classes = _by_class(inputs.ravel())
        places = np.zeros((MEMBERS, len(order)), np.float32)
        places[inputs.ravel()[order] % MEMBERS, np.arange(len(order))] = 1
        given = np.take(given.reshape(3, -1, HIDDEN), order, axis=1)
        errors["x"][:] = 0
        for g, at in classes:
            np.matmul(places[:, at], given[:, at], out=errors["x"][:, g * MEMBERS:(g + 1) * MEMBERS])

    def train(self, blocks: Iterator[list[np.ndarray]], rate: float, lanes: int = 256, window: int = 16) -> int:
        """Truncated backpropagation with Adam over all texts of all blocks; returns their units."""
        first, second, error = (np.zeros_like(self.values) for _ in range(3))
        p, errors = self._parts(self.values), self._parts(error)
        updates = seen = 0
        for texts in blocks:
            size = sum(len(t) for t in texts)
            seen += size
            # Few texts go to few lanes, so that they give enough updates.
            width = max(1, min(lanes, size // 2048))
            # The texts follow each other in one row, cut into lanes of equal length.
            length = -(-size // width)
            row = np.full(length * width + 1, -1)
            row[0], row[1:size + 1] = 0, np.concatenate(texts)
            follows = row[1:].reshape(width, length).T
            befores = np.maximum(row[:-1], 0).reshape(width, length).T
            state = np.zeros((width, HIDDEN), np.float32)
            for start in range(0, length, window):
                inputs, units = (np.ascontiguousarray(x[start:start + window]) for x in (befores, follows))
                *trace, states = (np.empty((len(inputs), *n, width, HIDDEN), np.float32) for n in ((), (3,), (2,), (), ()))
                for t, now in enumerate(inputs):
                    self._step(p, now, state, *(x[t] for x in trace), states[t])
                    state = states[t]
                self._backward(p, inputs, trace, self._outputs(p, states, units, 1 / width, errors)[1], errors)
                updates += 1
                self._update(error, first, second, rate, updates)
        return seen

    def _update(self, error: np.ndarray, first: np.ndarray, second: np.ndarray, rate: float, updates: int) -> None:
        """A step of Adam.  The running sums aren't scaled to means; the pace makes up for it."""
        spread = np.sqrt(0.01 / (1 - 0.99 ** updates))
        pace, least = np.float32(0.1 * rate / (1 - 0.9 ** updates) / spread), np.float32(1e-6 / spread)
        # Piece by piece, so that the values stay in the processor's cache.
        for start in range(0, len(error), 1 << 14):
            e, m, v, values = (x[start:start + (1 << 14)] for x in (error, first, second, self.values))
            np.minimum(np.maximum(e, np.float32(-1), out=e), np.float32(1), out=e)
            m *= np.float32(0.9)
            m += e
            e *= e
            v *= np.float32(0.99)
            v += e
            np.sqrt(v, out=e)
            e += least
            np.divide(m, e, out=e)
            e *= pace
            values -= e

    def score(self, texts: list[np.ndarray], lanes: int = 256, window: int = 16) -> np.ndarray:
        """The log10 probability of each whole text; each must end with unit 0."""
        total, p = np.zeros(len(texts)), self._parts(self.values)
        width = max(1, min(lanes, len(texts)))
        state, before = np.zeros((width, HIDDEN), np.float32), np.zeros((1, width), np.int64)
        for units, owner in _windows(texts, lanes, window):
            active = units.shape[1]
            inputs = np.maximum(np.concatenate([before[:, :active], units[:-1]]), 0)
            states = np.empty((*inputs.shape, HIDDEN), np.float32)
            scratch = [np.empty((*n, active, HIDDEN), np.float32) for n in ((), (3,), (2,), ())]
            state = state[:active]
            for now, after in zip(inputs, states, strict=True):
                self._step(p, now, state, *scratch, after)
                state = after
            before = units[-1:]
            total += np.bincount(owner.ravel(), self._outputs(p, states, units)[0].ravel(), len(texts))
        return total / np.log(10)
