"""A bidirectional LSTM over characters with a conditional random field on top, in numpy.

The network reads windows of equal length, many at a time. Characters are folded first: digits are
one class, letters have no case, and all characters beyond ASCII are one class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN, LETTER = 12, 8
#: Windows of a group, which are multiplied at once.
LANES = 256
OTHER = 128

_FOLD = np.arange(OTHER + 1, dtype=np.int32)
_FOLD[65:91] += 32
_FOLD[48:58] = 48


def folded(text: str) -> np.ndarray:
    """The class of each character."""
    return _FOLD[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), OTHER)]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights: a vector for each character, ``gates`` per direction, ``out`` to the tags, ``moves`` between tags.

    Tag 0 stands for plain text. Arrays of windows have the axes step, group, feature and window.
    """

    letters: np.ndarray
    gates: np.ndarray
    out: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, tags: int, rng: np.random.Generator, hidden: int = HIDDEN, letter: int = LETTER) -> Tagger:
        def normal(size: float, *shape: int) -> np.ndarray:
            return rng.normal(0, size, shape).astype(np.float32)

        return cls(normal(0.5, OTHER + 1, letter), normal(0.2, 2, 4 * hidden, hidden + letter + 1), normal(0.2, tags, 2 * hidden + 1),
                   np.zeros((tags, tags), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.letters, self.gates, self.out, self.moves]

    def _read(self, chars: np.ndarray, kept: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the tags for ``chars`` (step, group, window), and the states. ``kept`` gets what the way back needs."""
        steps, groups, lanes = chars.shape
        size = self.gates.shape[1] // 4
        # One tanh serves all gates: a sigmoid is a tanh of half its input, moved and halved.
        half = np.full((4 * size, 1), 0.5, np.float32)
        half[3 * size:] = 1
        gates = self.gates * half
        letters = np.ascontiguousarray(self.letters.T)
        memory = np.zeros((groups, 2, size, lanes), np.float32)
        given = np.ones((groups, 2, gates.shape[2], lanes), np.float32)
        given[:, :, :size] = 0
        seen = np.ones((steps, groups, 2 * size + 1, lanes), np.float32)
        for t in range(steps):
            for way, at in ((0, t), (1, -1 - t)):
                given[:, way, size:-1] = letters[:, chars[at]].transpose(1, 0, 2)
            if kept is not None:
                given = given.copy()
            found = np.tanh(gates @ given)
            sure = found[:, :, :3 * size]
            sure += 1
            sure *= 0.5
            into, keep, show, new = (found[:, :, i * size:(i + 1) * size] for i in range(4))
            before, memory = memory, keep * memory + into * new
            bent = np.tanh(memory)
            if kept is not None:
                kept.append((given, before, found, bent))
                given = given.copy()
            np.multiply(show, bent, out=given[:, :, :size])
            seen[t, :, :size], seen[-1 - t, :, size:-1] = given[:, 0, :size], given[:, 1, :size]
        return self.out @ seen, seen

    def _scores(self, chars: np.ndarray) -> np.ndarray:
        """Scores of the tags like those of ``_read``, without the states.

        This is for reading many windows: each step takes both directions of all groups through the same few
        operations, on arrays that the next step uses again.
        """
        steps, groups, lanes = chars.shape
        size = self.gates.shape[1] // 4
        # A sigmoid is (tanh(x / 2) + 1) / 2. Its last half is left out: states are kept doubled, and their weights halved.
        gates, out = self.gates.astype(np.float32)[:, None], self.out.astype(np.float32)
        gates[:, :, :3 * size] *= 0.5
        gates[..., :size] *= 0.5
        parts = 0.5 * np.stack([out[:, :size], out[:, size:-1]])[:, None]
        letters = np.ascontiguousarray(self.letters.T, np.float32)
        both = np.stack([chars, chars[::-1]], axis=1).astype(np.intp)
        given = np.ones((gates.shape[3], 2, groups, lanes), np.float32)
        given[:size] = 0
        found = np.empty((4 * size, 2, groups, lanes), np.float32)
        into, keep, show, new = np.split(found, 4)
        memory, bent = np.zeros_like(new), np.empty_like(new)
        scores = np.empty((steps, groups, len(out), lanes), np.float32)
        scores[:] = out[:, -1:]
        added = np.empty((2, *scores.shape[1:]), np.float32)
        given_by_group, found_by_group = given.transpose(1, 2, 0, 3), found.transpose(1, 2, 0, 3)
        for t in range(steps):
            letters.take(both[t], axis=1, out=given[size:-1], mode="clip")
            np.matmul(gates, given_by_group, out=found_by_group)
            np.tanh(found, out=found)
            found[:3 * size] += 1
            new *= into
            memory *= keep
            memory += new
            memory *= 0.5
            np.tanh(memory, out=bent)
            np.multiply(show, bent, out=given[:size])
            np.matmul(parts, given_by_group[:, :, :size], out=added)
            scores[t] += added[0]
            scores[-1 - t] += added[1]
        return scores

    def tags(self, chars: np.ndarray) -> np.ndarray:
        """The best sequence of tags for ``chars`` (step, window)."""
        steps, count = chars.shape
        padded = np.pad(chars, ((0, 0), (0, -count % LANES)), constant_values=10)
        scores = self._scores(padded.reshape(steps, -1, LANES))
        found = np.zeros(chars.shape, np.int8)
        open_ = np.flatnonzero(self._pays((scores[:, :, 1:].max(axis=2) - scores[:, :, 0]).reshape(steps, -1)[:, :count]))
        if not len(open_):
            return found
        scores = np.ascontiguousarray(scores[:, open_ // LANES, :, open_ % LANES].transpose(1, 2, 0))
        best, back = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, steps):
            ways = best[:, None] + self.moves[:, :, None]
            back[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        path, windows = best.argmax(axis=0), np.arange(len(open_))
        for t in range(steps - 1, -1, -1):
            found[t, open_] = path
            if t:
                path = back[t, path, windows]
        return found

    def _pays(self, gain: np.ndarray) -> np.ndarray:
        """Whether any tags but 0 could be best in a window, given what leaving tag 0 gains (step, window) at most.

        Most windows are plain text, which this tells without decoding them.
        """
        plain = self.moves[0, 0]
        begin, stay, end = self.moves[0, 1:].max() - plain, self.moves[1:, 1:].max() - plain, self.moves[1:, 0].max() - plain
        run, pays = gain[0], gain[0] > min(0, -end)
        for now in gain[1:]:
            run = now + np.maximum(begin, run + stay)
            pays |= run > min(0, -end)
        return pays

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss of the true tags (step, window), and its gradient by each of the weights."""
        kept: list = []
        scores, seen = self._read(chars[:, None], kept)
        scores, seen = scores[:, 0], seen[:, 0]
        steps, kinds, count = scores.shape
        size = self.gates.shape[1] // 4
        ahead, after, moves = scores.copy(), np.zeros_like(scores), self.moves[:, :, None]
        for t in range(1, steps):
            ahead[t] += _logsum(ahead[t - 1][:, None] + moves, 0)
        for t in range(steps - 2, -1, -1):
            after[t] = _logsum(moves + (scores[t + 1] + after[t + 1])[None], 1)
        total = _logsum(ahead[-1], 0)
        pairs = np.exp(ahead[:-1, :, None] + moves + (scores[1:] + after[1:])[:, None] - total)
        by_move = pairs.sum(axis=(0, 3))
        np.subtract.at(by_move, (tags[:-1], tags[1:]), 1)
        error = np.exp(ahead + after - total)
        true = (np.arange(steps)[:, None], tags, np.arange(count))
        loss = total.sum() - scores[true].sum() - self.moves[tags[:-1], tags[1:]].sum()
        error[true] -= 1

        out = np.einsum("tkb,tfb->kf", error, seen, optimize=True)
        back = self.out.T @ error
        gates, letters = np.zeros_like(self.gates), np.zeros((steps, self.letters.shape[1], count), scores.dtype)
        hidden, memory = (np.zeros((2, size, count), scores.dtype) for _ in range(2))
        for t in range(steps - 1, -1, -1):
            given, before, found, bent = (x[0] for x in kept[t])
            into, keep, show, new = (found[:, i * size:(i + 1) * size] for i in range(4))
            hidden = hidden + np.stack([back[t, :size], back[-1 - t, size:-1]])
            memory = memory + hidden * show * (1 - bent * bent)
            raw = np.concatenate([memory * new * into * (1 - into), memory * before * keep * (1 - keep),
                                  hidden * bent * show * (1 - show), memory * into * (1 - new * new)], axis=1)
            gates += raw @ given.transpose(0, 2, 1)
            memory = memory * keep
            inputs = self.gates.transpose(0, 2, 1) @ raw
            hidden = inputs[:, :size]
            letters[t] += inputs[0, size:-1]
            letters[-1 - t] += inputs[1, size:-1]
        by_letter = np.stack([np.bincount(chars.ravel(), letters[:, i].ravel(), OTHER + 1) for i in range(letters.shape[1])], axis=1)
        return float(loss) / count, [g / count for g in (by_letter, gates, out, by_move)]


def fit(chars: np.ndarray, tags: np.ndarray, kinds: int, epochs: int = 10, batch: int = 64, rate: float = 0.02,
        seed: int = 0) -> Tagger:
    """Trains a tagger on windows (window, step) with a tag per character, by stochastic gradient descent.

    Each weight's step is scaled by the running size of its gradients.
    """
    rng = np.random.default_rng(seed)
    model = Tagger.fresh(kinds, rng)
    mean = [np.zeros_like(w) for w in model.weights()]
    spread = [np.zeros_like(w) for w in model.weights()]
    done, total = 0, epochs * max(1, -(-len(chars) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(chars))
        for first in range(0, len(order), batch):
            picked = order[first:first + batch]
            _, grads = model.gradients(chars[picked].T, tags[picked].T)
            done += 1
            for w, g, m, s in zip(model.weights(), grads, mean, spread):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                step = rate * (1 - (done - 1) / total)
                w -= step * (m / (1 - 0.9 ** done)) / (np.sqrt(s / (1 - 0.99 ** done)) + 1e-6)
    return model
