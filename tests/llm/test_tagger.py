"""The network's gradients and its decoding against plain computation."""

from __future__ import annotations

import tracemalloc
from itertools import product

import numpy as np

from cardlens.llm.tagger import LANES, Tagger, fit, folded


def small() -> tuple[Tagger, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    model = Tagger.fresh(3, rng, hidden=3, letter=2)
    model.moves[:] = rng.normal(0, 1, (3, 3))
    for w in ("letters", "gates", "out", "moves"):
        setattr(model, w, getattr(model, w).astype(np.float64))
    return model, rng.integers(97, 101, (5, 4)), rng.integers(0, 3, (5, 4))


def test_gradients():
    model, chars, tags = small()
    _, grads = model.gradients(chars, tags)
    rng = np.random.default_rng(2)
    for weight, grad in zip(model.weights(), grads):
        for _ in range(8):
            at = tuple(rng.integers(0, n) for n in weight.shape)
            if weight is model.letters:
                at = (int(rng.integers(97, 101)), at[1])
            old, loss = weight[at], []
            for step in (1e-2, -1e-2):
                weight[at] = old + step
                loss.append(model.gradients(chars, tags)[0])
            weight[at] = old
            assert abs((loss[0] - loss[1]) / 2e-2 - grad[at]) < 2e-3


def test_the_best_of_all_sequences_is_found():
    model, chars, _ = small()
    scores = model._read(chars[:, None])[0][:, 0]
    for window, found in enumerate(model.tags(chars).T):
        def score(tags):
            return scores[range(5), tags, window].sum() + model.moves[tags[:-1], tags[1:]].sum()
        assert np.isclose(score(list(found)), max(score(list(t)) for t in product(range(3), repeat=5)))


def test_reading_many_windows_gives_the_plain_scores_in_little_memory():
    rng = np.random.default_rng(4)
    model = Tagger.fresh(9, rng)
    model.out[:, -1] = rng.normal(0, 1, 9)
    chars = rng.integers(0, 129, (60, 3, 40)).astype(np.int32)
    assert np.allclose(model._scores(chars), model._read(chars)[0], atol=1e-5)

    model.out[0, -1] = 50  # All is plain text, so nothing has to be decoded.
    chars = np.full((256, 4 * LANES), ord("a"), np.int32)
    tracemalloc.start()
    model.tags(chars)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * chars.size


def test_learns_what_only_context_tells():
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abc( 12"), 30)) for _ in range(400)]
    chars = np.stack([folded(t) for t in texts])
    tags = np.zeros(chars.shape, int)
    tags[:, 1:] = (chars[:, 1:] == ord("0")) & (chars[:, :-1] == ord("("))
    model = fit(chars[:300], tags[:300], 2, epochs=30, batch=16)
    assert (model.tags(chars[300:].T).T == tags[300:]).mean() > 0.995
