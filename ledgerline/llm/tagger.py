"""A small character tagger in numpy: bidirectional LSTM with a CRF on top."""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_model(symbols: int, tags: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights; names ending in f or b belong to the forward or backward LSTM."""
    rng = np.random.default_rng(seed)
    model = {"out": rng.normal(0, 0.2, (2 * HIDDEN, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for way in "fb":
        model[f"in_{way}"] = rng.normal(0, 0.2, (symbols, 4 * HIDDEN))
        model[f"in_{way}"][:, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        model[f"state_{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
    return model


def _read(codes: np.ndarray, w_in: np.ndarray, w_state: np.ndarray) -> tuple[np.ndarray, list]:
    """LSTM outputs (time, batch, hidden) for codes (batch, time), and what learning needs."""
    h = c = np.zeros((len(codes), HIDDEN))
    out, steps = [], []
    for t in range(codes.shape[1]):
        gates = w_in[codes[:, t]] + h @ w_state
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, last = c, h
        c = f * c + i * g
        h = o * np.tanh(c)
        steps.append((i, f, o, g, before, c, last))
        out.append(h)
    return np.stack(out), steps


def _learn(codes: np.ndarray, w_in: np.ndarray, w_state: np.ndarray, steps: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of an LSTM's weights from those of its outputs."""
    d_in, d_state = np.zeros_like(w_in), np.zeros_like(w_state)
    symbols = np.arange(len(w_in))[:, None]
    dh = dc = np.zeros_like(d_out[0])
    for t in reversed(range(len(steps))):
        i, f, o, g, before, c, last = steps[t]
        dh = dh + d_out[t]
        tc = np.tanh(c)
        dc = dc + dh * o * (1 - tc**2)
        d = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)])
        d_in += (codes[:, t] == symbols).astype(float) @ d
        d_state += last.T @ d
        dh, dc = d @ w_state.T, dc * f
    return d_in, d_state


def _emissions(model: dict, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    forward, steps_f = _read(codes, model["in_f"], model["state_f"])
    backward, steps_b = _read(codes[:, ::-1], model["in_b"], model["state_b"])
    both = np.concatenate([forward, backward[::-1]], axis=2)
    return both @ model["out"] + model["out_bias"], both, steps_f, steps_b


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _gradients(model: dict, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
    """Of the negative log-likelihood of the tags, by the forward-backward algorithm."""
    scores, both, steps_f, steps_b = _emissions(model, codes)
    length, batch, n_tags = scores.shape
    moves = model["moves"]
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + moves, 1)
    for t in reversed(range(length - 1)):
        behind[t] = _logsum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _logsum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[None, :, None])
    pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :]
    d_moves = np.exp(pairs - total[None, :, None, None]).sum(axis=(0, 1))
    gold = tags.T
    np.add.at(d_scores, (np.arange(length)[:, None], np.arange(batch)[None, :], gold), -1)
    np.add.at(d_moves, (gold[:-1], gold[1:]), -1)
    d_both = d_scores @ model["out"].T
    found = {"out": np.einsum("tbh,tbk->hk", both, d_scores), "out_bias": d_scores.sum(axis=(0, 1)), "moves": d_moves}
    found["in_f"], found["state_f"] = _learn(codes, model["in_f"], model["state_f"], steps_f, d_both[:, :, :HIDDEN])
    found["in_b"], found["state_b"] = _learn(codes[:, ::-1], model["in_b"], model["state_b"], steps_b, d_both[::-1, :, HIDDEN:])
    return {k: g / batch for k, g in found.items()}


def train(codes: np.ndarray, tags: np.ndarray, symbols: int, n_tags: int, steps: int = 250, batch: int = 64, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit a model to windows of codes and their tags, both (windows, time), with Adam."""
    model = new_model(symbols, n_tags, seed)
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(codes), min(batch, len(codes)))
        for k, g in _gradients(model, codes[chosen], tags[chosen]).items():
            g = np.clip(g, -5, 5)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            model[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return model


def decode(model: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window (Viterbi)."""
    scores = _emissions(model, codes)[0]
    best, came_from = scores[0], []
    for t in range(1, len(scores)):
        options = best[:, :, None] + model["moves"]
        came_from.append(options.argmax(axis=1))
        best = options.max(axis=1) + scores[t]
    tags = [best.argmax(axis=1)]
    for back in reversed(came_from):
        tags.append(back[np.arange(len(codes)), tags[-1]])
    return np.stack(tags[::-1], axis=1)
