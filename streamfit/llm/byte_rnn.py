"""A small bidirectional gated recurrent network over bytes, in numpy.

Each direction reads the bytes of a text and keeps a state of a few values; two gates decide how much
of it each byte replaces. From both states a label is predicted at every byte. Gates are piecewise
linear, which costs a fraction of exponentials. Arrays hold one column for each text piece.
"""

from __future__ import annotations

import numpy as np

STATE = 8
PIECE = 128
#: Each training step reads so many bytes of its pieces, from a random place on, which keeps backpropagation short.
TRAINED_BYTES = 64

#: The byte that stands for each byte: A-Z read as a-z, digits as 0 and other ASCII characters as a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 48 if 48 <= b <= 57 else 32 for b in range(256)], np.uint8)
_LETTER = (FOLD >= 97).astype(np.float32)


def _gate(x: np.ndarray) -> np.ndarray:
    return np.clip(0.25 * x + 0.5, 0, 1)


def start(labels: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Random parameters: for each direction the bytes' inputs, the state's weights and the output weights."""
    r = np.random.default_rng(seed)
    p = {"bias": np.zeros((labels, 1))}
    for d in "fb":
        p[f"{d}in"] = r.normal(0, 0.5, (3 * STATE, 256))
        p[f"{d}state"] = r.normal(0, STATE**-0.5, (3 * STATE, STATE))
        p[f"{d}out"] = r.normal(0, STATE**-0.5, (labels, STATE))
    return {k: v.astype(np.float32) for k, v in p.items()}


def _read(p: dict[str, np.ndarray], d: str, data: np.ndarray, kept: list | None) -> np.ndarray:
    """The part of each position's label scores that one direction gives; `data` has a row for each position."""
    n, s = data.shape[1], STATE
    h, scores = np.zeros((s, n), np.float32), np.zeros((len(data), len(p["bias"]), n), np.float32)
    inputs, weights, out = p[f"{d}in"], p[f"{d}state"], p[f"{d}out"]
    for t in range(len(data)) if d == "f" else reversed(range(len(data))):
        x, u = inputs.take(data[t], axis=1), weights @ h
        gates = _gate(x[:2 * s] + u[:2 * s])
        new = np.clip(x[2 * s:] + gates[s:] * u[2 * s:], -1, 1)
        if kept is not None:
            kept.append((t, h, u[2 * s:], gates, new))
        h = new + gates[:s] * (h - new)
        np.matmul(out, h, out=scores[t])
    return scores


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gradients(p: dict[str, np.ndarray], data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The mean loss over all letters, and its gradients by backpropagation through time."""
    kept, s = {"f": [], "b": []}, STATE
    prob = _softmax(_read(p, "f", data, kept["f"]) + _read(p, "b", data, kept["b"]) + p["bias"])
    weight = _LETTER[data] / max(_LETTER[data].sum(), 1)
    columns = np.arange(data.shape[1])
    loss = -float((weight * np.log(prob[:, labels, columns] + 1e-9)).sum())
    slope = prob
    slope[:, labels, columns] -= 1
    slope *= weight[:, None]
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["bias"] = slope.sum(axis=(0, 2))[:, None]
    for d in "fb":
        to_h, by_byte = np.zeros((s, data.shape[1]), np.float32), []
        for t, h, u, gates, new in reversed(kept[d]):
            after = new + gates[:s] * (h - new)
            g[f"{d}out"] += slope[t] @ after.T
            to_h = to_h + p[f"{d}out"].T @ slope[t]
            to_new = to_h * (1 - gates[:s]) * (np.abs(new) < 1)
            to_gates = np.concatenate([to_h * (h - new), to_new * u]) * 0.25 * ((gates > 0) & (gates < 1))
            to_u = np.concatenate([to_gates, to_new * gates[s:]])
            by_byte.append((t, np.concatenate([to_gates, to_new])))
            g[f"{d}state"] += to_u @ h.T
            to_h = to_h * gates[:s] + p[f"{d}state"].T @ to_u
        order = np.concatenate([data[t] for t, _ in by_byte])
        values = np.concatenate([x for _, x in by_byte], axis=1)
        for row, target in zip(values, g[f"{d}in"]):
            target += np.bincount(order, row, 256).astype(np.float32)
    return loss, g


def train(pieces: np.ndarray, labels: np.ndarray, n_labels: int, steps: int = 250, batch: int = 256, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit on pieces of text (a row of folded bytes each) by Adam steps on random batches."""
    p, r = start(n_labels), np.random.default_rng(2)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick, at = r.integers(0, len(pieces), batch), r.integers(0, PIECE - TRAINED_BYTES + 1)
        _, g = gradients(p, np.ascontiguousarray(pieces[pick, at:at + TRAINED_BYTES].T), labels[pick])
        norm = max(1.0, float(np.sqrt(sum((v**2).sum() for v in g.values()))))
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k in p:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k] / norm
            square[k] = 0.99 * square[k] + 0.01 * (g[k] / norm) ** 2
            p[k] = (p[k] - now * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p


def cut(data: np.ndarray) -> np.ndarray:
    """The folded bytes of one text as rows of `PIECE` bytes, the last one filled up with spaces."""
    rows = np.full((-(-len(data) // PIECE), PIECE), 32, np.uint8)
    rows.ravel()[:len(data)] = FOLD[data]
    return rows


def _scores(p: dict[str, np.ndarray], data: np.ndarray) -> np.ndarray:
    """What `_read` gives for both directions together, without keeping states; buffers are used again."""
    n, s = data.shape[1], STATE
    total = np.repeat(p["bias"][None], len(data), axis=0) + np.zeros((1, 1, n), np.float32)
    x, u, part = np.empty((3 * s, n), np.float32), np.empty((3 * s, n), np.float32), np.empty(total.shape[1:], np.float32)
    scale = np.array([0.25] * 2 * s + [1] * s, np.float32)[:, None]
    shift = np.array([0.5] * 2 * s + [0] * s, np.float32)[:, None]
    for d in "fb":
        inputs, weights, out = p[f"{d}in"] * scale + shift, p[f"{d}state"] * scale, p[f"{d}out"]
        h, gates, new = np.zeros((s, n), np.float32), x[:2 * s], x[2 * s:]
        for t in range(len(data)) if d == "f" else reversed(range(len(data))):
            inputs.take(data[t], axis=1, out=x, mode="clip")
            np.matmul(weights, h, out=u)
            gates += u[:2 * s]
            np.maximum(gates, 0, out=gates)
            np.minimum(gates, 1, out=gates)
            u[2 * s:] *= gates[s:]
            new += u[2 * s:]
            np.maximum(new, -1, out=new)
            np.minimum(new, 1, out=new)
            h -= new
            h *= gates[:s]
            h += new
            total[t] += np.matmul(out, h, out=part)
    return total


def label_sums(p: dict[str, np.ndarray], pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the summed label probabilities over its letters, and the number of letters."""
    sums, letters = [np.zeros((0, len(p["bias"])), np.float32)], [np.zeros(0, np.float32)]
    for at in range(0, len(pieces), 1024):
        data = np.ascontiguousarray(pieces[at:at + 1024].T)
        weight, scores = _LETTER[data], _scores(p, data)
        np.exp(np.minimum(scores, 60, out=scores), out=scores)  # few, bounded states keep scores small
        scores *= (weight / scores.sum(axis=1))[:, None]
        sums.append(scores.sum(axis=0).T)
        letters.append(weight.sum(axis=0))
    return np.concatenate(sums), np.concatenate(letters)
