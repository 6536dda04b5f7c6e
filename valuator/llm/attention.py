"""A small causal self-attention language model in numpy.

It reads a few thousand input symbols and predicts a few dozen output symbols.  The logits of the
next output are a learned table row of the last input plus a projection of what one attention head
gathers from the inputs before it; attention weights depend on both inputs and on their distance.
The table and the embedding of the inputs follow from counts of what came after each input; the other
parameters are trained.  Long sequences are cut into windows: each window's first ``CONTEXT`` inputs
were scored by the window before and only give context, so every symbol is scored once.
"""

from __future__ import annotations

import numpy as np

CONTEXT, SCORED = 8, 24
WIDTH = CONTEXT + SCORED
TRAINED = ("query", "key", "value", "out", "gap")
_NEVER = np.float32(-1e9)
_GAP = np.arange(CONTEXT, WIDTH)[:, None] - np.arange(WIDTH)  # from a scored input back to each input


def windows(inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the inputs of each window (windows x WIDTH) and which of them lie in its sequence."""
    counts = np.diff(bounds)
    number = -(-counts // SCORED)
    sequence = np.repeat(np.arange(len(counts)), number)
    order = np.arange(len(sequence)) - np.repeat(np.cumsum(number) - number, number)
    places = (bounds[sequence] + order * SCORED - CONTEXT)[:, None] + np.arange(WIDTH)
    inside = (places >= bounds[sequence, None]) & (places < bounds[sequence + 1, None])
    return np.where(inside, places, 0), inside


class AttentionModel:
    """Parameters by name: table, embed, query, key, value, out and gap."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters

    def projections(self) -> list[np.ndarray]:
        """Query, key and value of every input symbol."""
        return [self.p["embed"] @ self.p[name] for name in ("query", "key", "value")]

    def forward(
        self, symbols: np.ndarray, inside: np.ndarray, projections: list[np.ndarray], room: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """All intermediate results for some windows; ``room`` (2 x rows x outputs) is reused for the logits."""
        p, (query, key, value) = self.p, projections
        q = np.take(query, symbols[:, CONTEXT:], axis=0)
        k, v = np.take(key, symbols, axis=0), np.take(value, symbols, axis=0)
        weights = q @ k.transpose(0, 2, 1)
        weights += np.where(_GAP >= 0, p["gap"][np.maximum(_GAP, 0)], _NEVER)
        if not inside.all():
            weights += np.where(inside, np.float32(0), _NEVER)[:, None]
        weights -= weights.max(2, keepdims=True)
        np.exp(weights, out=weights)
        weights /= weights.sum(2, keepdims=True)
        gathered = weights @ v
        last = symbols[:, CONTEXT:].ravel()
        room = np.empty((2, len(last), p["table"].shape[1]), p["table"].dtype) if room is None else room[:, : len(last)]
        logits = np.matmul(gathered.reshape(-1, gathered.shape[2]), p["out"], out=room[0])
        logits += np.take(p["table"], last, axis=0, out=room[1], mode="clip")
        return {"q": q, "k": k, "v": v, "weights": weights, "gathered": gathered, "logits": logits}

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray, batch: int = 48) -> np.ndarray:
        """Natural log probability of each target, given the inputs of its sequence up to its place."""
        places, inside = windows(inputs, bounds)
        out = np.zeros(len(inputs))
        room = np.empty((2, batch * SCORED, self.p["table"].shape[1]), self.p["table"].dtype)
        projections, ones = self.projections(), np.ones(room.shape[2], room.dtype)
        for start in range(0, len(places), batch):
            at, here = places[start : start + batch], inside[start : start + batch]
            logits = self.forward(inputs[at], here, projections, room)["logits"]
            scored, valid = at[:, CONTEXT:].ravel(), here[:, CONTEXT:].ravel()
            np.minimum(logits, np.float32(80), out=logits)  # exp stays finite without a pass for the largest
            right = logits[np.arange(len(logits)), targets[scored]]
            np.exp(logits, out=logits)
            out[scored[valid]] = (right - np.log(logits @ ones))[valid]
        return out

    def gradients(self, symbols: np.ndarray, inside: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss of the scored inputs of some windows, by trained parameter."""
        p, f = self.p, self.forward(symbols, inside, self.projections())
        valid, slope, size = inside[:, CONTEXT:].ravel(), f["logits"], p["embed"].shape[1]
        np.minimum(slope, np.float32(80), out=slope)
        np.exp(slope, out=slope)
        share = (valid / valid.sum()).astype(np.float32)
        slope *= (share / (slope @ np.ones(slope.shape[1], slope.dtype)))[:, None]
        slope[np.arange(len(slope)), targets] -= share
        grads = {"out": f["gathered"].reshape(-1, size).T @ slope}
        gathered = (slope @ p["out"].T).reshape(f["gathered"].shape)
        value = f["weights"].transpose(0, 2, 1) @ gathered
        weights = gathered @ f["v"].transpose(0, 2, 1)
        weights -= (gathered * f["gathered"]).sum(2, keepdims=True)
        weights *= f["weights"]
        grads["gap"] = np.bincount(np.maximum(_GAP, 0).ravel(), (weights.sum(0) * (_GAP >= 0)).ravel(), minlength=WIDTH).astype(np.float32)
        x = np.take(p["embed"], symbols, axis=0)
        query, key = weights @ f["k"], weights.transpose(0, 2, 1) @ f["q"]
        for name, part, read in (("query", query, x[:, CONTEXT:]), ("key", key, x), ("value", value, x)):
            grads[name] = read.reshape(-1, size).T @ part.reshape(-1, size)
        return grads


def untrained(pairs: np.ndarray, size: int = 16, seed: int = 7) -> AttentionModel:
    """A model whose table and embedding come from ``pairs``: how often each output followed each input.

    Inputs are embedded by the ``size`` directions in which what follows them differs most.
    """
    single = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * pairs.shape[1])
    seen = pairs.sum(1, keepdims=True)
    table = np.log((pairs + 5 * single) / (seen + 5))
    apart = (table - np.log(single)) * np.sqrt(single)
    _, directions = np.linalg.eigh(apart.T @ (apart * (seen + 1)))
    embed = apart @ directions[:, ::-1][:, :size]
    spread = np.sqrt((embed**2 * (seen + 1)).sum(0) / (seen + 1).sum())
    embed = np.clip(embed / (spread + 0.001 * spread.max() + 1e-9), -3, 3)
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.standard_normal(shape).astype(np.float32)
    p = {"table": table.astype(np.float32), "embed": embed.astype(np.float32)}
    p |= {name: draw(size, size) / np.float32(size) for name in ("query", "key", "value")}
    return AttentionModel(p | {"out": draw(size, pairs.shape[1]) * np.float32(0.025), "gap": -0.05 * np.arange(WIDTH, dtype=np.float32)})


def train(
    model: AttentionModel, inputs: np.ndarray, targets: np.ndarray, bounds: np.ndarray, least_steps: int = 0, fastest: float = 0.005, batch: int = 256
) -> AttentionModel:
    """A copy of ``model`` trained by Adam on every window once, or again until ``least_steps`` are done."""
    p, rng = dict(model.p), np.random.default_rng(len(inputs))
    p |= {name: p[name].copy() for name in TRAINED}
    model, (places, inside) = AttentionModel(p), windows(inputs, bounds)
    each = -(-len(places) // batch)
    rounds = max(1, -(-least_steps // max(1, each)))
    first, second = ({name: np.zeros_like(p[name]) for name in TRAINED} for _ in range(2))
    for step in range(1, each * rounds + 1):
        if (step - 1) % each == 0:
            order = rng.permutation(len(places))
        own = order[(step - 1) % each * batch :][:batch]
        at = places[own]
        grads = model.gradients(inputs[at], inside[own], targets[at[:, CONTEXT:].ravel()])
        rate = fastest * min(1.0, step / 20) * (1 - 0.95 * step / (each * rounds))
        for name, g in grads.items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            p[name] -= np.float32(rate) * move.astype(np.float32)
    return model
