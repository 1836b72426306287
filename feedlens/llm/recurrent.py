"""A small gated recurrent network over word units, in numpy.

The output is factored: a softmax over groups of units, then one over the
units of the group. The network is trained with back-propagation through
windows of fixed length; the hidden state is carried from window to window,
in training as in scoring, and starts at zero for each text.
"""

from __future__ import annotations

import numpy as np

#: Units per group and groups; unit 0 ends a text and also stands before its first word.
SIZE, GROUPS = 16, 16
UNITS = SIZE * GROUPS
HIDDEN, WINDOW, STREAMS = 32, 32, 64
#: Texts whose output layer is computed at once.
BLOCK = 512

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def start(counts: np.ndarray, seed: int = 0) -> Weights:
    """Random weights whose outputs begin at the share of each unit in ``counts``."""
    rng = np.random.default_rng(seed)
    share = (counts + 1.0).reshape(GROUPS, SIZE)
    bias = np.concatenate([np.log(share.sum(axis=1) / share.sum()), np.log(share / share.sum(axis=1, keepdims=True)).ravel()])

    def small(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.15).astype(np.float32)

    return {
        "input": small(UNITS, 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "gates": np.zeros(3 * HIDDEN, dtype=np.float32),
        "output": small(HIDDEN, GROUPS + UNITS) * 0.1,
        "bias": bias.astype(np.float32),
    }


def _step(w: Weights, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    given, kept = w["input"][before], state @ w["state"] + w["gates"]
    gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
    return new + update * (state - new), update, reset, new, kept[:, 2 * HIDDEN :]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _members(units: np.ndarray) -> list[tuple[np.ndarray, slice]]:
    """For each group in use, where its units are in ``units`` and which columns of the output layer tell them apart."""
    group = (units // SIZE).astype(np.uint8)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(GROUPS + 1))
    return [(order[a:b], slice(GROUPS + g * SIZE, GROUPS + (g + 1) * SIZE)) for g, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]


def _outputs(w: Weights, states: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of all groups, and of the units in the right group."""
    inner = np.empty((len(units), SIZE), dtype=np.float32)
    for rows, columns in _members(units):
        inner[rows] = states[rows] @ w["output"][:, columns] + w["bias"][columns]
    return _log_softmax(states @ w["output"][:, :GROUPS] + w["bias"][:GROUPS]), _log_softmax(inner)


def _gradients(w: Weights, units: np.ndarray, before: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray, float]:
    """Gradients over one window (streams by steps), the state after it, and the mean loss."""
    steps, tape, outs = units.shape[1], [], []
    for t in range(steps):
        state = state * (before[:, t] != 0)[:, None]
        old = state
        state, *parts = _step(w, before[:, t], state)
        tape.append((old, *parts))
        outs.append(state)
    states, flat = np.concatenate(outs), units.T.ravel()
    groups, inner = _outputs(w, states, flat)
    rows = np.arange(len(flat))
    loss = -(groups[rows, flat // SIZE] + inner[rows, flat % SIZE]).mean()
    error, local = np.exp(groups), np.exp(inner)
    error[rows, flat // SIZE] -= 1
    local[rows, flat % SIZE] -= 1
    error, local = error / len(flat), local / len(flat)
    g = {k: np.zeros_like(x) for k, x in w.items()}
    g["output"][:, :GROUPS], g["bias"][:GROUPS] = states.T @ error, error.sum(axis=0)
    down = error @ w["output"][:, :GROUPS].T
    for own, columns in _members(flat):
        g["output"][:, columns], g["bias"][columns] = states[own].T @ local[own], local[own].sum(axis=0)
        down[own] += local[own] @ w["output"][:, columns].T
    down = down.reshape(steps, -1, HIDDEN)
    carried, given = np.zeros_like(state), np.empty((steps, len(state), 3 * HIDDEN), dtype=np.float32)
    for t in reversed(range(steps)):
        old, update, reset, new, kept = tape[t]
        d = down[t] + carried
        d_new = d * (1 - update) * (1 - new**2)
        d_update = d * (old - new) * update * (1 - update)
        d_reset = d_new * kept * reset * (1 - reset)
        d_kept = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        g["state"] += old.T @ d_kept
        g["gates"] += d_kept.sum(axis=0)
        carried = (d * update + d_kept @ w["state"].T) * (before[:, t] != 0)[:, None]
    order = np.argsort(before.T.ravel(), kind="stable")
    used, at = np.unique(before.T.ravel()[order], return_index=True)
    g["input"][used] = np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], at, axis=0)
    return g, state, float(loss)


def train(units: np.ndarray, counts: np.ndarray, passes: int = 2, rate: float = 0.01) -> Weights:
    """Fit to texts joined in ``units``, each ended by unit 0; ``counts`` are the units' counts in the whole corpus."""
    return train_on(start(counts), units, passes, rate)


def train_on(w: Weights, units: np.ndarray, passes: int = 1, rate: float = 0.01) -> Weights:
    """Weights that begin as ``w`` and are fitted to all of ``units``; long input is read in more streams at once."""
    if not len(units):
        return w
    w = {k: x.copy() for k, x in w.items()}
    count = int(np.clip(len(units) // (WINDOW * 200), STREAMS, 4 * STREAMS))
    # The last windows are filled up with units from the beginning.
    length = -(-len(units) // (count * WINDOW)) * WINDOW
    streams = np.resize(units, count * length).reshape(count, length)
    before = np.concatenate([np.zeros((count, 1), dtype=units.dtype), streams[:, :-1]], axis=1)
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    total, done = passes * (length // WINDOW), 0
    for _ in range(passes):
        state = np.zeros((count, HIDDEN), dtype=np.float32)
        for low in range(0, length, WINDOW):
            g, state, _ = _gradients(w, streams[:, low : low + WINDOW], before[:, low : low + WINDOW], state)
            done += 1
            norm = np.sqrt(sum(float((x**2).sum()) for x in g.values()))
            for k in w:
                x = g[k] / max(1.0, norm)
                first[k] = 0.9 * first[k] + 0.1 * x
                second[k] = 0.99 * second[k] + 0.01 * x**2
                step = (first[k] / (1 - 0.9**done)) / (np.sqrt(second[k] / (1 - 0.99**done)) + 1e-8)
                w[k] -= (rate * (1 - 0.9 * done / total) * step).astype(np.float32)
    return w


def log_probability(w: Weights, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of each whole text; text i is ``units[bounds[i]:bounds[i + 1]]``."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = bounds[:-1][order], lengths[order]
    state = np.zeros((len(order), HIDDEN), dtype=np.float32)
    total = np.zeros(len(order))
    for low in range(0, int(lengths[0]) if len(lengths) else 0, WINDOW):
        live = int(np.searchsorted(-lengths, -low, side="left"))
        at = low + np.arange(WINDOW)
        inside = at < lengths[:live, None]
        here = units[np.minimum(begin[:live, None] + at, len(units) - 1)]
        before = np.concatenate([np.where(low, units[begin[:live] + low - 1], 0)[:, None], here[:, :-1]], axis=1)
        state = state[:live]
        outs = np.empty((live, WINDOW, HIDDEN), dtype=np.float32)
        for t in range(WINDOW):
            state = outs[:, t] = _step(w, before[:, t], state)[0]
        for i in range(0, live, BLOCK):
            mask = inside[i : i + BLOCK]
            flat = here[i : i + BLOCK][mask]
            groups, inner = _outputs(w, outs[i : i + BLOCK][mask], flat)
            rows = np.arange(len(flat))
            value = groups[rows, flat // SIZE] + inner[rows, flat % SIZE]
            total[i : i + len(mask)] += np.bincount(np.nonzero(mask)[0], weights=value, minlength=len(mask))
    out = np.empty(len(order))
    out[order] = total
    return out
