"""A character tagger in numpy: a bidirectional LSTM whose tags a CRF ties together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HIDDEN = 24
_KNOWN = "@.+-()_%:/=\"' \n"
# Classes: padding, digit, A-Z, a-z, other letter, each known mark, anything else.
CLASSES = 6 + len(_KNOWN)


def _class_of(point: int) -> int:
    letter = chr(point)
    if letter in _KNOWN:
        return 5 + _KNOWN.index(letter)
    if "0" <= letter <= "9":
        return 1
    if letter.isascii() and letter.isalpha():
        return 2 if letter.isupper() else 3
    return 4 if letter.isalpha() else CLASSES - 1


_TABLE = np.array([_class_of(p) if not 0xD800 <= p < 0xE000 else CLASSES - 1 for p in range(1 << 12)], np.int8)


def character_classes(texts: Sequence[str], length: int) -> np.ndarray:
    """One row of ``length`` classes for each text; shorter texts are padded."""
    rows = np.zeros((len(texts), length), np.int64)
    for row, text in zip(rows, texts):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        row[: len(points)] = np.where(points < len(_TABLE), _TABLE[np.minimum(points, len(_TABLE) - 1)], 4)
    return rows


def new_weights(tags: int, seed: int = 3) -> dict[str, np.ndarray]:
    """Small random weights; the forget gates start open."""
    random = np.random.default_rng(seed)
    weights = {
        "input": random.normal(0, 0.3, (2, CLASSES, 4 * HIDDEN)),
        "hidden": random.normal(0, 1 / np.sqrt(HIDDEN), (2, HIDDEN, 4 * HIDDEN)),
        "output": random.normal(0, 0.2, (2 * HIDDEN, tags)),
        "bias": np.zeros(tags),
        "moves": np.zeros((tags, tags)),
    }
    weights["input"][:, :, HIDDEN : 2 * HIDDEN] += 1
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(classes: np.ndarray, weights: dict[str, np.ndarray], way: int) -> tuple[np.ndarray, list]:
    """States after each character in one direction, and what the gradient needs."""
    state = np.zeros((len(classes), HIDDEN))
    cell, steps, states = state, [], []
    for column in classes.T:
        gates = weights["input"][way, column] + state @ weights["hidden"][way]
        opened = _sigmoid(gates[:, : 3 * HIDDEN])
        into, forget, out = np.split(opened, 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN :])
        steps.append((column, state, cell, into, forget, out, new))
        cell = forget * cell + into * new
        state = out * np.tanh(cell)
        steps[-1] += (cell,)
        states.append(state)
    return np.stack(states, axis=1), steps


def _read_gradient(slopes: np.ndarray, steps: list, weights: dict, way: int, total: dict) -> None:
    on_state = on_cell = np.zeros((len(slopes), HIDDEN))
    for k in range(len(steps) - 1, -1, -1):
        column, state, before, into, forget, out, new, cell = steps[k]
        on_state = on_state + slopes[:, k]
        bent = np.tanh(cell)
        on_cell = on_cell + on_state * out * (1 - bent**2)
        on_gates = np.concatenate(
            (
                on_cell * new * into * (1 - into),
                on_cell * before * forget * (1 - forget),
                on_state * bent * out * (1 - out),
                on_cell * into * (1 - new**2),
            ),
            axis=1,
        )
        np.add.at(total["input"][way], column, on_gates)
        total["hidden"][way] += state.T @ on_gates
        on_state = on_gates @ weights["hidden"][way].T
        on_cell = on_cell * forget


def scores(classes: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """The score of every tag at every character."""
    forward, _ = _read(classes, weights, 0)
    backward, _ = _read(classes[:, ::-1], weights, 1)
    return np.concatenate((forward, backward[:, ::-1]), axis=2) @ weights["output"] + weights["bias"]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    most = values.max(axis=axis, keepdims=True)
    return np.squeeze(most, axis) + np.log(np.exp(values - most).sum(axis=axis))


def loss_and_gradient(
    classes: np.ndarray, tags: np.ndarray, weights: dict[str, np.ndarray]
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log-likelihood of the tag sequences, and its gradient."""
    forward, forward_steps = _read(classes, weights, 0)
    backward, backward_steps = _read(classes[:, ::-1], weights, 1)
    states = np.concatenate((forward, backward[:, ::-1]), axis=2)
    emitted = states @ weights["output"] + weights["bias"]
    moves = weights["moves"]
    count, length = classes.shape
    ahead = [emitted[:, 0]]
    for k in range(1, length):
        ahead.append(emitted[:, k] + _log_sum(ahead[-1][:, :, None] + moves, 1))
    norm = _log_sum(ahead[-1], 1)
    total = {name: np.zeros_like(w) for name, w in weights.items()}
    slopes = np.empty_like(emitted)
    behind = np.zeros_like(emitted[:, 0])
    for k in range(length - 1, -1, -1):
        slopes[:, k] = np.exp(ahead[k] + behind - norm[:, None])
        if k:
            onward = emitted[:, k] + behind
            total["moves"] += np.exp(
                ahead[k - 1][:, :, None] + moves + onward[:, None, :] - norm[:, None, None]
            ).sum(axis=0)
            behind = _log_sum(moves + onward[:, None, :], 2)
    rows = np.arange(count)[:, None]
    places = np.arange(length)[None]
    path = emitted[rows, places, tags].sum(axis=1) + moves[tags[:, :-1], tags[:, 1:]].sum(axis=1)
    slopes[rows, places, tags] -= 1
    np.subtract.at(total["moves"], (tags[:, :-1], tags[:, 1:]), 1)
    total["bias"] = slopes.sum(axis=(0, 1))
    total["output"] = np.einsum("nth,ntk->hk", states, slopes)
    back = slopes @ weights["output"].T
    _read_gradient(back[:, :, :HIDDEN], forward_steps, weights, 0, total)
    _read_gradient(back[:, ::-1, HIDDEN:], backward_steps, weights, 1, total)
    return float((norm - path).mean()), {name: g / count for name, g in total.items()}


def fit(
    classes: np.ndarray, tags: np.ndarray, n_tags: int, rounds: int = 12, batch: int = 64, rate: float = 0.01
) -> dict[str, np.ndarray]:
    """Train on tagged rows by Adam steps over small batches, always in the same order."""
    weights = new_weights(n_tags)
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    random, step = np.random.default_rng(5), 0
    for turn in range(rounds):
        order = random.permutation(len(classes))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            _, slopes = loss_and_gradient(classes[chosen], tags[chosen], weights)
            size = np.sqrt(sum((g**2).sum() for g in slopes.values()))
            step += 1
            for name, slope in slopes.items():
                slope = slope * min(1.0, 5 / max(size, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope**2
                pace = rate * (1 - turn / rounds) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[name] = weights[name] - pace * mean[name] / (np.sqrt(square[name]) + 1e-8)
    return weights


def best_tags(classes: np.ndarray, weights: dict[str, np.ndarray], allowed: np.ndarray) -> np.ndarray:
    """The likeliest tag sequence of each row that makes only ``allowed`` moves."""
    emitted = scores(classes, weights)
    moves = np.where(allowed, weights["moves"], -1e9)
    # Tag 0 stands before each row, so that no row starts inside a span.
    best = emitted[:, 0] + np.where(allowed[0], 0, -1e9)
    came_from = []
    for k in range(1, classes.shape[1]):
        options = best[:, :, None] + moves
        came_from.append(options.argmax(axis=1))
        best = options.max(axis=1) + emitted[:, k]
    found = [best.argmax(axis=1)]
    for back in reversed(came_from):
        found.append(back[np.arange(len(back)), found[-1]])
    return np.stack(found[::-1], axis=1)
