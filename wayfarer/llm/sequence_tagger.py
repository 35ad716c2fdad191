"""A small character tagger in numpy: bidirectional LSTM with CRF transitions.

Texts come as windows of equal length: integer arrays (windows, characters) of
character codes below CODES. Both directions are computed together, on arrays
whose first axis is the direction.
"""

from __future__ import annotations

import numpy as np

CODES = 128
EMBEDDING = 16
HIDDEN = 24

Weights = dict[str, np.ndarray]


def character_codes(text: str, length: int) -> np.ndarray:
    """The first ``length`` characters, with 127 for all beyond ASCII, and 0s."""
    codes = np.frombuffer(text[:length].encode("utf-32-le", "replace"), np.uint32)
    return np.pad(np.minimum(codes, CODES - 1), (0, length - len(codes))).astype(np.int64)


def initial_weights(tags: int, random: np.random.Generator) -> Weights:
    def scaled(*shape: int) -> np.ndarray:
        return random.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)

    bias = np.zeros((2, 1, 4 * HIDDEN), np.float32)
    bias[:, :, HIDDEN:2 * HIDDEN] = 1
    return {"embedding": random.normal(0, 0.5, (CODES, EMBEDDING)).astype(np.float32),
            "input": scaled(2, EMBEDDING, 4 * HIDDEN), "recurrent": scaled(2, HIDDEN, 4 * HIDDEN), "bias": bias,
            "output": scaled(2, HIDDEN, tags), "output_bias": np.zeros(tags, np.float32),
            "transitions": np.zeros((tags, tags), np.float32)}


def _forward(w: Weights, codes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Scores (windows, characters, tags), and what the way back needs."""
    embedded = w["embedding"][codes]
    inputs = np.stack((embedded, embedded[:, ::-1]))
    drive = np.matmul(inputs, w["input"][:, None]) + w["bias"][:, None]
    n, length = codes.shape
    gates = np.empty((length, 2, n, 4 * HIDDEN), np.float32)
    cells, hidden = np.zeros((2, length + 1, 2, n, HIDDEN), np.float32)
    for t in range(length):
        z = drive[:, :, t] + np.matmul(hidden[t], w["recurrent"])
        z[..., :3 * HIDDEN] = 0.5 * np.tanh(0.5 * z[..., :3 * HIDDEN]) + 0.5
        z[..., 3 * HIDDEN:] = np.tanh(z[..., 3 * HIDDEN:])
        enter, keep, show, new = np.split(z, 4, axis=-1)
        cells[t + 1] = keep * cells[t] + enter * new
        hidden[t + 1] = show * np.tanh(cells[t + 1])
        gates[t] = z
    both = np.stack((hidden[1:, 0], hidden[:0:-1, 1]))
    scores = np.matmul(both, w["output"][:, None]).sum(axis=0).transpose(1, 0, 2) + w["output_bias"]
    return scores, {"inputs": inputs, "gates": gates, "cells": cells, "hidden": hidden, "both": both}


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_slopes(scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood of ``tags`` by scores and transitions."""
    n, length, kinds = scores.shape
    ahead, behind = np.zeros((2, length, n, kinds), np.float32)
    ahead[0] = scores[:, 0]
    for t in range(1, length):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + transitions, 1) + scores[:, t]
    for t in range(length - 2, -1, -1):
        behind[t] = _log_sum(transitions + (scores[:, t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    by_score = np.exp(ahead + behind - total[:, None]).transpose(1, 0, 2)
    pairs = np.exp(ahead[:-1, :, :, None] + transitions + (scores.transpose(1, 0, 2)[1:] + behind[1:])[:, :, None, :]
                   - total[:, None, None])
    by_transition = pairs.sum(axis=(0, 1))
    np.put_along_axis(by_score, tags[:, :, None], np.take_along_axis(by_score, tags[:, :, None], 2) - 1, 2)
    np.subtract.at(by_transition, (tags[:, :-1], tags[:, 1:]), 1)
    return by_score, by_transition


def _slopes(w: Weights, codes: np.ndarray, tags: np.ndarray) -> Weights:
    scores, kept = _forward(w, codes)
    by_score, by_transition = _crf_slopes(scores, w["transitions"], tags)
    outward = by_score.transpose(1, 0, 2)
    by_both = np.matmul(outward[None], w["output"].transpose(0, 2, 1)[:, None])
    by_hidden = np.stack((by_both[0], by_both[1][::-1]), axis=1)
    by_gates = np.empty_like(kept["gates"])
    later, cell_slope = np.zeros((2, *by_hidden.shape[1:]), np.float32)
    back = w["recurrent"].transpose(0, 2, 1)
    for t in range(codes.shape[1] - 1, -1, -1):
        enter, keep, show, new = np.split(kept["gates"][t], 4, axis=-1)
        squashed = np.tanh(kept["cells"][t + 1])
        h = by_hidden[t] + later
        cell_slope = cell_slope + h * show * (1 - squashed ** 2)
        by_gates[t] = np.concatenate((cell_slope * new * enter * (1 - enter), cell_slope * kept["cells"][t] * keep * (1 - keep),
                                      h * squashed * show * (1 - show), cell_slope * enter * (1 - new ** 2)), axis=-1)
        cell_slope = cell_slope * keep
        later = np.matmul(by_gates[t], back)
    by_drive = by_gates.transpose(1, 2, 0, 3)
    by_input = np.matmul(by_drive, w["input"].transpose(0, 2, 1)[:, None])
    by_embedding = np.zeros_like(w["embedding"])
    np.add.at(by_embedding, codes, by_input[0] + by_input[1][:, ::-1])
    return {"embedding": by_embedding, "input": np.einsum("dnte,dntg->deg", kept["inputs"], by_drive, optimize=True),
            "recurrent": np.einsum("tdnh,tdng->dhg", kept["hidden"][:-1], by_gates, optimize=True),
            "bias": by_drive.sum(axis=(1, 2))[:, None], "output": np.einsum("dtnh,tnk->dhk", kept["both"], outward, optimize=True),
            "output_bias": by_score.sum(axis=(0, 1)), "transitions": by_transition}


def train(codes: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 300, batch: int = 32, rate: float = 0.01) -> Weights:
    """Weights after ``steps`` steps of Adam on random batches."""
    random = np.random.default_rng(1)
    w = initial_weights(kinds, random)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = random.integers(0, len(codes), batch)
        for k, slope in _slopes(w, codes[pick], tags[pick]).items():
            slope = np.clip(slope / batch, -1, 1)
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope ** 2 - square[k])
            move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
            w[k] = (w[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return w


def best_tags(w: Weights, codes: np.ndarray) -> np.ndarray:
    """The most likely sequence of tags of every window (Viterbi)."""
    scores = _forward(w, codes)[0]
    n, length, kinds = scores.shape
    came = np.zeros((length, n, kinds), np.int8)
    best = scores[:, 0]
    for t in range(1, length):
        paths = best[:, :, None] + w["transitions"]
        came[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[:, t]
    tags = np.empty((n, length), np.int64)
    tags[:, -1] = best.argmax(axis=1)
    for t in range(length - 1, 0, -1):
        tags[:, t - 1] = came[t][np.arange(n), tags[:, t]]
    return tags
