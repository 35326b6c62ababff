"""Factorization machines over hashed features: linear weights plus low-rank pairwise interactions.

A row is a set of features. Each feature's hash names a line in a table of fixed
size, which holds its weight w and its factors v, so no feature is left out and
none has to be selected. A row's score is the logistic function of

    bias + sum_i w_i + sum_{i<j} <v_i, v_j>

where the pair term is half of |sum_i v_i|^2 - sum_i |v_i|^2, so scoring is
linear in the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINES = 1 << 18
RANK = 4


@dataclass(frozen=True)
class FeatureRows:
    """Features of some rows: each row lists entries, and each entry stands for one or more hashes."""

    hashes: np.ndarray  # one row for each distinct entry
    entries: np.ndarray  # positions in `hashes`, row after row
    offsets: np.ndarray  # where each row's entries begin and end

    def cells(self, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct (row, line) that occurs, in order; `used` marks the lines that matter."""
        lines = (self.hashes % np.uint64(LINES)).astype(np.int64)
        row = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        if used is None:
            cells = (row[:, None] * LINES + lines[self.entries]).ravel()
        else:
            matter = used[lines]
            some = matter.any(1)[self.entries]
            entry = self.entries[some]
            cells = (row[some][:, None] * LINES + lines[entry])[matter[entry]]
        cells = np.unique(cells)
        return cells // LINES, cells % LINES


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    table: np.ndarray  # for each line its weight, then its factors

    def scores(self, rows: FeatureRows) -> np.ndarray:
        """Probability of label 1 for each row; a row without known features gets the bias."""
        row, line = rows.cells(self.table.any(1))
        n = len(rows.offsets) - 1
        total = self.bias + np.bincount(row, self.table[line, 0], n)
        for f in range(1, self.table.shape[1]):
            v = self.table[line, f]
            total += 0.5 * (np.bincount(row, v, n) ** 2 - np.bincount(row, v * v, n))
        return logistic(total)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(row: np.ndarray, lines: np.ndarray, labels: np.ndarray, doubt: float) -> np.ndarray:
    """Between 0 and 1 for each line: how sure it is that rows with it have other labels than the rest.

    That is z^2 / (z^2 + doubt^2) for the standard score z of their number of ones.
    """
    n, share = len(labels), labels.mean()
    seen = np.bincount(lines, minlength=LINES)
    ones = np.bincount(lines, labels[row], LINES)
    spread = seen * share * (1 - share) * (1 - seen / n)
    score = np.where(spread > 0, (ones - seen * share) ** 2 / np.maximum(spread, 1e-9), 0)
    return score / (score + doubt**2)


def fit(
    lines: np.ndarray, offsets: np.ndarray, labels: np.ndarray, *,
    steps: int = 150, batch: int = 500, rate: float = 0.05, doubt: float = 8.0, trust: float = 1000.0, penalty: float = 1e-4, seed: int = 7,
) -> FactorizationMachine:
    """Fit on rows small enough to hold in memory, each a run of distinct `lines`, by `steps` stochastic gradients.

    No line is left out, but those that could be chance say little: weights
    count by their `evidence`, factors by n / (n + trust) for a line in n rows,
    whatever it tells alone. Without rows the model scores one half; rows of one
    label alone give a constant near that label.
    """
    labels = np.asarray(labels, np.float32)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    table = np.zeros((LINES, 1 + RANK), np.float32)
    if not len(labels) or labels.min() == labels.max():
        return FactorizationMachine(bias, table)
    draw = np.random.default_rng(seed)
    sizes = np.diff(offsets)
    seen = np.bincount(lines, minlength=LINES)
    scale = np.repeat((seen / (seen + trust))[:, None], 1 + RANK, axis=1).astype(np.float32)
    scale[:, 0] = evidence(np.repeat(np.arange(len(labels)), sizes), lines, labels, doubt)
    table[:, 1:] = draw.normal(0, 0.02, (LINES, RANK)) * (seen > 0)[:, None]
    mean, square, step = np.zeros_like(table), np.zeros_like(table), 0
    while step < steps:
        order = draw.permutation(len(labels))
        for some in np.array_split(order, max(1, len(order) // batch)):
            step += 1
            n = sizes[some]
            row = np.repeat(np.arange(len(some)), n)
            line = lines[np.repeat(offsets[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            x = scale[line]
            held = table[line] * x
            sums = np.column_stack([np.bincount(row, held[:, f], len(some)) for f in range(1 + RANK)])
            own = np.bincount(row, (held[:, 1:] ** 2).sum(1), len(some))
            guess = logistic(bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - own))
            error = (guess - labels[some]) / len(some)
            bias -= rate * float(error.sum())
            slope = penalty * table
            pull = error[row][:, None] * x
            slope[:, 0] += np.bincount(line, pull[:, 0], LINES)
            for f in range(1, 1 + RANK):
                slope[:, f] += np.bincount(line, pull[:, f] * (sums[row, f] - held[:, f]), LINES)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            table -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return FactorizationMachine(bias, table * scale)
