"""Permutation test on the difference of two means, in NumPy."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np

#: Random divisions drawn; if there are no more than that, all are tried.
DIVISIONS = 20_000
#: Divisions in memory at a time.
BATCH = 2_000


def permutation_pvalue(a: np.ndarray, b: np.ndarray, seed: int) -> float | None:
    """Share of the divisions of all observations into groups of these sizes
    whose means differ at least as much, either way; differences within a
    relative 1e-9 are equal.  None if a group has fewer than two.

    Estimated from random divisions, the observed one among them, if there
    are more than ``DIVISIONS``.
    """
    if min(len(a), len(b)) < 2:
        return None
    if len(a) > len(b):
        a, b = b, a
    pooled = np.concatenate([a, b])
    pooled = pooled - pooled[0]
    # The means differ as the smaller group's sum differs from its usual value.
    usual = pooled.sum() * len(a) / len(pooled)
    observed = abs(pooled[:len(a)].sum() - usual)
    least = observed * (1 - 1e-9) - 1e-15 * np.abs(pooled).max()
    extreme = lambda chosen: int((np.abs(chosen.sum(axis=1) - usual) >= least).sum())
    divisions = comb(len(pooled), len(a))
    if divisions <= DIVISIONS:
        return extreme(pooled[np.array(list(combinations(range(len(pooled)), len(a))))]) / divisions
    random, hits = np.random.default_rng(seed), 1
    for _ in range(DIVISIONS // BATCH):
        hits += extreme(random.permuted(np.tile(pooled, (BATCH, 1)), axis=1)[:, :len(a)])
    return hits / (DIVISIONS + 1)
