"""Steps and stride shapes of one recording, in NumPy."""

from __future__ import annotations

import numpy as np

#: Points at which a stride's shape is read.
POINTS = 100


def swing(values: np.ndarray, reach: int = 100) -> np.ndarray:
    """Values minus the mean of all existing ones up to ``reach`` places away."""
    n, place = len(values), np.arange(len(values))
    level = values - values[0]
    total = np.concatenate([[0.0], np.cumsum(level)])
    low, high = np.maximum(place - reach, 0), np.minimum(place + reach + 1, n)
    return level - (total[high] - total[low]) / (high - low)


def find_steps(values: np.ndarray, height: float) -> np.ndarray:
    """Places of the highest value of each excursion, which begins above
    ``height`` and ends at the next value below ``-height``."""
    crossings = np.flatnonzero(np.abs(values) > height)
    up = values[crossings] > 0
    turns = np.flatnonzero(np.diff(up, prepend=False))  # the first of each run of equal sign
    borders = crossings[turns]
    starts, ends = borders[::2], borders[1::2]
    return np.array([a + int(np.argmax(values[a:b])) for a, b in zip(starts, ends)], dtype=np.int64)


def steps(signals: dict[str, np.ndarray | None], reach: int = 100) -> tuple[str | None, np.ndarray]:
    """The axis that swings most, and the places of the steps on it."""
    swings = {axis: swing(x, reach) for axis, x in signals.items() if x is not None}
    spread = {axis: float(np.var(s, ddof=1)) for axis, s in swings.items()}
    axis = max(spread, key=spread.get, default=None)
    if axis is None or spread[axis] == 0:
        return None, np.zeros(0, np.int64)
    return axis, find_steps(swings[axis], spread[axis] ** 0.5 / 2)


def usual_strides(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the strides between steps, without those shorter
    than half or longer than one and a half times the median."""
    lengths = np.diff(places)
    if not len(lengths):
        return places[:0], lengths
    usual = np.median(lengths)
    keep = (lengths >= 0.5 * usual) & (lengths <= 1.5 * usual)
    return places[:-1][keep], lengths[keep]


def shape(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray | None:
    """Mean of the strides at ``POINTS`` points each, with mean 0 and standard
    deviation 1; None if there is no stride or the mean is constant."""
    if not len(starts):
        return None
    at = starts[:, None] + lengths[:, None] * np.arange(POINTS) / POINTS
    mean = np.interp(at, np.arange(len(values)), values).mean(axis=0)
    if np.ptp(mean) <= 1e-12 * np.abs(mean).max():
        return None
    mean -= mean.mean()
    return mean / mean.std()


def nearest_strides(values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stride between steps, the place in order of the stride most
    like it, and their root mean square difference.

    Strides are read at ``POINTS`` points and brought to mean 0 and standard
    deviation 1 (constant ones to zeros), so only their form counts.  Of equal
    ones the first is the nearest.  Empty for fewer than two strides.
    """
    lengths = np.diff(places)
    if len(lengths) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    at = places[:-1, None] + lengths[:, None] * np.arange(POINTS) / POINTS
    curves = np.interp(at, np.arange(len(values)), values)
    curves -= curves.mean(axis=1, keepdims=True)
    spread = curves.std(axis=1, keepdims=True)
    curves = np.where(spread > 1e-12, curves / np.maximum(spread, 1e-12), 0.0)
    apart = np.stack([np.sqrt(((curves - own) ** 2).mean(axis=1)) for own in curves])
    np.fill_diagonal(apart, np.inf)
    nearest = apart.argmin(axis=1)
    return nearest, apart[np.arange(len(nearest)), nearest]


def shape_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Smallest root mean square difference over all cyclic shifts."""
    shifts = (np.arange(len(b))[:, None] + np.arange(len(b))) % len(b)
    return float(np.sqrt(((a - b[shifts]) ** 2).mean(axis=1).min()))
