"""Power spectra over overlapping windows, in NumPy."""

from __future__ import annotations

import numpy as np


def power(values: np.ndarray, size: int = 1024) -> np.ndarray:
    """Squared magnitude at 1, 2, ... cycles per window, summed over windows
    of ``size`` values that start every half window.

    A last window ends at the last value.  Shorter signals are one window.
    """
    n = min(size, len(values))
    starts = np.arange(0, len(values) - n + 1, max(size // 2, 1))
    if starts[-1] + n < len(values):
        starts = np.append(starts, len(values) - n)
    windows = np.stack([values[s:s + n] for s in starts])
    taper = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n) / n)
    windows = (windows - windows.mean(axis=1, keepdims=True)) * taper
    return (np.abs(np.fft.rfft(windows, axis=1)[:, 1:]) ** 2).sum(axis=0)


def lowpass_gain(n: int, cutoff: float, order: int = 3) -> np.ndarray:
    """Gain of the two-way low-pass at 1, 2, ... cycles per ``n`` samples."""
    k = np.arange(1, n // 2 + 1)
    gain = 1 / (1 + (np.tan(np.pi * k / n) / np.tan(np.pi * cutoff / 2)) ** (2 * order))
    return np.where(2 * k == n, 0.0, gain)
