"""Cross-correlation of two signals, in NumPy."""

from __future__ import annotations

import numpy as np


def best_lag(a: np.ndarray, b: np.ndarray, most: int) -> tuple[int, float] | None:
    """How many places ``b`` trails ``a`` (at most ``most``, either way), and
    their correlation at that lag.

    Both signals are cut to the length of the shorter one.  Correlations
    within 1e-9 are equal; of those, the smallest lag counts, and b ahead of a
    before b behind.  None if a signal is constant.
    """
    n = min(len(a), len(b))
    a, b = (x[:n] - x[:n].mean() if n else x[:n] for x in (a, b))
    size = float(np.sqrt((a @ a) * (b @ b)))
    if n == 0 or size <= 1e-12:
        return None
    # Padded to twice the length, the product of the transforms doesn't wrap around.
    width = 1 << (2 * n - 1).bit_length()
    product = np.fft.irfft(np.conj(np.fft.rfft(a, width)) * np.fft.rfft(b, width), width) / size
    lags = np.array(sorted(range(-min(most, n - 1), min(most, n - 1) + 1), key=lambda k: (abs(k), k)))
    found = product[lags]
    lag = int(lags[np.flatnonzero(found >= found.max() - 1e-9)[0]])
    return lag, float(product[lag])
