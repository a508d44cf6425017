"""Digital Butterworth low-pass design and zero-phase (forward-backward)
filtering in NumPy.

Design: analog Butterworth prototype, pre-warped bilinear transform, unit
gain at DC.  Zero-phase filtering follows the usual forward-backward recipe:
odd reflection of 3 * (order + 1) samples at each end, each pass started in
steady state on its first input, padding removed afterwards.

Filtering runs the recursion in blocks: within a block of M samples the
output is a matrix product with the filter's impulse-response matrix plus
the free response of the carried state, so the Python loop advances M
samples per step instead of one.
"""

from __future__ import annotations

import numpy as np

# Per-process caches of designed filters; plain dicts keep this module
# picklable by value, so Spark tasks can carry it to workers that do not
# have the package installed.
_COEFFS: dict = {}
_BLOCK_OPS: dict = {}


def _binomial(n: int) -> np.ndarray:
    row = np.ones(1)
    for _ in range(n):
        row = np.convolve(row, [1.0, 1.0])
    return row


def coefficients(cutoff: float, order: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(b, a) with b = g * binomial(order), a monic; DC gain exactly 1."""
    key = (float(cutoff), int(order))
    if key not in _COEFFS:
        _COEFFS[key] = _design(*key)
    return _COEFFS[key]


def _design(cutoff: float, order: int) -> tuple[np.ndarray, np.ndarray]:
    if not 0.0 < cutoff < 1.0:
        raise ValueError(f"cutoff must lie in (0, 1), got {cutoff}")
    warped = 4.0 * np.tan(np.pi * cutoff / 2.0)
    m = np.arange(-order + 1, order, 2)
    analog_poles = warped * -np.exp(-1j * np.pi * m / (2 * order))
    z_poles = (4.0 + analog_poles) / (4.0 - analog_poles)
    a = np.real(np.poly(z_poles))
    b = _binomial(order) * (np.sum(a) / 2.0 ** order)
    return b, a


def pole_radius(cutoff: float, order: int = 3) -> float:
    """Largest pole modulus: start-up transients decay like radius**n."""
    _, a = coefficients(cutoff, order)
    return float(np.max(np.abs(np.roots(a))))


def seam_overlap(cutoff: float, order: int = 3, error: float = 1e-13) -> int:
    """Samples after which a start-up transient has decayed to ``error``."""
    return int(np.ceil(np.log(error) / np.log(pole_radius(cutoff, order))))


def _block_operators(cutoff: float, order: int, block: int):
    key = (cutoff, order, block)
    if key not in _BLOCK_OPS:
        _BLOCK_OPS[key] = _build_block_operators(cutoff, order, block)
    return _BLOCK_OPS[key]


def _build_block_operators(cutoff: float, order: int, block: int):
    """Matrices advancing the zero-state recursion by ``block`` samples.

    State-space form of the transposed direct form II:
      z[n+1] = A z[n] + B x[n],  y[n] = C z[n] + D x[n].
    Returns (T, O, G, AM): outputs of a block are x @ T.T + z @ O.T and the
    state after it is z @ AM.T + x @ G.T.
    """
    b, a = coefficients(cutoff, order)
    n = order
    A = np.zeros((n, n))
    A[:, 0] = -a[1:]
    A[:-1, 1:] = np.eye(n - 1)
    B = b[1:] - a[1:] * b[0]
    C = np.zeros(n)
    C[0] = 1.0
    D = b[0]
    powers = [np.eye(n)]
    for _ in range(block):
        powers.append(A @ powers[-1])
    h = np.empty(block)
    h[0] = D
    for k in range(1, block):
        h[k] = C @ powers[k - 1] @ B
    idx = np.arange(block)
    lag = idx[:, None] - idx[None, :]
    T = np.where(lag >= 0, h[np.clip(lag, 0, block - 1)], 0.0)
    O = np.stack([C @ powers[k] for k in range(block)])
    G = np.stack([powers[block - 1 - k] @ B for k in range(block)], axis=1)
    AM = powers[block]
    return T, O, G, AM


def filter_from_rest(x: np.ndarray, cutoff: float, order: int = 3, block: int = 256) -> np.ndarray:
    """Filter each row of ``x`` (shape [signals, samples]) with the state
    all zero before its first sample."""
    x = np.atleast_2d(np.asarray(x, dtype=np.float64))
    s, n = x.shape
    T, O, G, AM = _block_operators(float(cutoff), int(order), block)
    nblocks = -(-n // block)
    padded = np.zeros((s, nblocks * block))
    padded[:, :n] = x
    out = np.empty_like(padded)
    z = np.zeros((s, order))
    for k in range(nblocks):
        seg = padded[:, k * block:(k + 1) * block]
        out[:, k * block:(k + 1) * block] = seg @ T.T + z @ O.T
        z = z @ AM.T + seg @ G.T
    return out[:, :n]


def filter_steady(x: np.ndarray, cutoff: float, order: int = 3) -> np.ndarray:
    """One pass over a 1-D signal, starting as if every earlier input and
    output equalled its first input.  With unit DC gain this is the pass
    from rest applied to x - x[0], shifted back by x[0]."""
    x0 = x[0]
    return filter_from_rest(x - x0, cutoff, order)[0] + x0


def pad_length(order: int = 3) -> int:
    return 3 * (order + 1)


def zero_phase(x: np.ndarray, cutoff: float, order: int = 3,
               pad_left: bool = True, pad_right: bool = True) -> np.ndarray:
    """Forward-backward filter of a 1-D signal with odd-reflection padding.

    ``pad_left``/``pad_right`` False leaves that end unpadded; used for the
    inner edges of overlapping chunks of a long signal, where the overlap
    replaces the padding.
    """
    x = np.asarray(x, dtype=np.float64)
    p = pad_length(order)
    parts = []
    if pad_left:
        parts.append(2.0 * x[0] - x[p:0:-1])
    parts.append(x)
    if pad_right:
        parts.append(2.0 * x[-1] - x[-2:-(p + 2):-1])
    ext = np.concatenate(parts)
    fwd = filter_steady(ext, cutoff, order)
    bwd = filter_steady(fwd[::-1], cutoff, order)[::-1]
    lo = p if pad_left else 0
    return bwd[lo:lo + len(x)]
