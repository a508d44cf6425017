"""How fast recordings move, from averaged Fourier spectra."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import stridelab.functions.spectra as _spectra
from stridelab.config import DEFAULT, GaitParams
from stridelab.functions.spectra import lowpass_gain, power
from stridelab.operators.signals import cutoff_settings, map_recordings

cloudpickle.register_pickle_by_value(_spectra)


def signal_spectra(trimmed: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT, window: int = 1024) -> DataFrame:
    """Per recording and axis: ``length`` of its windows in samples, ``power``
    at 1, 2, ... cycles per window, and ``kept_share``, the share of the power
    that the axis's low-pass keeps.

    Both are null for constant signals and those with an infinite value.
    """
    settings = cutoff_settings(cutoffs, params.axes)

    def read(recording: pd.DataFrame, _: dict) -> pd.DataFrame:
        rows = []
        for axis, (cutoff, order) in settings.items():
            x = recording[axis].to_numpy(dtype=np.float64)
            n, found, share = min(window, len(x)), None, None
            if np.isfinite(x).all() and np.ptp(x) > 0:
                found = power(x, window)
                if found.sum() > 0:
                    share = float((found * lowpass_gain(n, cutoff, order) ** 2).sum() / found.sum())
            rows.append({"recording": recording["recording"].iat[0], "axis": axis, "length": n, "power": found,
                         "kept_share": share})
        return pd.DataFrame(rows).astype({"kept_share": "Float64"})

    return map_recordings(trimmed, cutoffs, read, "recording string, axis string, length long, power array<double>, "
                                                  "kept_share double", params=params, lowpass=False)


def cadence_spectrum(spectra: DataFrame, rates: DataFrame, slowest_hz: float = 0.5) -> DataFrame:
    """``peak_hz``, the strongest frequency from ``slowest_hz`` on (the lowest
    if tied), and ``kept_share`` of every signal.

    ``rates`` has the ``measured_hz`` of each recording; without it there is
    no peak.
    """
    hz = lambda k: k * F.col("measured_hz") / F.col("length")
    peaks = F.transform("power", lambda p, i: F.struct(p.alias("power"), (-(i + 1)).alias("k")))
    best = F.array_max(F.filter(peaks, lambda x: hz(-x["k"]) >= slowest_hz))
    return (spectra.join(rates.select("recording", "measured_hz"), "recording", "left")
            .select("recording", "axis", hz(-best["k"]).alias("peak_hz"), "kept_share"))
