"""The whole analysis chain against a brute-force pandas version."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from stridelab.config import REPORT_COLUMNS
from stridelab.plans import analyses
from tests.helpers import assert_same_rows, spark_rows
from tests.test_filter_and_tests import brute_force_zero_phase


def _betacf(a, b, x):
    """Continued fraction of the incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def incomplete_beta(x, a, b):
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def plain_current(samples: pd.DataFrame) -> pd.DataFrame:
    """The last received version of each file line."""
    s = samples.sort_values(["file_path", "line_no", "received_at", "chunk_id"])
    cur = s.groupby(["file_path", "line_no"], sort=False).tail(1).copy()
    cur["recording"] = [re.sub(r"\.[^.]*$", "", p.rsplit("/", 1)[-1]) for p in cur["file_path"]]
    return cur


def plain_signals(current: pd.DataFrame, cuts: pd.DataFrame) -> dict:
    """Raw and filtered values of each trimmed (recording, axis)."""
    cur = current[current[["ax", "ay", "az"]].notna().all(axis=1)].sort_values(["recording", "file_path", "line_no"])
    number = cur.groupby("recording").cumcount() + 1
    found = {}
    for rec, g in cur[(number > 400) & (number < 6400)].groupby("recording"):
        for axis in ("ax", "ay", "az"):
            x = g[axis].to_numpy(dtype=float)
            fine = len(x) > 12 and np.isfinite(x).all()
            found[rec, axis] = x, brute_force_zero_phase(x, float(cuts.loc[axis, "cutoff"])) if fine else None
    return found


def plain_variances(signal, size=150) -> list[float]:
    y = signal[1] if signal and signal[1] is not None else []
    return [float(np.var(y[i:i + size], ddof=1)) for i in range(0, len(y), size) if len(y[i:i + size]) >= 2]


def plain_ttest(a: list[float], b: list[float]) -> dict:
    na, nb = len(a), len(b)
    dof, t, p = na + nb - 2, None, None
    if na >= 2 and nb >= 2:
        pooled = ((na - 1) * np.var(a, ddof=1) + (nb - 1) * np.var(b, ddof=1)) / dof
        if pooled > 0:
            t = float((np.mean(a) - np.mean(b)) / math.sqrt(pooled * (1 / na + 1 / nb)))
            p = incomplete_beta(dof / (dof + t * t), dof / 2, 0.5)
    return {"n_a": na, "n_b": nb, "dof": dof, "mean_a": float(np.mean(a)) if na else None,
            "mean_b": float(np.mean(b)) if nb else None, "t_stat": t, "p_value": p}


def plain_cohorts(signals: dict) -> dict:
    """Recordings by (activity, side), in binary order of their names."""
    names = sorted({r for r, _ in signals}, key=str.encode)
    return {(act, side): [r for r in names if act in r and side in r]
            for act in ("regular", "injury", "hand") for side in ("L", "R")}


def plain_tests(signals: dict, comparisons: pd.DataFrame, size=150) -> list[dict]:
    cohort, rows = plain_cohorts(signals), []
    for c in comparisons.itertuples():
        pairs = zip(cohort[c.a_activity, c.a_side], cohort[c.b_activity, c.b_side])
        for i, (a, b) in enumerate(pairs, start=1):
            rows += [{"comparison": c.comparison, "pair_no": i, "axis": axis, "a_recording": a, "b_recording": b,
                      **plain_ttest(*(plain_variances(signals[r, axis], size) for r in (a, b)))}
                     for axis in ("ax", "ay", "az")]
    return rows


def plain_report(tests: list[dict]) -> list[dict]:
    by = {(r["comparison"], r["pair_no"], r["axis"]): r["p_value"] for r in tests}
    return [{"pair_no": n, **{name: by.get((comp, n, axis)) for name, comp, axis in REPORT_COLUMNS}}
            for n in sorted({r["pair_no"] for r in tests})]


class PlainStudy:
    """The tables of a folder and what a plain reading of them gives."""

    def __init__(self, folder):
        for name in ("accel_samples", "recording_files", "recording_pairs", "comparisons", "axis_cutoffs", "upload_chunks"):
            setattr(self, name, pd.read_parquet(f"{folder}/{name}.parquet"))
        self.cuts = self.axis_cutoffs.set_index("axis")
        self.current = plain_current(self.accel_samples)
        self.signals = plain_signals(self.current, self.cuts)
        self.cohorts = plain_cohorts(self.signals)
        self.tests = plain_tests(self.signals, self.comparisons)


@pytest.fixture(scope="module")
def expected(data_dir):
    return PlainStudy(data_dir / "odd").tests


def test_two_sample_ttest_brute_force(spark, data_dir, expected):
    got = spark_rows(analyses.pair_tests(spark, str(data_dir / "odd")))
    assert_same_rows(got, expected, ["comparison", "pair_no", "axis"], rel=1e-8, abs_=1e-12)


def test_report_layout(spark, data_dir, expected):
    got = spark_rows(analyses.pvalue_report(spark, str(data_dir / "odd")))
    assert_same_rows(got, plain_report(expected), ["pair_no"], rel=1e-8, abs_=1e-12)


def test_summary_and_ratio(spark, data_dir, expected):
    base = str(data_dir / "odd")
    summary = {(r["comparison"], r["axis"]): r for r in spark_rows(analyses.significance_counts(spark, base))}
    for (comp, axis), r in summary.items():
        rows = [e for e in expected if e["comparison"] == comp and e["axis"] == axis]
        ps = [e["p_value"] for e in rows if e["p_value"] is not None]
        assert r["pairs"] == len(rows) and r["tested"] == len(ps)
        assert r["below"] == sum(p < 0.05 for p in ps)
        assert r["min_p"] == (pytest.approx(min(ps), rel=1e-8) if ps else None)
    assert set(summary) >= {(e["comparison"], e["axis"]) for e in expected}
    ratios = spark_rows(analyses.variance_ratios(spark, base))
    means = {(e["comparison"], e["pair_no"], e["axis"]): (e["mean_a"], e["mean_b"]) for e in expected}
    assert len(ratios) == len(expected)
    for r in ratios:
        a, b = means[r["comparison"], r["pair_no"], r["axis"]]
        assert r["ratio"] == (pytest.approx(a / b, rel=1e-8) if a is not None and b else None)
        if r["ratio"] is not None and r["ratio"] > 0:
            assert math.isclose(r["log2_ratio"], math.log2(r["ratio"]), rel_tol=1e-12)
