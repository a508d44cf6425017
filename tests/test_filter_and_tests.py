"""Zero-phase filter and t-test against brute-force and closed-form values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelab.config import GaitParams
from stridelab.functions.butterworth import coefficients, zero_phase
from stridelab.functions.ttest import pooled_ttest, two_sided_p
from stridelab.operators import signals, significance


def brute_force_zero_phase(x, cutoff, order=3):
    """Sample-by-sample forward-backward recursion, as plainly as possible."""
    b, a = coefficients(cutoff, order)
    p = 3 * (order + 1)
    x = list(map(float, x))
    ext = [2 * x[0] - x[k] for k in range(p, 0, -1)] + x + [2 * x[-1] - x[-1 - k] for k in range(1, p + 1)]

    def one_pass(u):
        y = []
        for n in range(len(u)):
            acc = 0.0
            for k in range(order + 1):
                acc += b[k] * (u[n - k] if n - k >= 0 else u[0])
            for k in range(1, order + 1):
                acc -= a[k] * (y[n - k] if n - k >= 0 else u[0])
            y.append(acc)
        return y

    fwd = one_pass(ext)
    bwd = one_pass(fwd[::-1])[::-1]
    return np.array(bwd[p:p + len(x)])


def test_check_values():
    x = np.array([i * i % 7 for i in range(20)], dtype=float)
    y = zero_phase(x, 0.12)
    want = {0: 0.098207196972, 1: 0.609759425804, 9: 2.038766833520, 18: 3.443839416084, 19: 3.951530130805}
    for i, v in want.items():
        assert abs(y[i] - v) < 1e-9


@pytest.mark.parametrize("cutoff", [0.07, 0.12, 0.17])
@pytest.mark.parametrize("n", [13, 40, 700])
def test_block_recursion_equals_brute_force(cutoff, n):
    rng = np.random.default_rng(n)
    x = rng.normal(size=n).cumsum()
    assert np.max(np.abs(zero_phase(x, cutoff) - brute_force_zero_phase(x, cutoff))) < 1e-10


def test_constants_and_linearity():
    x = np.full(300, 3.25)
    assert np.max(np.abs(zero_phase(x, 0.07) - 3.25)) < 1e-12
    rng = np.random.default_rng(1)
    u, v = rng.normal(size=200), rng.normal(size=200)
    assert np.allclose(zero_phase(2 * u + v, 0.12), 2 * zero_phase(u, 0.12) + zero_phase(v, 0.12), atol=1e-12)


def test_coefficients():
    b, a = coefficients(0.12)
    assert abs(b[0] - 0.004750523610980863) < 1e-15
    assert np.allclose(a[1:], [-2.250085081726394, 1.7564013817859532, -0.46831211117171223], atol=1e-14)


def _signal_frame(spark, lengths, bad=None):
    rows = []
    rng = np.random.default_rng(7)
    for r, n in enumerate(lengths):
        x = np.sin(np.arange(n) / 9.0) + 0.1 * rng.normal(size=n)
        for i in range(n):
            v = float(x[i])
            if bad is not None and (r, i) == bad:
                v = float("inf")
            rows.append((f"rec{r}", "ax", i, v))
    return spark.createDataFrame(rows, "recording string, axis string, pos long, value double")


@pytest.mark.parametrize("cutoff", [0.07, 0.005])
def test_seams_of_a_long_signal_stay_exact(spark, cutoff):
    cut = spark.createDataFrame([("ax", cutoff, 3)], "axis string, cutoff double, filter_order int")
    out = signals.zero_phase_lowpass(_signal_frame(spark, [30_000]), cut, params=GaitParams(chunk_size=1000))
    rows = out.orderBy("pos").toPandas()
    exact = zero_phase(rows["value"].to_numpy(), cutoff)
    assert np.max(np.abs(rows["filtered"].to_numpy(dtype=float) - exact)) <= 1e-9 * rows["value"].abs().max()


def test_excerpt_keeps_nan_apart_from_null(spark):
    """Made-up values with one NaN and one null."""
    rows = [(r, i, 0.01 * i, bad if i == 1005 else float(i % 7))
            for r, bad in (("nan", float("nan")), ("null", None), ("fine", 1.0)) for i in range(1000, 1030)]
    excerpt = spark.createDataFrame(rows, "recording string, idx long, time double, value double")
    cut = spark.createDataFrame([("ax", 0.12, 3)], "axis string, cutoff double, filter_order int")
    got = {(r.recording, r.idx): r for r in signals.raw_vs_filtered(excerpt, cut).collect()}
    assert len(got) == len(rows)
    assert np.isnan(got["nan", 1005].value) and got["null", 1005].value is None
    assert all((r.filtered is None) == (k[0] != "fine") for k, r in got.items())


def _test_rows(spark, rows):
    return spark.createDataFrame(rows, "comparison string, pair_no long, axis string, p_value double")


def test_false_discovery_rates(spark):
    values = [0.03, 0.01, 0.5, 0.02, None]
    rows = significance.false_discovery_rates(_test_rows(spark, [("c", i, "ax", p) for i, p in enumerate(values)]))
    got = {r.pair_no: r for r in rows.collect()}
    assert [round(got[i].q_value, 12) for i in range(4)] == [0.04, 0.04, 0.5, 0.04]
    assert [got[i].holds for i in range(5)] == [True, True, False, True, None] and got[4].q_value is None


def test_detection_check_against_all_combinations(spark):
    r = np.random.default_rng(2)
    rows = [(c, i, a, float(r.integers(0, 12)) / 100) for c in ("injury", "regular") for a in ("ax", "ay")
            for i in range(int(r.integers(4, 15)))] + [("injury", 99, "az", 0.01), ("regular", 99, "ax", None)]
    for got in significance.detection_check(_test_rows(spark, rows), "injury", "regular", ("ax", "ay", "az")).collect():
        some, others = ([p for c, _, a, p in rows if c == k and a == got.axis and p is not None]
                        for k in ("injury", "regular"))
        wins = [(p < q) + (p == q) / 2 for p in some for q in others]
        assert (got.injury_pairs, got.regular_pairs) == (len(some), len(others))
        assert (got.injury_flagged, got.regular_flagged) == tuple(sum(p < 0.05 for p in x) for x in (some, others))
        assert got.separation == (None if not wins else sum(wins) / len(wins))


def test_spark_filter_short_long_and_bad_signals(spark):
    cut = spark.createDataFrame([("ax", 0.12, 3)], "axis string, cutoff double, filter_order int")
    lengths = [12, 13, 500, 3000]
    df = _signal_frame(spark, lengths, bad=(2, 100))
    params = GaitParams(chunk_size=700)
    out = signals.zero_phase_lowpass(df, cut, params=params).toPandas()
    assert len(out) == sum(lengths)
    by = {r: g.sort_values("pos") for r, g in out.groupby("recording")}
    assert by["rec0"]["filtered"].isna().all()
    assert by["rec2"]["filtered"].isna().all()
    exact13 = zero_phase(by["rec1"]["value"].to_numpy(), 0.12)
    assert np.max(np.abs(by["rec1"]["filtered"].to_numpy(dtype=float) - exact13)) < 1e-12
    long = by["rec3"]
    exact = zero_phase(long["value"].to_numpy(), 0.12)
    scale = np.max(np.abs(long["value"].to_numpy()))
    assert np.max(np.abs(long["filtered"].to_numpy(dtype=float) - exact)) <= 1e-9 * scale


@pytest.mark.parametrize("t, dof, p", [
    (0.0, 78, 1.0), (2.0, 2, 0.183503419072), (1.0, 8, 0.346593507087), (0.2, 78, 0.842001098525),
    (2.0, 78, 0.0489813430938), (10.0, 78, 1.26148407542e-15), (17.0, 78, 5.95174847346e-28),
])
def test_two_sided_tail(spark, t, dof, p):
    got = spark.range(1).select(two_sided_p(F.lit(t), F.lit(dof)).alias("p")).first()["p"]
    assert math.isclose(got, p, rel_tol=1e-10)


def test_pooled_test_from_moments(spark):
    a, b = [1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 3.0, 4.0, 5.0, 6.0]
    row = spark.range(1).select(*[e.alias(k) for k, e in pooled_ttest(
        F.lit(5), F.lit(float(np.mean(a))), F.lit(float(np.var(a, ddof=1))),
        F.lit(5), F.lit(float(np.mean(b))), F.lit(float(np.var(b, ddof=1)))).items()]).first()
    assert row["dof"] == 8 and math.isclose(row["t_stat"], -1.0) and math.isclose(row["p_value"], 0.346593507087, rel_tol=1e-10)
    flat = spark.range(1).select(*[e.alias(k) for k, e in pooled_ttest(
        F.lit(3), F.lit(1.0), F.lit(0.0), F.lit(3), F.lit(1.0), F.lit(0.0)).items()]).first()
    assert flat["t_stat"] is None and flat["p_value"] is None
    one = spark.range(1).select(*[e.alias(k) for k, e in pooled_ttest(
        F.lit(1), F.lit(1.0), F.lit(None).cast("double"), F.lit(3), F.lit(1.0), F.lit(2.0)).items()]).first()
    assert one["t_stat"] is None and one["p_value"] is None
