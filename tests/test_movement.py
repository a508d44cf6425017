"""Bouts, steps, cadence, stride shapes and permutation tests against plain
versions that loop over a recording."""

from __future__ import annotations

import itertools
import math
import random
from statistics import median

import numpy as np
import pytest

from stridelab.functions.labelling import labels
from stridelab.functions.permutations import permutation_pvalue
from stridelab.functions.strides import nearest_strides
from stridelab.operators.bouts import walking_bouts
from stridelab.plans import analyses, checks, movement
from tests.helpers import assert_same_rows, spark_rows
from tests.test_analyses import PlainStudy, plain_variances

AXES = ("ax", "ay", "az")


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def plain(folder) -> PlainStudy:
    return PlainStudy(folder)


def plain_bouts(samples: np.ndarray) -> list[tuple[int, int]]:
    """Bouts of one recording: the cheapest way to each segment and label."""
    parts = [samples[i:i + 150] for i in range(0, len(samples), 150)]
    moves = [math.sqrt(sum(np.var(p, axis=0, ddof=1))) if len(p) > 1 and np.isfinite(p).all() else 0.0 for p in parts]
    level = median(moves) / 2
    if level == 0:
        return []
    # (rounded cost, segments at rest, labels so far)
    best = {False: (0, 0, []), True: (0, 0, [])}
    for i, m in enumerate(moves):
        off = round(min(1, abs(m / level - 1)) * 2**40)
        best = {on: min(((c + (i > 0 and on != was) * 5 * 2**38 + (off if (m > level) != on and m != level else 0),
                          still + (not on), [*seen, on]) for was, (c, still, seen) in best.items()), key=lambda x: x[:2])
                for on in (False, True)}
    chosen, at, found = min(best.values(), key=lambda x: x[:2])[2], 0, []
    for on, run in itertools.groupby(chosen):
        n = len(list(run))
        if on:
            found.append((at * 150 + 1, min((at + n) * 150, len(samples))))
        at += n
    return found


def test_bouts_of_all_recordings(spark, folder, plain):
    complete = plain.current.dropna(subset=list(AXES)).sort_values(["recording", "file_path", "line_no"])
    want = [{"recording": r, "bout": i, "first_sample": a, "last_sample": b}
            for r, g in complete.groupby("recording") for i, (a, b) in enumerate(plain_bouts(g[list(AXES)].to_numpy()), 1)]
    assert len(want) > 20
    assert_same_rows(spark_rows(movement.walking_bouts(spark, folder)), want, ["recording", "bout"])


def made_up_walk(movements: list[float], size: int = 150) -> list[tuple]:
    """Samples whose segments have about these movements."""
    return [(i * size + k + 1, float(m) * (1 if k % 2 else -1), 0.0, 0.0) for i, m in enumerate(movements) for k in range(size)]


def test_bouts_over_block_borders(spark):
    r = random.Random(5)
    walks = {"given": [0, 0, 4, 4, 4, 0, 4, 4], "rest": [0.0] * 9, "steady": [1.0] * 11,
             **{f"random {i}": [r.choice([0, 0, 1, 2, 3, 4, 4]) for _ in range(40)] for i in range(12)}}
    rows = [(name, *s) for name, moves in walks.items() for s in made_up_walk(moves)]
    rows.append(("single", 1, 1.0, 1.0, 1.0))
    rows += [("infinite", i, math.inf if i == 200 else float(i % 2), 0.0, 0.0) for i in range(1, 601)]
    numbered = spark.createDataFrame(rows, "recording string, sample_no long, ax double, ay double, az double")
    want = [{"recording": name, "bout": i, "first_sample": a, "last_sample": b} for name in {x[0] for x in rows}
            for i, (a, b) in enumerate(plain_bouts(np.array([x[2:] for x in rows if x[0] == name])), 1)]
    assert {"recording": "given", "bout": 1, "first_sample": 301, "last_sample": 1200} in want
    for block in (1, 3, 8192):
        assert_same_rows(spark_rows(walking_bouts(numbered, block=block)), want, ["recording", "bout"])


def test_labels_are_the_cheapest_with_most_on():
    r = random.Random(3)
    for _ in range(300):
        costs = [r.randint(-4, 4) for _ in range(r.randint(1, 9))]
        cost = lambda on: sum(c for c, x in zip(costs, on) if x) + 5 * sum(a != b for a, b in zip(on, on[1:]))
        want = min(itertools.product([False, True], repeat=len(costs)), key=lambda on: (cost(on), -sum(on)))
        assert labels(costs, 5) == list(want)


def plain_steps(signals: dict, recording: str) -> tuple[str, list[int]]:
    swings = {}
    for axis in AXES:
        y = signals[recording, axis][1]
        if y is not None:
            swings[axis] = [y[i] - np.mean(y[max(i - 100, 0):i + 101]) for i in range(len(y))]
    if not swings:
        return "", []
    axis = max(swings, key=lambda a: np.var(swings[a], ddof=1))
    height, found, open_ = np.std(swings[axis], ddof=1) / 2, [], None
    for i, s in enumerate(swings[axis]):
        if open_ is None and s > height:
            open_ = i
        elif open_ is not None and s < -height:
            found.append(max(range(open_, i), key=lambda k: swings[axis][k]))
            open_ = None
    return axis, found


def test_steps(spark, folder, plain):
    times = {(r["recording"], r["pos"]): r["time"] for r in spark_rows(analyses.axis_signals(spark, folder))}
    want = []
    for name in {r for r, _ in plain.signals}:
        axis, places = plain_steps(plain.signals, name)
        want += [{"recording": name, "step": i, "axis": axis, "pos": p, "time": times[name, p]}
                 for i, p in enumerate(places, 1)]
    assert len(want) > 100
    assert_same_rows(spark_rows(movement.step_events(spark, folder)), want, ["recording", "step"])


def plain_shape(signals: dict, recording: str, axis: str) -> tuple[int, list[float] | None]:
    places, y = plain_steps(signals, recording)[1], signals[recording, axis][1]
    strides = [(a, b - a) for a, b in zip(places, places[1:])]
    usual = median(n for _, n in strides) if strides else 0
    strides = [(a, n) for a, n in strides if 0.5 * usual <= n <= 1.5 * usual]
    if y is None or not strides:
        return 0, None

    def read(at: float) -> float:
        low = int(at)
        return y[low] if low == at else y[low] + (at - low) * (y[low + 1] - y[low])

    mean = [sum(read(a + n * i / 100) for a, n in strides) / len(strides) for i in range(100)]
    if max(mean) - min(mean) < 1e-12:
        return len(strides), None
    return len(strides), [(m - np.mean(mean)) / np.std(mean) for m in mean]


def test_stride_shapes(spark, folder, plain):
    want, shapes = [], {key: plain_shape(plain.signals, *key) for key in plain.signals}
    for r in plain.tests:
        (na, a), (nb, b) = (shapes[r[s], r["axis"]] for s in ("a_recording", "b_recording"))
        distance = None if a is None or b is None else min(
            math.sqrt(sum((a[i] - b[(i + s) % 100]) ** 2 for i in range(100)) / 100) for s in range(100))
        want.append({**{c: r[c] for c in ("comparison", "pair_no", "axis", "a_recording", "b_recording")},
                     "strides_a": na, "strides_b": nb, "distance": distance})
    assert any(r["distance"] for r in want)
    assert_same_rows(spark_rows(movement.stride_shape_distance(spark, folder)), want, ["comparison", "pair_no", "axis"],
                     rel=1e-7)


def test_odd_strides(spark, folder, plain):
    want = []
    for name in {r for r, _ in plain.signals}:
        axis, places = plain_steps(plain.signals, name)
        curves = []
        for a, b in zip(places, places[1:]):
            curve = np.interp([a + (b - a) * i / 100 for i in range(100)], range(len(plain.signals[name, axis][1])),
                              plain.signals[name, axis][1])
            curves.append((curve - curve.mean()) / curve.std())
        if len(curves) < 2:
            continue
        near = [min((math.sqrt(np.mean((x - y) ** 2)), k) for k, y in enumerate(curves) if k != i) for i, x in enumerate(curves)]
        want += [{"recording": name, "stride": i + 1, "axis": axis, "pos": places[i], "length": places[i + 1] - places[i],
                  "nearest": k + 1, "distance": d, "odd": bool(d > 3 * median(x for x, _ in near))}
                 for i, (d, k) in enumerate(near)]
    assert len(want) > 100
    assert_same_rows(spark_rows(movement.odd_strides(spark, folder)), want, ["recording", "stride"], rel=1e-7)


def test_one_stride_unlike_the_others():
    beat = np.sin(np.arange(100) * 2 * np.pi / 100)
    walk = np.concatenate([beat, 2 * beat, np.abs(beat), beat])  # the third has another form
    nearest, apart = nearest_strides(walk, np.array([0, 100, 200, 300, 399]))
    assert nearest.tolist()[:2] == [1, 0] and apart[2] > 10 * apart[[0, 1, 3]].max()
    assert len(nearest_strides(walk, np.array([0, 100]))[0]) == 0


def test_cadence(spark, folder, plain):
    hz = {r["recording"]: r["measured_hz"] for r in spark_rows(checks.sampling_rate_check(spark, folder))}
    want = []
    for (name, axis), (x, _) in plain.signals.items():
        n = min(1024, len(x))
        starts = list(range(0, len(x) - n + 1, 512))
        starts += [len(x) - n] if starts[-1] + n < len(x) else []
        k = np.arange(1, n // 2 + 1)
        waves = np.exp(-2j * np.pi * np.outer(k, np.arange(n)) / n)
        taper = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(n) / n)
        power = sum(np.abs(waves @ ((x[s:s + n] - x[s:s + n].mean()) * taper)) ** 2 for s in starts)
        peak = share = None
        if np.isfinite(x).all() and x.max() > x.min():
            cut = math.tan(math.pi * plain.cuts.loc[axis, "cutoff"] / 2)
            gain = np.array([0 if 2 * i == n else 1 / (1 + (math.tan(math.pi * i / n) / cut) ** 6) for i in k])
            share = float((power * gain**2).sum() / power.sum())
            usable = [i for i in k if hz[name] and i * hz[name] / n >= 0.5]
            peak = max(usable, key=lambda i: power[i - 1], default=0) * hz[name] / n if usable else None
        want.append({"recording": name, "axis": axis, "peak_hz": peak, "kept_share": share})
    assert_same_rows(spark_rows(movement.cadence_spectrum(spark, folder)), want, ["recording", "axis"], rel=1e-8)


def plain_pvalue(a: list[float], b: list[float]) -> float:
    pooled, n = [*a, *b], len(a)
    gap = lambda own: abs(sum(own) / n - (sum(pooled) - sum(own)) / len(b))
    ways = list(itertools.combinations(pooled, n))
    return sum(gap(w) >= gap(a) * (1 - 1e-9) - 1e-12 for w in ways) / len(ways)


def test_permutation_pvalues():
    exact = lambda a, b: permutation_pvalue(np.array(a, float), np.array(b, float), 1)
    assert exact([1, 2, 3], [4, 5, 6]) == pytest.approx(0.1)
    assert exact([0.3] * 5, [0.3] * 30) == 1.0 and exact([1], [2, 3]) is None
    r = random.Random(2)
    for _ in range(30):
        a, b = ([r.choice([r.gauss(0, 1), 1.0]) for _ in range(r.randint(2, 5))] for _ in "ab")
        assert exact(a, b) == exact(b, a) == pytest.approx(plain_pvalue(a, b))
        assert exact([7 * x for x in a], [7 * x for x in b]) == exact(a, b)
    # Two values only: the share follows from the number of ones in a group.
    for ones in (20, 25, 30):
        a, b = np.repeat([1.0, 0.0], [ones, 40 - ones]), np.repeat([1.0, 0.0], [20, 20])
        total = ones + 20
        p = sum(math.comb(total, i) * math.comb(80 - total, 40 - i) for i in range(41) if i <= total
                and abs(2 * i - total) >= abs(2 * ones - total)) / math.comb(80, 40)
        got = permutation_pvalue(a, b, 5)
        assert abs(got - p) <= 5 * math.sqrt(p * (1 - p) / 10000) + 0.0005 and got == permutation_pvalue(a, b, 5)


def test_permutation_tests_of_all_pairs(spark, folder, plain):
    got = {(r["comparison"], r["pair_no"], r["axis"]): r for r in spark_rows(analyses.permutation_tests(spark, folder))}
    assert len(got) == len(plain.tests)
    for r in plain.tests:
        row = got[r["comparison"], r["pair_no"], r["axis"]]
        assert [row[c] for c in ("a_recording", "b_recording", "n_a", "n_b")] == \
            [r[c] for c in ("a_recording", "b_recording", "n_a", "n_b")]
        a, b = (plain_variances(plain.signals[r[s], r["axis"]]) for s in ("a_recording", "b_recording"))
        if min(len(a), len(b)) < 2:
            assert row["p_value"] is None
        elif math.comb(len(a) + len(b), len(a)) < 3000:
            assert row["p_value"] == pytest.approx(plain_pvalue(a, b))
        else:
            assert 0 < row["p_value"] <= 1
