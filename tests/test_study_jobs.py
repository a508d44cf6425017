"""Jobs on cohorts, reports and files against a plain reading of the tables."""

from __future__ import annotations

import csv
import math

import numpy as np
import pandas as pd
import pytest

from stridelab.config import REPORT_COLUMNS
from stridelab.plans import analyses, checks
from tests.helpers import assert_same_rows, spark_rows
from tests.test_analyses import (PlainStudy, plain_tests, plain_ttest,
                                 plain_variances)

AXES = ("ax", "ay", "az")
NAMES = [name for name, _, _ in REPORT_COLUMNS]
PAIR = ["comparison", "pair_no", "axis"]
CLOSE = {"rel": 1e-8, "abs_": 1e-12}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def plain(folder) -> PlainStudy:
    return PlainStudy(folder)


def recording(path):
    return None if path is None or path != path else path.rsplit("/", 1)[-1].rsplit(".", 1)[0]


def cohort_variances(plain, activity, side, axis):
    return [v for r in plain.cohorts[activity, side] for v in plain_variances(plain.signals[r, axis])]


@pytest.mark.parametrize("job, comparisons", [
    (analyses.gait_symmetry, ["regular"]), (analyses.injury_asymmetry, ["injury"]),
    (analyses.hand_vs_foot, ["L_hand", "R_hand"])])
def test_single_comparisons(spark, folder, plain, job, comparisons):
    want = [r for r in plain.tests if r["comparison"] in comparisons]
    assert_same_rows(spark_rows(job(spark, folder)), want, PAIR, **CLOSE)


def test_team_pairs(spark, folder, plain):
    want = []
    for p in plain.recording_pairs.itertuples():
        a, b = recording(p.a_file_path), recording(p.b_file_path)
        for axis in AXES:
            row = plain_ttest(*(plain_variances(plain.signals.get((r, axis))) for r in (a, b)))
            if a is None or b is None:
                row |= {"dof": None, "t_stat": None, "p_value": None}
            want.append({"pair_id": p.pair_id, "comparison": p.comparison, "pair_no": p.pair_no, "axis": axis,
                         "a_recording": a, "b_recording": b, **row})
    assert_same_rows(spark_rows(analyses.tests_on_team_pairs(spark, folder)), want, ["pair_id", "axis"], **CLOSE)


def test_pooled_cohorts(spark, folder, plain):
    want = [{"comparison": c.comparison, "axis": axis,
             **plain_ttest(cohort_variances(plain, c.a_activity, c.a_side, axis),
                           cohort_variances(plain, c.b_activity, c.b_side, axis))}
            for c in plain.comparisons.itertuples() for axis in AXES]
    assert_same_rows(spark_rows(analyses.pooled_cohort_tests(spark, folder)), want, ["comparison", "axis"], **CLOSE)


def test_segment_lengths(spark, folder, plain):
    want = [{"segment_size": size, **row} for size in (50, 150)
            for row in plain_tests(plain.signals, plain.comparisons, size)]
    got = spark_rows(analyses.segment_length_sweep(spark, folder, (50, 150)))
    assert_same_rows(got, want, ["segment_size", *PAIR], **CLOSE)


def test_cohort_signals(spark, folder, plain):
    series, means = [], []
    for (activity, side), names in plain.cohorts.items():
        for axis in AXES:
            at = {}
            for r in names:
                x, y = plain.signals[r, axis]
                for pos in range(len(x)):
                    at.setdefault(pos, []).append(None if y is None else float(y[pos]))
                    series.append({"activity": activity, "side": side, "axis": axis, "recording": r, "pos": pos,
                                   "filtered": at[pos][-1]})
            for pos, values in at.items():
                known = [v for v in values if v is not None]
                means.append({"activity": activity, "side": side, "axis": axis, "pos": pos, "recordings": len(known),
                              "mean_filtered": float(np.mean(known)) if known else None,
                              "stddev_filtered": float(np.std(known, ddof=1)) if len(known) > 1 else None})
    key = ["activity", "side", "axis"]
    assert_same_rows(spark_rows(analyses.activity_panel_series(spark, folder)), series, [*key, "recording", "pos"],
                     abs_=1e-9)
    assert_same_rows(spark_rows(analyses.cohort_mean_signal(spark, folder)), means, [*key, "pos"], abs_=1e-9)


def test_axis_matrix(spark, folder, plain):
    names = sorted({r for r, _ in plain.signals})
    want = [{"axis": axis, "pos": pos, **{
        r: float(y[pos]) if (y := plain.signals[r, axis][1]) is not None and pos < len(y) else None for r in names}}
        for axis in AXES for pos in range(max(len(plain.signals[r, axis][0]) for r in names))]
    assert_same_rows(spark_rows(analyses.axis_matrix(spark, folder)), want, ["axis", "pos"], abs_=1e-9)


def test_cohort_spread(spark, folder, plain):
    want, medians = [], {}
    for (activity, side), names in plain.cohorts.items():
        for axis in AXES:
            if values := cohort_variances(plain, activity, side, axis):
                medians[activity, side, axis] = sorted(values)
                want.append({"activity": activity, "side": side, "axis": axis, "n": len(values),
                             "recordings": sum(bool(plain_variances(plain.signals[r, axis])) for r in names),
                             "mean": float(np.mean(values)), "min_value": min(values), "max_value": max(values),
                             "stddev": float(np.std(values, ddof=1)) if len(values) > 1 else None})
    assert_same_rows(spark_rows(analyses.cohort_variance_stats(spark, folder)), want, ["activity", "side", "axis"],
                     **CLOSE)
    got = spark_rows(analyses.approx_cohort_variance_median(spark, folder))
    assert len(got) == len(medians)
    for r in got:
        values = medians[r["activity"], r["side"], r["axis"]]
        rank = int(np.argmin(np.abs(np.array(values) - r["median"]))) + 1
        assert r["n"] == len(values) and abs(rank - math.ceil(len(values) / 2)) <= max(1, 0.01 * len(values))


def read_report(path) -> list[dict]:
    with open(path, encoding="utf-8") as f:
        header, *lines = csv.reader(f)
    assert header == NAMES
    return [{"line_no": i, **{n: float(x) if x else None for n, x in zip(header, line)}}
            for i, line in enumerate(lines, 1)]


def field_names(header) -> list[str]:
    names = (header if isinstance(header, str) else "time,ax,ay,az,atotal").split(",")
    return [{"aT": "atotal"}.get(n, n) for n in (n.strip(" \ufeff") for n in names)]


def test_lineage(spark, folder, plain):
    clients = dict(zip(plain.upload_chunks["chunk_id"], plain.upload_chunks["client"]))
    want = sorted((p, p.rpartition("/")[0], p.rpartition("/")[2], c, n, str(clients.get(c)))
                  for p, c, n in zip(*(plain.accel_samples[x] for x in ("file_path", "chunk_id", "line_no"))))
    got = sorted((r["file_path"], r["directory"], r["file_name"], r["chunk_id"], r["line_no"], str(r["client"]))
                 for r in spark_rows(checks.source_lineage(spark, folder)))
    assert got == want


def test_files_of_equal_content(spark, tmp_path):
    """Made-up lines: a, b and c are equal (c with a NaN for b's NaN), d lacks
    a line and e differs in one value."""
    def lines(path, last=1.5, n=4):
        return [(path, 1, i, None if i == 1 else i / 100, math.nan if i == 2 else last * (i == 3), 0.5, 1.0, None)
                for i in range(1, n + 1)]

    rows = [r for x in (lines("a"), lines("b"), lines("c"), lines("d", n=3), lines("e", last=2.5)) for r in x]
    schema = "file_path string, chunk_id long, line_no long, time double, ax double, ay double, az double, atotal double"
    (spark.createDataFrame(rows, schema).selectExpr("*", "timestamp '2026-01-01 00:00:00' as received_at")
     .write.parquet(f"{tmp_path}/accel_samples.parquet"))
    got = {(r.file_a, r.file_b, r.lines) for r in checks.duplicate_content_files(spark, str(tmp_path)).collect()}
    assert got == {("a", "b", 4), ("a", "c", 4), ("b", "c", 4)}


def test_sketches(spark, folder, plain):
    day = plain.accel_samples["received_at"].dt.date
    exact = plain.accel_samples.groupby(day)["file_path"].nunique().to_dict()
    got = {r["day"]: r["files"] for r in spark_rows(checks.approx_distinct_files_per_day(spark, folder))}
    assert set(got) == set(exact) and all(abs(got[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())

    complete = plain.current.dropna(subset=list(AXES))
    rows = spark_rows(checks.approx_axis_quantiles(spark, folder))
    assert len(rows) == 3 * complete["recording"].nunique()
    groups = dict(list(complete.groupby("recording")))
    for r in rows:
        values = np.sort(groups[r["recording"]][r["axis"]].to_numpy())
        assert r["n"] == len(values)
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            low, high = np.searchsorted(values, r[name], "left") + 1, np.searchsorted(values, r[name], "right")
            rank, slack = math.ceil(share * len(values)), max(1, 0.01 * len(values))
            assert low <= high and low - slack <= rank <= high + slack


def test_corrected_tests(spark, folder, plain):
    ps = [r["p_value"] for r in plain.tests if r["p_value"] is not None]
    want = []
    for r in plain.tests:
        p = r["p_value"]
        q = None if p is None else min(len(ps) * x / sum(y <= x for y in ps) for x in ps if x >= p)
        want.append({**{c: r[c] for c in [*PAIR, "p_value"]}, "q_value": q, "holds": None if q is None else q <= 0.05})
    assert_same_rows(spark_rows(analyses.adjusted_pvalues(spark, folder)), want, PAIR, **CLOSE)
