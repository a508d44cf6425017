"""Resampling against a plain loop over each file's lines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stridelab.operators.resampling import resample
from stridelab.plans import analyses
from tests.helpers import assert_same_rows, spark_rows

SCHEMA = "recording string, file_path string, line_no long, time double, ax double, ay double, az double"


def plain_resample(rows):
    out, numbers = [], {}
    for path in sorted({r[1] for r in rows}, key=str.encode):
        kept = []
        for r in sorted((r for r in rows if r[1] == path), key=lambda r: r[2]):
            if r[3] is not None and math.isfinite(r[3]) and (not kept or round(r[3] * 1000) > kept[-1][0]):
                kept.append((round(r[3] * 1000), r[4:]))
        for ms in range(kept[0][0], kept[-1][0] + 1, 10) if kept else []:
            after = next(i for i, k in enumerate(kept) if k[0] >= ms)
            (t1, b), (t0, a) = kept[after], kept[max(0, after - 1)]
            values = b if t1 == ms else [
                x if math.isinf(x) else y if math.isinf(y) else x + (y - x) * (ms - t0) / (t1 - t0) for x, y in zip(a, b)]
            recording = next(r[0] for r in rows if r[1] == path)
            numbers[recording] = numbers.get(recording, 0) + 1
            out.append({"recording": recording, "sample_no": numbers[recording], "file_path": path, "time": ms / 1000,
                        **dict(zip(("ax", "ay", "az"), values))})
    return out


@pytest.fixture(scope="module")
def lines():
    """Made-up clocks: slow, jumping, set back, repeated, missing, and one
    that never runs; two files make one recording."""
    r = np.random.default_rng(5)
    rows = []
    for name, path, step in (("a", "x/a.csv", 20), ("a", "y/a.csv", 10), ("b", "b.csv", 7), ("c", "c.csv", 0)):
        ms = 1003
        for i in range(60):
            ms += step + int(i == 20) * 455 - int(i == 40) * 90
            time = {5: None, 6: math.nan, 7: math.inf}.get(i, ms / 1000)
            rows.append((name, path, 2 * i + 2, time, *map(float, r.normal(size=2)), math.inf if i == 30 else 1.0))
    return rows + [("d", "d.csv", 2, None, 1.0, 1.0, 1.0)]


@pytest.mark.parametrize("block", [1 << 16, 16])
@pytest.mark.parametrize("keep", [(None, None), (10, 95), (150, 170)])
def test_equals_a_plain_loop(spark, lines, block, keep):
    want = [r for r in plain_resample(lines) if (keep[0] or 0) < r["sample_no"] < (keep[1] or math.inf)]
    got = resample(spark.createDataFrame(lines, SCHEMA).repartition(5), keep, block=block)
    assert_same_rows(spark_rows(got), want, ["recording", "sample_no"])


def test_a_clock_that_jumps_by_years_makes_only_the_wanted_samples(spark):
    rows = [("a", "a.csv", 1, 0.0, 0.0, 0.0, 0.0), ("a", "a.csv", 2, 1e9, 1.0, 1.0, 1.0)]
    assert resample(spark.createDataFrame(rows, SCHEMA), (400, 6400)).count() == 5999


def test_shifted_clocks_give_the_same_report(spark, data_dir, tmp_path):
    for name in ("axis_cutoffs", "comparisons"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    (spark.read.parquet(f"{data_dir}/odd/accel_samples.parquet").selectExpr("* except (time)", "time + 86400 as time")
     .write.parquet(f"{tmp_path}/accel_samples.parquet"))
    want = spark_rows(analyses.resampled_report(spark, str(data_dir / "odd")))
    assert want and any(r["ax_regular"] is not None for r in want)
    assert_same_rows(spark_rows(analyses.resampled_report(spark, str(tmp_path))), want, ["pair_no"])
