"""Upload checks that have no SQL statement: the exact lower median and the
sampling-rate check built on it, against brute-force versions."""

from __future__ import annotations

import math
import random


from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelab.operators import quality
from stridelab.plans import analyses, checks


def _brute_lower_median(values: list[float]) -> float:
    # Spark's order: NaN after +inf.
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    return ordered[math.ceil(len(ordered) / 2) - 1]


def _same(a: float, b: float) -> bool:
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_lower_median_matches_sorting(spark):
    rnd = random.Random(7)
    # Made-up values for the test, including the orderings that trip up
    # bit-level comparisons: signs, zeros, subnormals, infinities and NaN.
    groups = {
        "even": [3.0, 1.0, 2.0, 4.0],
        "odd": [5.0, -1.0, 2.5],
        "one": [0.01],
        "ties": [0.01] * 5 + [0.02] * 5,
        "signs": [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, -1e-300, 1e-300],
        "extremes": [float("-inf"), float("inf"), float("nan"), float("nan"), 1.0],
        "subnormal": [5e-324, 1e-323, 0.0, -5e-324, 2e-323],
        "jitter": [0.01 + rnd.uniform(-1e-9, 1e-9) for _ in range(999)],
        "wide": [rnd.choice([-1, 1]) * 10 ** rnd.uniform(-300, 300) for _ in range(500)],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("g", T.StringType()),
                                                   T.StructField("v", T.DoubleType())]))
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {r["g"]: (r["v"], r["n"]) for r in quality.lower_median(counts, "g", "v", "n").collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k][1] == len(vs), k
        assert _same(got[k][0], _brute_lower_median(vs)), k


def test_sampling_rate_check_brute_force(spark, data_dir):
    base = str(data_dir / "odd")
    numbered = (analyses.numbered_samples(spark, base)
                .select("recording", "sample_no", "time", F.col("time").isNull().alias("null_time"))
                .toPandas())
    got = {r["recording"]: r.asDict() for r in checks.sampling_rate_check(spark, base).collect()}
    assert set(got) == set(numbered["recording"])
    for rec, g in numbered.groupby("recording"):
        by_no = {n: t for n, t, null in zip(g["sample_no"], g["time"], g["null_time"]) if not null}
        steps = [by_no[n] - by_no[n - 1] for n in sorted(by_no) if n - 1 in by_no]
        assert got[rec]["steps"] == len(steps), rec
        if not steps:
            assert got[rec]["median_step"] is None
            continue
        med = _brute_lower_median(steps)
        assert _same(got[rec]["median_step"], med), rec
        if med > 0:
            assert abs(got[rec]["measured_hz"] - 1.0 / med) <= 0.05 + 1e-9, rec
        else:
            assert got[rec]["measured_hz"] is None, rec
