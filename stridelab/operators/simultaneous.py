"""What the two recordings of a pair did at the same moment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import stridelab.functions.lags as _lags
from stridelab.config import AXES, DEFAULT, GaitParams
from stridelab.functions.lags import best_lag
from stridelab.operators.signals import map_recordings

cloudpickle.register_pickle_by_value(_lags)

#: Milliseconds of a pair's clock that one group holds.
SLICE_MS = 60_000


def simultaneous_samples(pairs: DataFrame, numbered: DataFrame, tolerance_ms: int = 10,
                         slice_ms: int = SLICE_MS) -> DataFrame:
    """Each sample of recording a with the sample of recording b that is
    nearest by their clocks, if there is one within ``tolerance_ms``.

    Clocks count from the start of each recording.  Of samples equally near,
    the one with the earlier time counts, then the one with the smaller
    number.  Samples without a finite time match nothing.  Returns
    ``comparison``, ``pair_no``, the sample numbers ``a_sample`` and
    ``b_sample``, a's ``time``, ``gap_ms`` (b's time minus a's) and the axes of both.

    Pairs are compared slice by slice of their clock, so their recordings may
    have any length; b's samples near a border are in both slices.
    """
    roles = [pairs.select(F.col(f"{r}_recording").alias("recording"), "comparison", "pair_no", F.lit(r == "b").alias("is_b"))
             for r in "ab"]
    ms = F.round(F.col("time") * 1000).cast("long")
    finite = F.col("time").isNotNull() & ~F.isnan("time") & (F.abs("time") < float("inf"))
    samples = (numbered.where(finite).select("recording", "sample_no", "time", ms.alias("ms"), *AXES)
               .join(roles[0].union(roles[1]), "recording"))
    reach = F.when(F.col("is_b"), tolerance_ms).otherwise(0)
    part = lambda at: F.floor(at / slice_ms)
    samples = samples.withColumn("slice", F.explode(F.sequence(part(F.col("ms") - reach), part(F.col("ms") + reach))))
    group = Window.partitionBy("comparison", "pair_no", "slice")
    seen = group.rowsBetween(Window.unboundedPreceding, 0)
    b = lambda order: F.when(F.col("is_b"), F.struct("ms", order.alias("order"), "sample_no", *AXES))
    before = F.max(b(-F.col("sample_no"))).over(seen.orderBy("ms", F.col("is_b").desc()))
    after = F.min(b(F.col("sample_no"))).over(seen.orderBy(F.col("ms").desc(), F.col("is_b").desc()))
    near = lambda x: F.when(x.isNotNull(), F.struct(F.abs(x["ms"] - F.col("ms")).alias("away"), x["ms"].alias("ms"),
                                                    x["sample_no"].alias("sample_no"), *[x[a].alias(a) for a in AXES]))
    return (samples.withColumn("before", before).withColumn("after", after).where("not is_b")
            .withColumn("b", F.least(near(F.col("before")), near(F.col("after")))).where(F.col("b.away") <= tolerance_ms)
            .select("comparison", "pair_no", F.col("sample_no").alias("a_sample"), F.col("b.sample_no").alias("b_sample"),
                    "time", (F.col("b.ms") - F.col("ms")).alias("gap_ms"), *[F.col(a).alias(f"a_{a}") for a in AXES],
                    *[F.col(f"b.{a}").alias(f"b_{a}") for a in AXES]))


def pair_lags(pairs: DataFrame, trimmed: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT,
              most: int = 150) -> DataFrame:
    """By how many samples recording b trails a, per pair and axis, and the
    correlation of the filtered signals at that ``lag``.

    Looks ``most`` samples either way.  Both are null if a signal is constant,
    missing or can't be filtered.  The samples of both recordings must be
    equally far apart in time, and the trim must bound them (see
    ``map_recordings``).
    """
    def read(recording: pd.DataFrame, filtered: dict) -> pd.DataFrame:
        return pd.DataFrame({"recording": recording["recording"].iat[0], "axis": list(filtered),
                             "signal": list(filtered.values())})

    @F.pandas_udf("lag long, correlation double")
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found = [None if x is None or y is None else best_lag(np.asarray(x), np.asarray(y), most) for x, y in zip(a, b)]
        return pd.DataFrame([f or (None, None) for f in found], columns=["lag", "correlation"]).astype(
            {"lag": "Int64", "correlation": "Float64"})

    roles = [pairs.select(F.col(f"{r}_recording").alias("recording"), "comparison", "pair_no", F.lit(r).alias("role"))
             for r in "ab"]
    signals = map_recordings(trimmed, cutoffs, read, "recording string, axis string, signal array<double>", params=params)
    side = lambda r: F.max(F.when(F.col("role") == r, F.col("signal"))).alias(r)
    both = (signals.join(roles[0].union(roles[1]), "recording").groupBy("comparison", "pair_no", "axis")
            .agg(side("a"), side("b")))
    found = both.select("comparison", "pair_no", "axis", compare("a", "b").alias("found"))
    return (pairs.withColumn("axis", F.explode(F.array(*map(F.lit, params.axes))))
            .join(found, ["comparison", "pair_no", "axis"], "left")
            .select("comparison", "pair_no", "axis", "a_recording", "b_recording", "found.lag", "found.correlation"))
