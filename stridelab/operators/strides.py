"""Steps of every recording, and how the stride shapes of pairs differ.

Both work on whole trimmed recordings, one group each, right where the
samples are filtered: no filtered sample is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

import stridelab.functions.strides as _strides
from stridelab.config import DEFAULT, GaitParams
from stridelab.functions.strides import nearest_strides, shape, shape_distance, steps, usual_strides
from stridelab.operators.signals import map_recordings

cloudpickle.register_pickle_by_value(_strides)


def step_events(trimmed: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    """One row per step: ``recording``, ``step`` (from 1), ``axis``, ``pos``
    and ``time``.

    Steps are read on the filtered axis that swings most about its moving
    mean.  A step is the highest point between a rise above half the swing's
    standard deviation and the next fall below minus half of it.  The trim
    must bound the recordings (see ``map_recordings``).
    """
    def read(recording: pd.DataFrame, filtered: dict) -> pd.DataFrame:
        axis, places = steps(filtered)
        return pd.DataFrame({"recording": recording["recording"].iat[0], "step": np.arange(1, len(places) + 1),
                             "axis": axis, "pos": recording["pos"].to_numpy()[places],
                             "time": recording["time"].to_numpy()[places],
                             "no_time": recording["no_time"].to_numpy()[places]})

    found = map_recordings(trimmed.withColumn("no_time", F.col("time").isNull()), cutoffs, read,
                           "recording string, step long, axis string, pos long, time double, no_time boolean",
                           ("time", "no_time"), params)
    # pandas doesn't tell NaN from null
    time = F.when(~F.col("no_time"), F.coalesce("time", F.lit(float("nan"))))
    return found.select("recording", "step", "axis", "pos", time.alias("time"))


def stride_shapes(trimmed: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT) -> DataFrame:
    """``strides`` (number) and ``shape`` (mean stride, null if there is none
    or it is constant) of every recording and axis.

    Strides run from step to step; unusually short and long ones don't count.
    An axis that can't be filtered has no strides.
    """
    def read(recording: pd.DataFrame, filtered: dict) -> pd.DataFrame:
        starts, lengths = usual_strides(steps(filtered)[1])
        return pd.DataFrame([{"recording": recording["recording"].iat[0], "axis": axis,
                              "strides": 0 if x is None else len(starts),
                              "shape": None if x is None else shape(x, starts, lengths)}
                             for axis, x in filtered.items()])

    return map_recordings(trimmed, cutoffs, read, "recording string, axis string, strides long, shape array<double>",
                          params=params)


def odd_strides(trimmed: DataFrame, cutoffs: DataFrame, params: GaitParams = DEFAULT, factor: float = 3.0) -> DataFrame:
    """One row per stride: its ``axis``, where it starts (``pos``), its
    ``length``, the ``nearest`` other stride of the recording by form, their
    ``distance``, and whether it is ``odd``: further from its nearest than
    ``factor`` times the median of the recording.

    Strides run from step to step and are numbered from 1.  Recordings of
    fewer than two strides have no rows.
    """
    def read(recording: pd.DataFrame, filtered: dict) -> pd.DataFrame:
        axis, places = steps(filtered)
        nearest, apart = nearest_strides(filtered[axis], places) if axis else (places, places)
        n = len(nearest)
        return pd.DataFrame({"recording": recording["recording"].iat[0], "stride": np.arange(1, n + 1), "axis": axis,
                             "pos": recording["pos"].to_numpy()[places[:n]], "length": np.diff(places)[:n],
                             "nearest": nearest + 1, "distance": apart.astype("f8"),
                             "odd": apart > factor * np.median(apart) if n else np.zeros(0, bool)})

    return map_recordings(trimmed, cutoffs, read, "recording string, stride long, axis string, pos long, length long, "
                                                  "nearest long, distance double, odd boolean", params=params)


@F.pandas_udf(DoubleType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else shape_distance(x, y) for x, y in zip(a, b)], dtype="Float64")


def stride_shape_distance(pairs: DataFrame, shapes: DataFrame, axes=DEFAULT.axes) -> DataFrame:
    """Distance of the mean strides of each pair, per axis: the smallest root
    mean square difference over all cyclic shifts of one of them."""
    rows = pairs.withColumn("axis", F.explode(F.array(*map(F.lit, axes))))
    for side in ("a", "b"):
        own = shapes.select(F.col("recording").alias(f"{side}_recording"), "axis",
                            F.col("strides").alias(f"strides_{side}"), F.col("shape").alias(f"shape_{side}"))
        rows = rows.join(own, [f"{side}_recording", "axis"], "left")
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("strides_a", "strides_b")]
    return rows.select("comparison", "pair_no", "axis", "a_recording", "b_recording", *count,
                       _distance("shape_a", "shape_b").alias("distance"))
