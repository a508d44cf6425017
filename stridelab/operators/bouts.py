"""Where walking starts and stops in each recording, by its movement.

Recordings may be days long.  Samples are reduced to one movement per short
segment in a partial aggregation; everything after that works on blocks of
segments, and only one row per block is put in the order of a recording.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import stridelab.functions.labelling as _labelling
from stridelab.config import AXES, DEFAULT
from stridelab.functions.labelling import labels, passage, passed
from stridelab.operators.cleaning import number_rows
from stridelab.operators.quality import lower_median
from stridelab.sources.storage import materialise

cloudpickle.register_pickle_by_value(_labelling)

#: Segments that a task labels at a time.
BLOCK = 8192
#: Costs are whole multiples of this, so that equal totals are equal.
UNIT = 2.0 ** -40


def segment_movement(numbered: DataFrame, size: int = DEFAULT.segment_size) -> DataFrame:
    """Movement of every segment of ``size`` samples, the last one maybe
    shorter: the root of the axes' summed sample variances.  It is 0 for a
    single sample and next to an infinite value."""
    spread = sum((F.var_samp(a) for a in AXES), F.lit(0.0))
    movement = F.sqrt(spread)
    finite = movement < float("inf")  # null and NaN aren't
    return (numbered.groupBy("recording", F.floor((F.col("sample_no") - 1) / size).alias("segment"))
            .agg(F.when(finite & ~F.isnan(movement), movement).otherwise(0.0).alias("movement"),
                 F.max("sample_no").alias("last_sample")))


def median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key``, the mean of the middle two for
    an even count.  No task holds all values of a key."""
    counts = materialise(values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")))
    lower = lower_median(counts, key, value, "_n").select(key, F.col(value).alias("_lower"), F.col("_n").alias("_all"))
    above = F.col(value) > F.col("_lower")
    around = counts.join(lower, key).groupBy(key, "_lower", "_all").agg(
        F.sum(F.when(~above, F.col("_n"))).alias("_upto"), F.min(F.when(above, F.col(value))).alias("_next"))
    upper = F.when((F.col("_all") % 2 == 0) & (2 * F.col("_upto") == F.col("_all")), F.col("_next"))
    return around.select(key, ((F.col("_lower") + F.coalesce(upper, F.col("_lower"))) / 2).alias("median"))


def walking_bouts(numbered: DataFrame, size: int = DEFAULT.segment_size, change: float = 1.25,
                  block: int = BLOCK) -> DataFrame:
    """Unbroken runs of walking: ``recording``, ``bout`` (from 1) and the
    first and last ``sample_no``.

    A recording's level is half its median movement.  Segments are labelled
    walking or still at the least total cost: a still segment that moves more
    than the level, or a walking one that moves less, costs its relative
    distance from the level, at most 1; each change of label costs ``change``.
    Among equally cheap labellings the one with the most walking counts.
    Recordings whose level is 0 have no bouts.
    """
    segments = materialise(segment_movement(numbered, size))
    levels = (median(segments, "recording", "movement").where("median > 0")
              .select("recording", (F.col("median") / 2).alias("level")))
    dear = F.least(F.greatest(1 - F.col("movement") / F.col("level"), F.lit(-1.0)), F.lit(1.0))
    costs = materialise(segments.join(levels, "recording").select(
        "recording", F.floor(F.col("segment") / block).alias("block"), "segment", "last_sample",
        F.round(dear / UNIT).cast("long").alias("cost")))
    step = round(change / UNIT)

    def summarise(part: pd.DataFrame) -> pd.DataFrame:
        own = part.sort_values("segment")["cost"].tolist()
        shift, low, high = passage(own, step)
        _, back_low, back_high = passage(own[::-1], step)
        return pd.DataFrame({"recording": part["recording"].iloc[:1], "block": part["block"].iloc[:1], "shift": shift,
                             "low": low, "high": high, "back_low": back_low, "back_high": back_high})

    def exchange(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        left, right = [0], [0]
        for shift, low, high in zip(*(blocks[c].tolist() for c in ("shift", "low", "high"))):
            left.append(passed(left[-1], shift, low, high))
        for shift, low, high in zip(*(blocks[c].tolist()[::-1] for c in ("shift", "back_low", "back_high"))):
            right.append(passed(right[-1], shift, low, high))
        return blocks[["recording", "block"]].assign(left=left[:-1], right=right[-2::-1])

    def runs(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("segment")
        on = labels(part["cost"].tolist(), step, int(part["left"].iat[0]), int(part["right"].iat[0]))
        borders = np.flatnonzero(np.diff(on, prepend=False, append=False))
        starts, ends = borders[::2], borders[1::2] - 1
        segment = part["segment"].to_numpy()
        return pd.DataFrame({"recording": part["recording"].iat[0], "first": segment[starts], "final": segment[ends],
                             "last_sample": part["last_sample"].to_numpy()[ends],
                             "edge": (starts == 0) | (ends == len(on) - 1)})

    messages = (costs.groupBy("recording", "block")
                .applyInPandas(summarise, "recording string, block long, shift long, low long, high long, "
                                          "back_low long, back_high long")
                .groupBy("recording").applyInPandas(exchange, "recording string, block long, left long, right long"))
    found = materialise(costs.join(messages, ["recording", "block"]).groupBy("recording", "block")
                        .applyInPandas(runs, "recording string, first long, final long, last_sample long, edge boolean"))
    # Runs that touch the border of a block may go on in the next one.
    order = Window.partitionBy("recording").orderBy("first")
    joined = F.coalesce(F.lag("final").over(order) + 1 == F.col("first"), F.lit(False))
    edges = (found.where("edge").withColumn("starts", (~joined).cast("int")).withColumn("run", F.sum("starts").over(order))
             .groupBy("recording", "run").agg(F.min("first").alias("first"), F.max("last_sample").alias("last_sample")))
    whole = materialise(found.where("not edge").select("recording", "first", "last_sample")
                        .union(edges.select("recording", "first", "last_sample")))
    bouts = whole.select("recording", F.lit("").alias("file_path"), (F.col("first") * size + 1).alias("line_no"), "last_sample")
    return number_rows(bouts, "bout").select("recording", "bout", F.col("line_no").alias("first_sample"), "last_sample")
