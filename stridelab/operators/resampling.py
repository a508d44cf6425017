"""Bringing recordings to one sampling rate by their own clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelab.config import AXES
from stridelab.operators.cleaning import NUMBER_BLOCK

INFINITE = float("inf")


def resample(complete: DataFrame, keep: tuple[int | None, int | None] = (None, None), step_ms: int = 10,
             block: int = NUMBER_BLOCK) -> DataFrame:
    """New samples every ``step_ms`` milliseconds of each file, numbered per
    recording from 1, in place of the complete lines.

    A file's samples run from its first usable time to its last.  A line is
    skipped if it has no finite time or its clock isn't ahead of all lines
    before it.  Values between two lines are interpolated linearly, however
    long the gap; next to an infinite value they are infinite.

    ``keep`` gives strict bounds on the sample numbers wanted.  A sample's
    number follows from its time, so only samples inside the bounds are made,
    and a clock that jumps by years costs nothing.  Lines are compared within
    blocks, each of which starts from the latest line before it, so that no
    task sorts a whole recording.
    """
    time = F.col("time")
    line = F.struct(F.round(time * 1000).cast("long").alias("ms"), (-F.col("line_no")).alias("order"), *AXES)
    rows = (complete.where(time.isNotNull() & ~F.isnan(time) & (F.abs(time) < INFINITE))
            .select("recording", "file_path", "line_no", F.floor(F.col("line_no") / block).alias("block"),
                    line.alias("line")))
    blocks = rows.groupBy("recording", "file_path", "block").agg(
        F.max("line").alias("latest"), F.min(F.struct("line_no", "line.ms")).alias("opening"))
    files = (blocks.groupBy("recording", "file_path")
             .agg(F.min("opening")["ms"].alias("start"), F.max("latest")["ms"].alias("stop")))
    earlier = Window.partitionBy("recording").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    samples = F.floor((F.col("stop") - F.col("start")) / step_ms) + 1
    files = files.select("file_path", "start", F.coalesce(F.sum(samples).over(earlier), F.lit(0)).alias("offset"))

    def number(ms):
        """Number of the last sample up to a time."""
        return F.col("offset") + F.floor((ms - F.col("start")) / step_ms) + 1

    lo, hi = keep
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.withColumn("carried", F.max("latest").over(before)).join(files, "file_path")
               .where(F.lit(True) if lo is None else number(F.col("latest.ms")) > lo)
               .where(F.lit(True) if hi is None else F.col("carried").isNull() | (number(F.col("carried.ms")) < hi - 1))
               .select("file_path", "block", "carried", "start", "offset"))
    within = (Window.partitionBy("file_path", "block").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    steps = (rows.join(carried, ["file_path", "block"])
             .withColumn("last", F.greatest("carried", F.max("line").over(within)))
             .where(F.col("last").isNull() | (F.col("line.ms") > F.col("last.ms"))))
    first = F.coalesce(number(F.col("last.ms")), F.col("offset")) + 1
    final = number(F.col("line.ms"))
    first = first if lo is None else F.greatest(first, F.lit(lo + 1))
    final = final if hi is None else F.least(final, F.lit(hi - 1))
    made = (steps.withColumn("first", first).withColumn("final", final).where("first <= final")
            .withColumn("sample_no", F.explode(F.sequence("first", "final")))
            .withColumn("ms", F.col("start") + (F.col("sample_no") - F.col("offset") - 1) * step_ms))
    share = (F.col("ms") - F.col("last.ms")) / (F.col("line.ms") - F.col("last.ms"))

    def value(axis: str):
        a, b = F.col(f"last.{axis}"), F.col(f"line.{axis}")
        return (F.when(F.col("ms") == F.col("line.ms"), b).when(F.abs(a) == INFINITE, a)
                .otherwise(a + (b - a) * share).alias(axis))

    return made.select("recording", "sample_no", "file_path", (F.col("ms") / 1000).alias("time"), *map(value, AXES))
