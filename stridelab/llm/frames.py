"""Small Spark helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, and
    as it is (a shuffled join) beyond that.  For narrow rows only."""
    return F.broadcast(df) if df.count() <= max_rows else df


def number_rows(df: DataFrame, group: str, order: list[str], name: str,
                buckets: int = 64) -> DataFrame:
    """Add ``name``: the place of each row in its ``group``, gapless from 0.

    A group may hold any share of the rows: it is ranked in ``buckets``
    independent parts, which are then put one after the other.  ``df`` is
    read twice, so it should be checkpointed.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = (parts.groupBy(group, "_part").agg(F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_part")
                                                  .rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (parts.withColumn("_rank", rank)
            .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_rank"))
            .drop("_part", "_of", "_group", "_before", "_rank"))
