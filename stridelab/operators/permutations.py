"""Tests of pairs without the assumption of normally distributed variances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

import stridelab.functions.permutations as _permutations
from stridelab.config import AXES
from stridelab.functions.permutations import permutation_pvalue

cloudpickle.register_pickle_by_value(_permutations)


@F.pandas_udf(DoubleType())
def _pvalue(a: pd.Series, b: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series([permutation_pvalue(np.asarray(x), np.asarray(y), s & (1 << 63) - 1) for x, y, s in zip(a, b, seed)],
                     dtype="Float64")


def permutation_pvalues(pairs: DataFrame, variances: DataFrame, axes=AXES) -> DataFrame:
    """One test per pair and axis on the two recordings' segment variances.

    ``variances`` has a few rows per recording, as the trim bounds its
    segments.  The random divisions depend on the pair alone, so reruns and
    other partitionings give the same p-values.
    """
    own = F.transform(F.array_sort(F.collect_list(F.struct("segment", "variance"))), lambda s: s["variance"])
    seen = variances.where("variance is not null").groupBy("recording", "axis").agg(own.alias("seen"))
    rows = pairs.withColumn("axis", F.explode(F.array(*map(F.lit, axes))))
    for side in ("a", "b"):
        rows = rows.join(seen.select(F.col("recording").alias(f"{side}_recording"), "axis", F.col("seen").alias(side)),
                         [f"{side}_recording", "axis"], "left")
    seen = {side: F.coalesce(side, F.array().cast("array<double>")) for side in ("a", "b")}
    return rows.select("comparison", "pair_no", "axis", "a_recording", "b_recording",
                       *[F.size(x).cast("long").alias(f"n_{side}") for side, x in seen.items()],
                       _pvalue(seen["a"], seen["b"], F.xxhash64("comparison", "pair_no", "axis")).alias("p_value"))
