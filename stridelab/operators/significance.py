"""Per-pair and per-cohort two-sample tests on segment variances.

The observations of a test are the segment variances of a signal: they are
treated as independent draws with equal variance on both sides, as in the
study's method.  Tests run on per-signal moments, so pairing never rescans
samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelab.config import AXES, REPORT_COLUMNS
from stridelab.functions.ttest import normal_p, pooled_ttest
from stridelab.sources.storage import materialise

TTEST_COLUMNS = ("comparison", "pair_no", "axis", "a_recording", "b_recording", "n_a", "n_b",
                 "dof", "mean_a", "mean_b", "t_stat", "p_value")


def _side(moments: DataFrame, side: str) -> DataFrame:
    return moments.select(
        F.col("recording").alias(f"{side}_recording"), "axis",
        F.col("n").alias(f"_n_{side}"), F.col("mean").alias(f"mean_{side}"),
        F.col("var").alias(f"_var_{side}"))


def ttest_rows(pairs: DataFrame, moments: DataFrame, axes=AXES) -> DataFrame:
    """Join each pair (a_recording, b_recording, ...) with both sides'
    moments per axis and add n_a, n_b, dof, mean_a, mean_b, t_stat, p_value.

    A recording absent from ``moments`` has n = 0 and null mean.
    """
    rows = pairs.withColumn("axis", F.explode(F.array(*[F.lit(a) for a in axes])))
    rows = (rows.join(_side(moments, "a"), ["a_recording", "axis"], "left")
            .join(_side(moments, "b"), ["b_recording", "axis"], "left"))
    n_a = F.coalesce(F.col("_n_a"), F.lit(0)).cast("long")
    n_b = F.coalesce(F.col("_n_b"), F.lit(0)).cast("long")
    rows = rows.withColumn("n_a", n_a).withColumn("n_b", n_b)
    test = pooled_ttest(F.col("n_a"), F.col("mean_a"), F.col("_var_a"),
                        F.col("n_b"), F.col("mean_b"), F.col("_var_b"))
    for name, expr in test.items():
        rows = rows.withColumn(name, expr)
    return rows


def two_sample_ttest(pairs: DataFrame, moments: DataFrame, axes=AXES) -> DataFrame:
    """One test per pair_recordings row and axis."""
    return ttest_rows(pairs, moments, axes).select(*TTEST_COLUMNS)


def cohort_ttest(variances: DataFrame, cohorts: DataFrame, comparisons: DataFrame) -> DataFrame:
    """One test per comparison and axis, pooling every non-null segment
    variance of each cohort instead of pairing recordings."""
    per_cohort = (variances.where(F.col("variance").isNotNull())
                  .join(cohorts, "recording")
                  .groupBy("activity", "side", "axis")
                  .agg(F.count("variance").alias("n"), F.avg("variance").alias("mean"),
                       F.var_samp("variance").alias("var")))
    comp = comparisons.select("comparison", "a_activity", "a_side", "b_activity", "b_side")
    comp = comp.withColumn("axis", F.explode(F.array(*[F.lit(a) for a in AXES])))
    a = per_cohort.select(F.col("activity").alias("a_activity"), F.col("side").alias("a_side"), "axis",
                          F.col("n").alias("_n_a"), F.col("mean").alias("mean_a"), F.col("var").alias("_var_a"))
    b = per_cohort.select(F.col("activity").alias("b_activity"), F.col("side").alias("b_side"), "axis",
                          F.col("n").alias("_n_b"), F.col("mean").alias("mean_b"), F.col("var").alias("_var_b"))
    rows = (comp.join(a, ["a_activity", "a_side", "axis"], "left")
            .join(b, ["b_activity", "b_side", "axis"], "left"))
    rows = (rows.withColumn("n_a", F.coalesce(F.col("_n_a"), F.lit(0)).cast("long"))
            .withColumn("n_b", F.coalesce(F.col("_n_b"), F.lit(0)).cast("long")))
    test = pooled_ttest(F.col("n_a"), F.col("mean_a"), F.col("_var_a"),
                        F.col("n_b"), F.col("mean_b"), F.col("_var_b"))
    for name, expr in test.items():
        rows = rows.withColumn(name, expr)
    return rows.select("comparison", "axis", "n_a", "n_b", "dof", "mean_a", "mean_b", "t_stat", "p_value")


def pvalue_report(tests: DataFrame) -> DataFrame:
    """Twelve p-value columns side by side, one row per pair number.

    The pivot values are the fixed report labels, so Spark needs no extra
    pass to discover them; comparisons with fewer pairs leave nulls.
    """
    label_of = F.create_map(*[x for name, comp, axis in REPORT_COLUMNS
                              for x in (F.lit(f"{comp}|{axis}"), F.lit(name))])
    labelled = tests.select(
        "pair_no",
        label_of[F.concat_ws("|", "comparison", "axis")].alias("label"),
        "p_value")
    names = [name for name, _, _ in REPORT_COLUMNS]
    wide = labelled.groupBy("pair_no").pivot("label", names).agg(F.max("p_value"))
    return wide.select(F.col("pair_no").cast("long").alias("pair_no"),
                       *[F.col(n).cast("double").alias(n) for n in names])


def significance_summary(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per comparison and axis: pairs, tested pairs, pairs with p < alpha
    and the smallest p."""
    p = F.col("p_value")
    return tests.groupBy("comparison", "axis").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(p).alias("tested"),
        F.count(F.when(p < F.lit(alpha), 1)).alias("below"),
        F.min(p).alias("min_p"))


def variance_ratio(tests: DataFrame) -> DataFrame:
    """Ratio of mean segment variances per pair and axis, with its p-value."""
    ratio = F.when(F.col("mean_a").isNotNull() & F.col("mean_b").isNotNull() & (F.col("mean_b") != 0),
                   F.col("mean_a") / F.col("mean_b"))
    return tests.select(
        "comparison", "pair_no", "axis", ratio.alias("ratio"),
        F.when(ratio > 0, F.log2(ratio)).alias("log2_ratio"), "p_value")


def _in_ranges(df: DataFrame, order: str) -> DataFrame:
    """``df`` dealt into ranges of ``order``, numbered in ``part``, so that
    running totals need one row per range in a single task, not all rows."""
    return materialise(df.repartitionByRange(order).withColumn("part", F.spark_partition_id()))


def _sum_before(ranges: DataFrame, group: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of a group before each one."""
    earlier = lambda *keys, by: F.coalesce(F.sum(value).over(
        Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (ranges.groupBy(*group, "part").agg(F.sum(value).alias(value))
             .select(*group, "part", earlier(*group, by="part").alias("_parts")))
    return (ranges.withColumn("_rows", earlier(*group, "part", by=order)).join(parts, [*group, "part"])
            .withColumn(name, F.col("_parts") + F.col("_rows")).drop("_parts", "_rows"))


def _least_from(ranges: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the smallest ``value`` of each row and all rows after it."""
    after = Window.orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranges.groupBy("part").agg(F.min(value).alias("_least")).select("part", F.min("_least").over(after).alias("_later"))
    within = Window.partitionBy("part").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("_own", F.min(value).over(within)).join(parts, "part")
            .withColumn(name, F.least("_own", "_later")).drop("_own", "_later"))


def false_discovery_rates(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Benjamini-Hochberg q-values of all tests as one family.

    ``holds`` tells whether a difference survives at ``alpha``.  Tests
    without a p-value don't count and get nulls.
    """
    tests = materialise(tests.select("comparison", "pair_no", "axis", "p_value"))
    counts = (tests.where(F.col("p_value").isNotNull()).groupBy(F.col("p_value").alias("p"))
              .agg(F.count(F.lit(1)).alias("n")))
    family = tests.agg(F.count("p_value")).first()[0]
    scaled = (_sum_before(_in_ranges(counts, "p"), [], "p", "n", "before")
              .withColumn("q", family * F.col("p") / (F.col("before") + F.col("n"))))
    q = _least_from(scaled, "p", "q", "q_value").select("p", "q_value")
    return (tests.join(q, F.col("p_value") == F.col("p"), "left")
            .select("comparison", "pair_no", "axis", "p_value", "q_value",
                    (F.col("q_value") <= alpha).alias("holds")))


def rank_tests(variances: DataFrame, cohorts: DataFrame, comparisons: DataFrame, axes=AXES) -> DataFrame:
    """Rank test (Mann-Whitney) of the two cohorts of each comparison, per axis,
    over all their segment variances.

    ``share`` is the share of all combinations in which cohort a has the
    larger variance; equal ones count half.  ``z`` and ``p_value`` (two-sided)
    follow from the normal approximation, corrected for ties.  They are null
    if a cohort is empty or all variances are equal.

    The share follows from the counts at each distinct variance, which lie in
    ranges over many tasks, so the combinations are never formed and no task
    ranks a whole cohort.
    """
    comparisons = comparisons.select("comparison", "a_activity", "a_side", "b_activity", "b_side")
    roles = [comparisons.select("comparison", F.col(f"{r}_activity").alias("activity"), F.col(f"{r}_side").alias("side"),
                                F.lit(r).alias("role")) for r in "ab"]
    count = lambda role: F.count(F.when(F.col("role") == role, 1)).alias(role)
    each = (variances.where("variance is not null").select("recording", "axis", "variance").join(cohorts, "recording")
            .join(roles[0].union(roles[1]), ["activity", "side"])
            .groupBy("comparison", "axis", "variance").agg(count("a"), count("b")))
    equal = (F.col("a") + F.col("b")).cast("double")
    sums = (_sum_before(_in_ranges(each, "variance"), ["comparison", "axis"], "variance", "b", "smaller")
            .groupBy("comparison", "axis")
            .agg(F.sum("a").alias("n_a"), F.sum("b").alias("n_b"), F.sum(equal * equal * equal - equal).alias("ties"),
                 F.sum(F.col("a") * (F.col("smaller") + F.col("b") / 2)).alias("won")))
    rows = comparisons.select("comparison", F.explode(F.array(*map(F.lit, axes))).alias("axis"))
    size = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_a", "n_b")}
    both, total = F.col("n_a").cast("double") * F.col("n_b"), F.col("n_a") + F.col("n_b")
    spread = F.sqrt(both / 12 * (total + 1 - F.col("ties") / (total * (total - 1.0))))
    z = F.when((both > 0) & (spread > 0), (F.col("won") - both / 2) / spread)
    return (rows.join(sums, ["comparison", "axis"], "left")
            .select("comparison", "axis", *[x.alias(c) for c, x in size.items()],
                    F.when(both > 0, F.col("won") / both).alias("share"), z.alias("z"), normal_p(z).alias("p_value")))


def detection_check(tests: DataFrame, injured: str, normal: str, axes, alpha: float = 0.05) -> DataFrame:
    """Per axis: tests and flagged tests of two comparisons, and the share of
    injured-normal combinations in which the injured one has the smaller
    p-value (ties count half).

    The share follows from the counts at each distinct p-value, so the
    combinations are never formed.
    """
    known = tests.where(F.col("p_value").isNotNull())
    count = lambda name, when=F.lit(True): F.count(F.when((F.col("comparison") == name) & when, 1))
    each = known.groupBy("axis", "p_value").agg(count(injured).alias("i"), count(normal).alias("r"))
    wins = (_sum_before(_in_ranges(each, "p_value"), ["axis"], "p_value", "i", "smaller")
            .withColumn("won", F.col("r") * (F.col("smaller") + F.col("i") / 2)))
    low = F.col("p_value") < alpha
    found = wins.groupBy("axis").agg(
        F.sum("i").alias("injury_pairs"), F.sum("r").alias("regular_pairs"),
        F.sum(F.when(low, F.col("i")).otherwise(0)).alias("injury_flagged"),
        F.sum(F.when(low, F.col("r")).otherwise(0)).alias("regular_flagged"), F.sum("won").alias("won"))
    rows = tests.sparkSession.createDataFrame([(a,) for a in axes], "axis string").join(found, "axis", "left")
    whole = [F.coalesce(F.col(c), F.lit(0)).alias(c)
             for c in ("injury_pairs", "regular_pairs", "injury_flagged", "regular_flagged")]
    combinations = F.col("injury_pairs") * F.col("regular_pairs")
    return rows.select("axis", *whole, F.when(combinations > 0, F.col("won") / combinations).alias("separation"))
