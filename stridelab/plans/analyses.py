"""Analysis jobs over a directory of upload tables.

Each function takes a SparkSession and the directory holding the tables
(accel_samples, recording_files, upload_chunks, recording_pairs,
comparisons, axis_cutoffs as Parquet) and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.config import DEFAULT
from stridelab.functions.names import recording_name
from stridelab.operators import cleaning, cohorts, signals, significance
from stridelab.operators.permutations import permutation_pvalues
from stridelab.operators.resampling import resample
from stridelab.plans.study import GaitStudy, comparison_tests
from stridelab.sources.storage import materialise
from stridelab.sources.tables import Tables


def _study(spark: SparkSession, tables_dir: str, **kw) -> GaitStudy:
    return GaitStudy(Tables(spark, tables_dir), **kw)


# -- cleaning -----------------------------------------------------------------

def recording_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording key of every file path seen in the lines or the listing."""
    t = Tables(spark, tables_dir)
    paths = t.samples.select("file_path").union(t.files.select("file_path")).distinct()
    return paths.select("file_path", F.substring_index("file_path", "/", -1).alias("file_name"),
                        recording_name("file_path").alias("recording"))


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).current


def complete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).complete


def incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).quarantine


def numbered_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).numbered


def trimmed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).trimmed


def axis_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).split


def filtered_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).filtered


def segmented_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).segmented().select("recording", "axis", "pos", "segment", "filtered")


def segment_variances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).variances()


def moments_per_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).moments()


def long_recording_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered signals with no upper trim: a day-long recording is filtered
    in overlapping chunks, each value within 1e-9 of the exact result."""
    return _study(spark, tables_dir, params=DEFAULT.with_(hi=None)).filtered


# -- cohorts and pairs ---------------------------------------------------------

def activity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.select_activity(_study(spark, tables_dir).recordings)


def side_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.select_side(_study(spark, tables_dir).recordings)


def cohort_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).cohorts


def name_order_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).pairs


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    return cohorts.cohort_counts(st.cohorts, st.tables.comparisons)


# -- tests ---------------------------------------------------------------------

def pair_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).tests()


def gait_symmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left against right foot in normal walking, per pair and axis."""
    return comparison_tests(_study(spark, tables_dir), "regular")


def injury_asymmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left against right foot in injured walking, per pair and axis."""
    return comparison_tests(_study(spark, tables_dir), "injury")


def hand_vs_foot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hand against the normally walking foot on its side."""
    return comparison_tests(_study(spark, tables_dir), "L_hand", "R_hand")


def pvalue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).report()


def resampled_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with every recording first brought to 100 Hz by its own
    clock, so that slower sensors and clock jumps don't distort segments and
    cutoffs."""
    study = _study(spark, tables_dir)
    samples = materialise(resample(study.written, (DEFAULT.lo, DEFAULT.hi)))
    return GaitStudy(study.tables, trimmed=samples).report()


def significance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.significance_summary(_study(spark, tables_dir).tests())


def variance_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance.variance_ratio(_study(spark, tables_dir).tests())


def pooled_cohort_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    return significance.cohort_ttest(st.variances(), st.cohorts, st.tables.comparisons)


def team_pair_recordings(pairs: DataFrame) -> DataFrame:
    """The study team's pairs with recording keys from their file paths."""
    return pairs.select(
        "pair_id", "comparison", "pair_no",
        recording_name("a_file_path").alias("a_recording"),
        recording_name("b_file_path").alias("b_recording"))


def tests_on_team_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair tests on the study team's own pairing."""
    st = _study(spark, tables_dir)
    rows = significance.ttest_rows(team_pair_recordings(st.tables.pairs), st.moments())
    given = F.col("a_recording").isNotNull() & F.col("b_recording").isNotNull()
    return (rows.withColumns({c: F.when(given, F.col(c)) for c in ("dof", "t_stat", "p_value")})
            .select("pair_id", *significance.TTEST_COLUMNS))


def segment_length_sweep(spark: SparkSession, tables_dir: str,
                         sizes=(50, 100, 150, 200, 300)) -> DataFrame:
    """Per-pair tests at several segment lengths.

    The signals are filtered once; every size re-segments the same filtered
    rows, and the per-size moments are one aggregation keyed by size.
    """
    st = _study(spark, tables_dir)
    seg = st.filtered.withColumn("segment_size", F.explode(F.array(*[F.lit(int(s)) for s in sizes])))
    seg = seg.withColumn("segment", F.floor(F.col("pos") / F.col("segment_size")).cast("long"))
    var = seg.groupBy("segment_size", "recording", "axis", "segment").agg(
        F.count("filtered").alias("n"), F.var_samp("filtered").alias("variance"))
    mom = var.groupBy("segment_size", "recording", "axis").agg(
        F.count("variance").alias("n"), F.avg("variance").alias("mean"),
        F.var_samp("variance").alias("var"))
    pairs, mom = st.pairs, materialise(mom)
    tests = [significance.two_sample_ttest(pairs, mom.where(F.col("segment_size") == size))
             .select(F.lit(size).cast("long").alias("segment_size"), *significance.TTEST_COLUMNS) for size in sizes]
    return reduce(DataFrame.union, tests)


def pairing_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the team's pairs differ from the pairing by name order."""
    st = _study(spark, tables_dir)
    team = team_pair_recordings(st.tables.pairs).select(
        "pair_id", "comparison", "pair_no",
        F.col("a_recording").alias("team_a"), F.col("b_recording").alias("team_b"))
    by_name = st.pairs.select("comparison", "pair_no", F.col("a_recording").alias("name_a"),
                              F.col("b_recording").alias("name_b"))
    out = team.join(by_name, ["comparison", "pair_no"], "left")
    same = F.coalesce((F.col("team_a") == F.col("name_a")) & (F.col("team_b") == F.col("name_b")),
                      F.lit(False))
    return out.select("pair_id", "comparison", "pair_no", "team_a", "team_b", "name_a", "name_b",
                      same.alias("same_pair"))


def validate_given_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the team's pairs: files exist, differ, and sit in the
    comparison's cohorts."""
    st = _study(spark, tables_dir)
    t = st.tables
    known_paths = t.samples.select("file_path").union(t.files.select("file_path")).distinct()
    comp = t.comparisons.select("comparison", "a_activity", "a_side", "b_activity", "b_side",
                                F.lit(True).alias("_known"))
    pairs = t.pairs.join(comp, "comparison", "left")
    for side in ("a", "b"):
        found = known_paths.select(F.col("file_path").alias(f"{side}_file_path"),
                                   F.lit(True).alias(f"_{side}_found"))
        pairs = pairs.join(found, f"{side}_file_path", "left")
        memb = st.cohorts.select(
            F.col("recording").alias(f"_{side}_rec"), F.col("activity").alias(f"{side}_activity"),
            F.col("side").alias(f"{side}_side"), F.lit(True).alias(f"_{side}_in"))
        pairs = (pairs.withColumn(f"_{side}_rec", recording_name(f"{side}_file_path"))
                 .join(memb, [f"_{side}_rec", f"{side}_activity", f"{side}_side"], "left"))
    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))

    same = F.coalesce(F.col("a_file_path") == F.col("b_file_path"), F.lit(False))
    out = pairs.select(
        "pair_id", flag("_known").alias("known_comparison"), flag("_a_found").alias("a_found"),
        flag("_b_found").alias("b_found"), same.alias("same_file"),
        flag("_a_in").alias("a_in_cohort"), flag("_b_in").alias("b_in_cohort"))
    valid = (F.col("known_comparison") & F.col("a_found") & F.col("b_found") & ~F.col("same_file")
             & F.col("a_in_cohort") & F.col("b_in_cohort"))
    return out.withColumn("valid", valid)


# -- per-signal views for charts -------------------------------------------------

def excerpt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.excerpt(_study(spark, tables_dir).current)


def excerpt_check(study: GaitStudy) -> DataFrame:
    """Raw against filtered values over an excerpt of every recording."""
    return signals.raw_vs_filtered(signals.excerpt(study.current), study.tables.cutoffs)


def raw_and_filtered_excerpt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return excerpt_check(_study(spark, tables_dir))


def panel_series(study: GaitStudy) -> DataFrame:
    """Filtered signals with the activity and side of every cohort of their
    recording, the data behind per-activity figures."""
    return study.filtered.join(study.cohorts, "recording").select(
        "activity", "side", "axis", "recording", "pos", "filtered")


def activity_panel_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_series(_study(spark, tables_dir))


def chart_points(study: GaitStudy) -> DataFrame:
    """The points of every figure of the study in one table.

    ``chart`` is the activity for the activity figures, and ``excerpt`` (with
    an empty side) for the check of the filter on raw values.
    """
    nothing = F.lit(None).cast("double")
    panels = panel_series(study).select(F.col("activity").alias("chart"), "side", "axis", "recording", "pos",
                                        nothing.alias("time"), nothing.alias("value"), "filtered")
    check = excerpt_check(study).select(F.lit("excerpt").alias("chart"), F.lit("").alias("side"), "axis", "recording",
                                        F.col("idx").alias("pos"), "time", "value", "filtered")
    return panels.union(check)


def cohort_mean_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the filtered walk of each cohort at every position."""
    st = _study(spark, tables_dir)
    rows = st.filtered.join(st.cohorts, "recording")
    return rows.groupBy("activity", "side", "axis", "pos").agg(
        F.count("filtered").alias("recordings"),
        F.avg("filtered").alias("mean_filtered"),
        F.stddev_samp("filtered").alias("stddev_filtered"))


def cohort_variance_rows(st: GaitStudy) -> DataFrame:
    return (st.variances().where(F.col("variance").isNotNull())
            .join(st.cohorts, "recording")
            .select("activity", "side", "axis", "recording", "variance"))


def cohort_variance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = cohort_variance_rows(_study(spark, tables_dir))
    return rows.groupBy("activity", "side", "axis").agg(
        F.countDistinct("recording").alias("recordings"),
        F.count("variance").alias("n"),
        F.avg("variance").alias("mean"),
        F.stddev_samp("variance").alias("stddev"),
        F.min("variance").alias("min_value"),
        F.max("variance").alias("max_value"))


def approx_cohort_variance_median(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median segment variance per cohort and axis; the sketch
    merges map-side, so no group is ever sorted whole."""
    rows = cohort_variance_rows(_study(spark, tables_dir))
    return rows.groupBy("activity", "side", "axis").agg(
        F.count("variance").alias("n"),
        F.percentile_approx("variance", 0.5, accuracy).alias("median"))


def axis_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide export: for each axis a row per position and a column per
    recording (sorted by name), shorter recordings padded with nulls.

    A wide table needs its column names first: the recordings' names.  The
    values are dealt by position before they become rows, since every part of
    a wide row is as wide as the whole.
    """
    st = _study(spark, tables_dir)
    filtered = st.filtered
    names = [r["recording"] for r in st.recordings.orderBy("recording").collect()]
    values = filtered.select("recording", "axis", "pos", "filtered").repartition("axis", "pos")
    return values.groupBy("axis", "pos").pivot("recording", names).agg(F.first("filtered"))


def permutation_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-pair tests without assuming normally distributed variances."""
    st = _study(spark, tables_dir)
    variances = st.variances()
    return permutation_pvalues(st.pairs, variances, st.params.axes)


def cohort_rank_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohorts of each comparison by the ranks of their segment variances,
    so that outliers weigh no more than other segments."""
    st = _study(spark, tables_dir)
    return significance.rank_tests(st.variances(), st.cohorts, st.tables.comparisons, st.params.axes)


def adjusted_pvalues(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """The per-pair tests, corrected together for their number."""
    return significance.false_discovery_rates(_study(spark, tables_dir).tests(), alpha)


def injury_detection_check(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """How well the test tells injured from normal walking, per axis."""
    st = _study(spark, tables_dir)
    return significance.detection_check(comparison_tests(st, "injury", "regular"), "injury", "regular",
                                        st.params.axes, alpha)


# SQL (DuckDB dialect) stating recording_names; the tests compare with it.
RECORDING_NAMES_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       regexp_replace(regexp_extract(file_path, '[^/]*$'), '\\.[^.]*$', '') AS recording
FROM (SELECT file_path FROM accel_samples UNION SELECT file_path FROM recording_files)
"""

# The raw excerpt: current lines numbered from 0 per recording in file order,
# rows 1000 <= idx < 1600 of the ax axis.
EXCERPT_SQL = cleaning.CURRENT_LINES_CTE + """
SELECT recording, idx, time, ax AS value
FROM (SELECT recording, time, ax,
             row_number() OVER (PARTITION BY recording ORDER BY file_path, line_no) - 1 AS idx
      FROM current)
WHERE idx >= 1000 AND idx < 1600
"""

# One row per trimmed sample and axis, positions from 0 at the first kept
# sample (sample_no 401).
AXIS_SIGNALS_SQL = "WITH trimmed AS (" + cleaning.TRIM_SAMPLES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT recording, '{a}' AS axis, sample_no - 401 AS pos, time, {a} AS value FROM trimmed"
    for a in ("ax", "ay", "az"))
