"""The study's analysis as one lazy chain of DataFrames.

received lines -> current version per line -> complete lines -> numbered
samples -> trim -> one signal per axis -> zero-phase low-pass -> segments ->
segment variances -> per-signal moments -> cohorts -> pairs -> t-tests ->
p-value report.

The attributes are DataFrames.  Most are lazy; reading one that uses the
cleaned lines or the segment variances computes and checkpoints those first.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.config import DEFAULT, GaitParams
from stridelab.operators import cleaning, cohorts, signals, significance
from stridelab.sources.storage import materialise
from stridelab.sources.tables import Tables


class GaitStudy:
    """Lazy stages of the analysis over one set of upload tables.

    ``samples`` may be given to run on a subset or a transformed copy of
    the received lines (for example the lines received by some moment);
    ``current`` replaces the current version of each line (for example those
    of a folder of recording files), ``complete`` the cleaned lines,
    ``trimmed`` the trimmed, numbered samples and ``moments`` the per-signal
    moments (for example tables written earlier).  With ``materialise`` the
    stages that several branches read are checkpointed once when first used.
    """

    def __init__(self, tables: Tables, params: GaitParams = DEFAULT,
                 samples: DataFrame | None = None, current: DataFrame | None = None,
                 complete: DataFrame | None = None, trimmed: DataFrame | None = None,
                 moments: DataFrame | None = None, materialise: bool = True):
        self.tables = tables
        self.params = params
        self._samples = samples
        self._current = current
        self._complete = complete
        self._trimmed = trimmed
        self._variances: dict[int, DataFrame] = {}
        self._moments: dict[int, DataFrame] = {}
        if moments is not None:
            self._moments[params.segment_size] = moments
        self.materialise = materialise

    def _checkpointed(self, df: DataFrame) -> DataFrame:
        """Write a stage read by several branches of a plan once to the
        shared checkpoint folder; Catalyst prunes each branch differently,
        so without this every branch would recompute the stage."""
        if not self.materialise:
            return df
        return materialise(df)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def samples(self) -> DataFrame:
        return self._samples if self._samples is not None else self.tables.samples

    @cached_property
    def current(self) -> DataFrame:
        return self._current if self._current is not None else cleaning.dedupe_samples(self.samples)

    @cached_property
    def complete(self) -> DataFrame:
        """Complete lines, for a single reader."""
        if self._complete is not None:
            return self._complete
        return cleaning.drop_incomplete(self.current)

    @cached_property
    def written(self) -> DataFrame:
        """Complete lines, written once: numbering counts and then reads them.
        Lines that come from received ones also have their places in blocks."""
        if self._complete is not None:
            return self._complete
        if self._current is not None:
            return self._checkpointed(self.complete)
        return self._checkpointed(cleaning.place_lines(cleaning.dedupe_samples(self.samples, blocks=True)))

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_incomplete(self.current)

    @cached_property
    def numbered(self) -> DataFrame:
        """All complete samples numbered per recording."""
        return cleaning.number_samples(self.written)

    @cached_property
    def trimmed(self) -> DataFrame:
        """Numbered samples inside the trim; blocks outside it are pruned
        before ranking, so the tail of a long recording is never sorted."""
        if self._trimmed is not None:
            return self._trimmed
        p = self.params
        return cleaning.number_samples(self.written, keep=(p.lo, p.hi))

    @cached_property
    def split(self) -> DataFrame:
        return signals.split_axes(self.trimmed, self.params.lo, self.params.axes)

    @cached_property
    def filtered(self) -> DataFrame:
        return signals.lowpass_recordings(self.trimmed, self.tables.cutoffs, self.params)

    def segmented(self, size: int | None = None) -> DataFrame:
        return signals.segment_samples(self.filtered, size or self.params.segment_size)

    def variances(self, size: int | None = None) -> DataFrame:
        """Segment variances, written once: the per-pair tests, the cohort
        list and the pooled cohort tests all read them, and the trim bounds
        them to a few hundred rows per recording."""
        size = size or self.params.segment_size
        if size not in self._variances:
            self._variances[size] = self._checkpointed(
                signals.segment_variance(self.segmented(size)))
        return self._variances[size]

    def moments(self, size: int | None = None) -> DataFrame:
        size = size or self.params.segment_size
        if size not in self._moments:
            self._moments[size] = signals.signal_moments(self.variances(size))
        return self._moments[size]

    @cached_property
    def recordings(self) -> DataFrame:
        """Recordings with at least one sample inside the trim: those with
        more complete lines than it cuts from the start.

        Only this short list is written.  If a stage before has written the
        complete lines, they are counted there.
        """
        if self._trimmed is not None:
            return self._checkpointed(self._trimmed.select("recording").distinct())
        lines = self.written if "written" in vars(self) else self.complete
        counts = lines.groupBy("recording").agg(F.count(F.lit(1)).alias("lines"))
        return self._checkpointed(counts.where(F.col("lines") > (self.params.lo or 0)).select("recording"))

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohorts.recording_cohorts(self.recordings)

    @cached_property
    def pairs(self) -> DataFrame:
        return cohorts.pair_recordings(self.cohorts, self.tables.comparisons)

    def tests(self, size: int | None = None, moments: DataFrame | None = None) -> DataFrame:
        m = moments if moments is not None else self.moments(size)
        return significance.two_sample_ttest(self.pairs, m, self.params.axes)

    def report(self, tests: DataFrame | None = None) -> DataFrame:
        return significance.pvalue_report(tests if tests is not None else self.tests())


def comparison_tests(study: GaitStudy, *names: str) -> DataFrame:
    """Tests of some comparisons; only their recordings are filtered."""
    lines = study.written
    pairs = materialise(study.pairs.where(F.col("comparison").isin(*names)))
    wanted = pairs.select(F.col("a_recording").alias("recording")).union(pairs.select("b_recording")).distinct()
    part = GaitStudy(study.tables, study.params, complete=lines.join(wanted, "recording", "left_semi"))
    return significance.two_sample_ttest(pairs, part.moments(), study.params.axes)
