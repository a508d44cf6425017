"""Jobs on how people walk: bouts, steps, cadence and stride shapes.

Each function takes a SparkSession and the directory holding the tables
``accel_samples``, ``axis_cutoffs`` and ``comparisons``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelab.operators import bouts, quality, simultaneous, spectra, strides
from stridelab.operators.resampling import resample
from stridelab.plans.study import GaitStudy
from stridelab.sources.storage import materialise
from stridelab.sources.tables import Tables


def walking_bouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where walking starts and stops in every recording, however long."""
    return bouts.walking_bouts(GaitStudy(Tables(spark, tables_dir)).numbered)


def step_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each step of the trimmed recordings happens."""
    study = GaitStudy(Tables(spark, tables_dir))
    return strides.step_events(study.trimmed, study.tables.cutoffs, study.params)


def cadence_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest frequency of every signal, by the recording's own clock, and
    how much of its movement the low-pass keeps."""
    study = GaitStudy(Tables(spark, tables_dir))
    rates = quality.measured_rates(study.numbered)
    return spectra.cadence_spectrum(spectra.signal_spectra(study.trimmed, study.tables.cutoffs, study.params), rates)


def stride_shape_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the mean strides of paired recordings differ in shape."""
    study = GaitStudy(Tables(spark, tables_dir))
    shapes = materialise(strides.stride_shapes(study.trimmed, study.tables.cutoffs, study.params))  # both sides read it
    return strides.stride_shape_distance(study.pairs, shapes, study.params.axes)


def odd_strides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strides that look like no other stride of their recording: a stumble, a
    turn or a slipped sensor."""
    study = GaitStudy(Tables(spark, tables_dir))
    return strides.odd_strides(study.trimmed, study.tables.cutoffs, study.params)


def simultaneous_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What both recordings of each pair measured at the same moment of their
    clocks, inside the trim."""
    study = GaitStudy(Tables(spark, tables_dir))
    return simultaneous.simultaneous_samples(study.pairs, study.trimmed)


def left_right_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the second recording of each pair trails the first, in samples
    of 10 milliseconds by their own clocks."""
    study = GaitStudy(Tables(spark, tables_dir))
    params = study.params
    samples = materialise(resample(study.written, (params.lo, params.hi)))  # pairs and signals read it
    timed = GaitStudy(study.tables, params, trimmed=samples)
    return simultaneous.pair_lags(timed.pairs, samples, study.tables.cutoffs, params)
