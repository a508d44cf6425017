"""Data-quality and monitoring jobs over a directory of upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelab.operators import cleaning, cohorts, quality
from stridelab.plans.study import GaitStudy
from stridelab.sources.storage import job_dir, replace_table
from stridelab.sources.tables import Tables


def _study(spark: SparkSession, tables_dir: str) -> GaitStudy:
    return GaitStudy(Tables(spark, tables_dir))


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.header_check(Tables(spark, tables_dir).files)


def scan_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    return quality.scan_positional(st.current, st.tables.files)


def scan_named(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Samples by header name; writes the table ``rejected`` of the files left
    out, with their header, under ``out_dir``."""
    st = _study(spark, tables_dir)
    rows, rejected = quality.scan_named(st.current, st.tables.files)
    replace_table(rejected, f"{out_dir or job_dir(spark, 'scan_named', tables_dir)}/rejected")
    return rows


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    _, rejected = quality.scan_named(st.current, st.tables.files)
    return rejected


def source_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cleaning.source_lineage(t.samples, t.chunks)


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.file_reconciliation(t.samples, t.files)


def chunk_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.chunk_completeness(t.samples, t.chunks)


def shared_stem_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    return quality.shared_stem_recordings(st.samples, st.tables.files)


def sampling_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    return quality.sampling_rate_check(st.numbered, st.tables.files)


def time_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.time_gaps(_study(spark, tables_dir).numbered)


def upload_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.upload_lag(t.chunks, t.files)


def duplicate_content_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_content_files(_study(spark, tables_dir).current)


def recording_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _study(spark, tables_dir)
    p = st.params
    return quality.recording_catalog(st.current, st.written, st.tables.files, st.cohorts,
                                     p.lo, p.hi, p.segment_size)


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.signal_summary(_study(spark, tables_dir).written)


def approx_axis_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_axis_quantiles(_study(spark, tables_dir).complete)


def approx_distinct_files_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_files_per_day(Tables(spark, tables_dir).samples)


# Per recording: files and lines after version merging, complete and kept
# (trimmed) lines, segments of 150, cohort labels and the earliest start.
RECORDING_CATALOG_SQL = cleaning.CURRENT_LINES_CTE + """,
complete AS (
  SELECT * FROM current
  WHERE ax IS NOT NULL AND NOT isnan(ax) AND ay IS NOT NULL AND NOT isnan(ay)
    AND az IS NOT NULL AND NOT isnan(az)
), kept AS (
  SELECT recording, count(*) AS kept FROM (
    SELECT recording, row_number() OVER (PARTITION BY recording ORDER BY file_path, line_no) AS sample_no
    FROM complete)
  WHERE sample_no > 400 AND sample_no < 6400
  GROUP BY recording
), coh AS (""" + cohorts.recording_cohorts_sql(cleaning.TRIM_SAMPLES_SQL) + """),
labels AS (
  SELECT recording, list_sort(list_distinct(list(activity))) AS activities,
         list_sort(list_distinct(list(side))) AS sides
  FROM coh GROUP BY recording
), starts AS (
  SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '\\.[^.]*$', '') AS recording,
         min(started_at) AS started_at
  FROM recording_files GROUP BY 1
), lines AS (
  SELECT recording, count(DISTINCT file_path) AS files, count(*) AS lines FROM current GROUP BY recording
), comp AS (
  SELECT recording, count(*) AS complete FROM complete GROUP BY recording
)
SELECT l.recording, l.files, l.lines, coalesce(c.complete, 0) AS complete, coalesce(k.kept, 0) AS kept,
       CAST(ceil(coalesce(k.kept, 0) / 150.0) AS BIGINT) AS segments,
       coalesce(lb.activities, []::VARCHAR[]) AS activities, coalesce(lb.sides, []::VARCHAR[]) AS sides,
       s.started_at
FROM lines l
LEFT JOIN comp c ON c.recording = l.recording
LEFT JOIN kept k ON k.recording = l.recording
LEFT JOIN labels lb ON lb.recording = l.recording
LEFT JOIN starts s ON s.recording = l.recording
"""
