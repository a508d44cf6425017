"""Upload checks, names, cohorts and pairs against SQL over the same tables."""

from __future__ import annotations

import pytest

from stridelab.operators import cleaning, cohorts, quality
from stridelab.plans import analyses, checks
from stridelab.streaming import jobs as streams
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

TABLE_SETS = ["odd", "sf0.01"]

CASES = [
    (checks.file_reconciliation, quality.FILE_RECONCILIATION_SQL, ["file_path"]),
    (checks.chunk_completeness, quality.CHUNK_COMPLETENESS_SQL, ["chunk_id"]),
    (checks.upload_lag, quality.UPLOAD_LAG_SQL, ["chunk_id"]),
    (checks.header_check, quality.HEADER_CHECK_SQL, ["file_path"]),
    (checks.shared_stem_recordings, quality.SHARED_STEM_RECORDINGS_SQL, ["recording"]),
    (analyses.recording_names, analyses.RECORDING_NAMES_SQL, ["file_path"]),
    (analyses.cohort_membership, cohorts.recording_cohorts_sql(cleaning.TRIM_SAMPLES_SQL),
     ["recording", "activity", "side"]),
    (analyses.name_order_pairs, cohorts.pair_recordings_sql(cleaning.TRIM_SAMPLES_SQL), ["comparison", "pair_no"]),
    (analyses.cohort_sizes, cohorts.cohort_counts_sql(cleaning.TRIM_SAMPLES_SQL), ["comparison"]),
    (checks.signal_summary, quality.signal_summary_sql(cleaning.DROP_INCOMPLETE_SQL), ["recording", "axis"]),
    (checks.sampling_rate_check, quality.sampling_rate_check_sql(cleaning.NUMBER_SAMPLES_SQL), ["recording"]),
    (checks.time_gaps, quality.time_gaps_sql(cleaning.NUMBER_SAMPLES_SQL), ["recording", "sample_no"]),
    (analyses.excerpt_rows, analyses.EXCERPT_SQL, ["recording", "idx"]),
    (analyses.axis_signals, analyses.AXIS_SIGNALS_SQL, ["recording", "axis", "pos"]),
    (checks.recording_catalog, checks.RECORDING_CATALOG_SQL, ["recording"]),
    (analyses.activity_labels, cohorts.activity_labels_sql(cleaning.TRIM_SAMPLES_SQL), ["recording", "activity"]),
    (analyses.side_labels, cohorts.side_labels_sql(cleaning.TRIM_SAMPLES_SQL), ["recording", "side"]),
    (analyses.pairing_diff, cohorts.pairing_diff_sql(cleaning.TRIM_SAMPLES_SQL), ["pair_id"]),
    (analyses.validate_given_pairs, cohorts.validate_given_pairs_sql(cleaning.TRIM_SAMPLES_SQL), ["pair_id"]),
    (streams.stream_file_progress, streams.FILE_PROGRESS_SQL, ["file_path"]),
    (streams.stream_arrival_counts, streams.ARRIVAL_COUNTS_SQL, ["window_start"]),
]


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, tables, job, sql, key):
    base = str(data_dir / tables)
    assert_same_rows(spark_rows(job(spark, base)), duckdb_rows(base, sql), key)
