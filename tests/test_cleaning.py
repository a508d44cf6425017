"""Cleaning and numbering against SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stridelab.operators import cleaning
from stridelab.plans.study import GaitStudy
from stridelab.sources.tables import Tables
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

TABLE_SETS = ["odd", "sf0.01"]


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("stage, sql, key", [
    ("current", cleaning.DEDUPE_SAMPLES_SQL, ["file_path", "line_no"]),
    ("complete", cleaning.DROP_INCOMPLETE_SQL, ["file_path", "line_no"]),
    ("quarantine", cleaning.QUARANTINE_INCOMPLETE_SQL, ["file_path", "line_no"]),
    ("numbered", cleaning.NUMBER_SAMPLES_SQL, ["recording", "sample_no"]),
    ("trimmed", cleaning.TRIM_SAMPLES_SQL, ["recording", "sample_no"]),
])
def test_stage_matches_sql(spark, data_dir, tables, stage, sql, key):
    base = str(data_dir / tables)
    got = spark_rows(getattr(GaitStudy(Tables(spark, base)), stage))
    want = duckdb_rows(base, sql)
    assert_same_rows(got, want, key)


def test_numbering_stitches_blocks(spark, data_dir):
    """Tiny blocks force many blocks per recording; numbers must not change."""
    base = str(data_dir / "odd")
    complete = GaitStudy(Tables(spark, base)).complete
    small = spark_rows(cleaning.number_rows(complete, block=7).select("recording", "sample_no", "file_path", "line_no"))
    want = duckdb_rows(base, "SELECT recording, sample_no, file_path, line_no FROM (" + cleaning.NUMBER_SAMPLES_SQL + ")")
    assert_same_rows(small, want, ["recording", "sample_no"])
    kept = spark_rows(cleaning.number_rows(complete, keep=(40, 90), block=5)
                      .select("recording", "sample_no", "file_path", "line_no"))
    want_kept = [r for r in want if 40 < r["sample_no"] < 90]
    assert_same_rows(kept, want_kept, ["recording", "sample_no"])


def test_versions_and_conflicts_on_made_up_lines(spark):
    # Made-up lines: a loader double, a resend with a changed value, a NaN
    # copy and a null copy of the same line.
    rows = [
        ("d/a.csv", 1, 1, 0.0, 1.0, 2.0, 3.0, None, "2026-01-01 00:00:00"),
        ("d/a.csv", 1, 1, 0.0, 1.0, 2.0, 3.0, None, "2026-01-01 00:00:00"),
        ("d/a.csv", 2, 1, 0.01, 1.0, 2.0, 3.0, None, "2026-01-01 00:00:00"),
        ("d/a.csv", 2, 5, 0.01, 1.5, 2.0, 3.0, None, "2026-01-02 00:00:00"),
        ("d/a.csv", 3, 1, 0.02, float("nan"), 2.0, 3.0, None, "2026-01-01 00:00:00"),
        ("d/a.csv", 3, 2, 0.02, float("nan"), 2.0, 3.0, None, "2026-01-01 00:00:00"),
        ("d/a.csv", 4, 1, 0.03, None, 2.0, 3.0, None, "2026-01-01 00:00:00"),
        ("d/a.csv", 4, 2, 0.03, 7.0, 2.0, 3.0, None, "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "file_path string, line_no long, chunk_id long, time double, ax double, "
                                     "ay double, az double, atotal double, ts string")
    df = df.withColumn("received_at", F.to_timestamp("ts")).drop("ts")
    out = {r["line_no"]: r for r in cleaning.dedupe_samples(df).collect()}
    assert out[1]["versions"] == 2 and not out[1]["conflicting"]
    assert out[2]["ax"] == 1.5 and out[2]["chunk_id"] == 5 and out[2]["conflicting"]
    assert out[3]["chunk_id"] == 2 and not out[3]["conflicting"]
    assert out[4]["conflicting"] and out[4]["ax"] == 7.0
    kept = {r["line_no"] for r in cleaning.drop_incomplete(cleaning.dedupe_samples(df)).collect()}
    assert kept == {1, 2, 4}


def test_whole_files_in_one_task(spark):
    """Dealt by file alone, the current lines of a file of several blocks stay together."""
    lines = spark.range(600).selectExpr(
        "concat('u/', id % 3, '.csv') as file_path", "1L as chunk_id", "id * 1000 as line_no", "1D as time",
        "1D as ax", "1D as ay", "1D as az", "1D as atotal", "timestamp'2026-01-01' as received_at")
    current = cleaning.dedupe_samples(lines.union(lines), deal=["file_path"])
    places = current.withColumn("task", F.spark_partition_id()).groupBy("file_path").agg(
        F.count_distinct("task").alias("tasks"), F.count("*").alias("lines"))
    assert [tuple(r) for r in places.orderBy("file_path").collect()] == [(f"u/{i}.csv", 1, 200) for i in range(3)]
