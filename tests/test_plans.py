"""How often lines are shuffled: what grows with the received lines."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stridelab.config import DEFAULT
from stridelab.operators import cleaning, quality
from stridelab.plans import analyses
from stridelab.plans.study import GaitStudy
from stridelab.sources.tables import Tables
from stridelab.streaming.jobs import touched_moments
from stridelab.streaming.state import LineStore, latest_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> Tables:
    return Tables(spark, str(data_dir / "odd"))


def test_written_lines_are_numbered_without_a_shuffle(tables):
    assert "hashpartitioning" not in plan(GaitStudy(tables).numbered)


def test_versions_are_merged_after_the_shuffle(tables):
    steps = plan(GaitStudy(tables).current)
    assert steps.count("hashpartitioning") == 1
    assert steps.index("partial_max") < steps.index("hashpartitioning")


def test_wide_rows_are_not_shuffled(spark, tables):
    steps = plan(analyses.axis_matrix(spark, tables.base_dir))
    assert steps.index("partial_pivotfirst") < steps.index("hashpartitioning")


def test_long_recordings_are_filtered_with_all_axes_at_once(tables):
    steps = plan(GaitStudy(tables, DEFAULT.with_(hi=None)).filtered)
    assert re.search(r"hashpartitioning\(recording#\d+, _chunk#", steps)


def test_lines_are_counted_without_a_row_for_each(tables):
    for counts in (quality.file_reconciliation(tables.samples, tables.files),
                   quality.shared_stem_recordings(tables.samples, tables.files)):
        assert not re.search(r"hashpartitioning\([^)]*line_no", plan(counts))


def test_line_numbers_around_zero_are_counted(spark):
    """Made-up line numbers, some of them received twice."""
    numbers = [-65, -1, 0, 0, 1, 63, 64, 64, 128]
    samples = spark.createDataFrame([("a.csv", n) for n in numbers], "file_path string, line_no long")
    files = spark.createDataFrame([("a.csv", 201)], "file_path string, line_count long")
    row = quality.file_reconciliation(samples, files).first()
    assert (row.received, row.max_line, row.missing) == (7, 128, 196)


def test_lines_of_one_batch_are_read_as_they_are(spark, tables, scratch_dir):
    store = LineStore(spark, scratch_dir)
    touched = store.apply(tables.samples)
    assert "hashpartitioning" not in plan(store.current_lines())
    assert "hashpartitioning" not in plan(store.gaps(touched))


def test_only_the_start_of_long_recordings_is_moved(spark, tables, scratch_dir):
    """Made-up recordings: one of two files with gaps, partly sent again."""
    def lines(path, chunk, first, last):
        value = F.when(F.col("id") % 10 > 0, F.lit(0.5))
        return spark.range(first, last + 1).select(
            F.lit(path).alias("file_path"), F.lit(chunk).cast("long").alias("chunk_id"), F.col("id").alias("line_no"),
            *[value.alias(c) for c in cleaning.MEASURES], F.timestamp_seconds(F.lit(chunk)).alias("received_at"))

    first = lines("a/long.csv", 1, 1, 3000).union(lines("b/long.csv", 2, 1, 50_000)).union(lines("short.csv", 3, 1, 900))
    again = lines("b/long.csv", 4, 1001, 2000)
    store = LineStore(spark, scratch_dir)
    for part in (first, again):
        touched = store.apply(part)
    kept = cleaning.first_lines(first.union(again), 4000)
    assert kept.where("file_path = 'short.csv'").count() == 900
    assert 4000 < kept.where("file_path = 'b/long.csv' OR file_path = 'a/long.csv'").count() < 8000
    want = [tuple(r) for r in cleaning.number_samples(cleaning.drop_incomplete(cleaning.dedupe_samples(first.union(again))), (400, 4001))
            .where("recording = 'long'").orderBy("sample_no").collect()]
    got = store.samples(touched, (400, 4001))
    assert [tuple(r) for r in got.orderBy("sample_no").collect()] == want and len(want) == 3600


def test_numbering_kept_lines_moves_them_once(spark, tables, scratch_dir):
    store = LineStore(spark, scratch_dir)
    store.apply(tables.samples.where("chunk_id % 2 = 0"))
    store.apply(tables.samples.where("chunk_id % 2 = 1"))
    steps = plan(store.samples())
    assert steps.count("hashpartitioning") == 1 and "atotal" not in steps[:steps.index("hashpartitioning")]


def test_kept_lines_know_their_place(spark, tables, scratch_dir):
    store = LineStore(spark, scratch_dir)
    touched = store.apply(tables.samples)
    assert "hashpartitioning" not in plan(store.samples(touched))


def test_lines_are_dealt_to_few_tasks_without_sorting(spark, tables):
    """With more, Spark sorts the lines in memory before it writes them."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    lines = tables.samples.withColumns({"part": F.hash("file_path"), "_blk": cleaning.line_block()})
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "600")
        steps = plan(latest_lines(lines))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", steps) == ["200"]


def test_gaps_are_found_without_moving_every_line(spark, scratch_dir):
    """Made-up lines, some sent again with other gaps."""
    def lines(chunk, first, last, gap):
        values = {c: F.when(F.col("line_no") % gap > i, F.lit(0.5)) for i, c in enumerate(("ax", "ay", "az"))}
        rest = {c: F.when(F.col("line_no") % (2 * gap) > 0, F.lit(0.5)) for c in ("time", "atotal")}
        return spark.range(first, last + 1).select(
            F.lit("u/a.csv").alias("file_path"), F.lit(chunk).cast("long").alias("chunk_id"), F.col("id").alias("line_no"),
            F.timestamp_seconds(F.lit(chunk)).alias("received_at")).withColumns(values | rest)

    parts = [lines(2, 1, 500, 7), lines(3, 300, 70_000, 50), lines(1, 1, 400, 3)]  # the last one is late
    store = LineStore(spark, scratch_dir)
    for part in parts:
        touched = store.apply(part)
    steps = plan(store.gaps(touched))
    assert "hashpartitioning" not in steps[steps.index("partial_bit_or"):]  # the steps before it
    rows = lambda found: sorted(map(tuple, found.collect()))
    current = cleaning.dedupe_samples(parts[0].union(parts[1]).union(parts[2]))
    want = rows(cleaning.quarantine_incomplete(current))
    assert rows(cleaning.quarantine_incomplete(store.gaps(touched))) == want and len(want) > 1000
    assert rows(store.samples()) == rows(cleaning.number_samples(cleaning.drop_incomplete(current)))


def test_axes_of_changed_recordings_are_filtered_together(spark, tables, scratch_dir):
    store = LineStore(spark, scratch_dir)
    steps = plan(touched_moments(store, store.apply(tables.samples), tables.cutoffs))
    assert not re.search(r"hashpartitioning\(recording#\d+, axis#\d+, _chunk#", steps)
