"""Streaming and resumable jobs against their batch counterparts.

The source tables are cut into several files (in stored, that is arrival,
order) so that every stream runs over several micro-batches.
"""

from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stridelab.functions.sessions import merge_sessions
from stridelab.plans import analyses, checks
from stridelab.sources.storage import job_dir
from stridelab.streaming import jobs as streams
from stridelab.streaming.state import LineStore, PartitionedTable, latest_lines
from tests.helpers import assert_same_rows, spark_rows

QUARANTINE = ("recording", "file_path", "line_no", "missing", "all_empty")
STATIC = ("recording_files", "comparisons", "axis_cutoffs", "recording_pairs")


@pytest.fixture(scope="module")
def split_dir(data_dir, tmp_path_factory) -> str:
    src = data_dir / "odd"
    out = tmp_path_factory.mktemp("split")
    samples = pq.read_table(src / "accel_samples.parquet")
    step = -(-samples.num_rows // 5)
    for i in range(5):
        pq.write_table(samples.slice(i * step, step), out / f"accel_samples-{i:03d}.parquet")
    chunks = pq.read_table(src / "upload_chunks.parquet")
    step = -(-chunks.num_rows // 3)
    for i in range(3):
        pq.write_table(chunks.slice(i * step, step), out / f"upload_chunks-{i:03d}.parquet")
    for t in STATIC:
        shutil.copy(src / f"{t}.parquet", Path(out) / f"{t}.parquet")
    # Batch counterparts read the whole tables from the same folder.
    whole = Path(out) / "whole"
    whole.mkdir()
    shutil.copy(src / "accel_samples.parquet", whole / "accel_samples.parquet")
    shutil.copy(src / "upload_chunks.parquet", whole / "upload_chunks.parquet")
    for t in STATIC:
        shutil.copy(src / f"{t}.parquet", whole / f"{t}.parquet")
    return str(out)


def test_stream_ingest_equals_numbering(spark, split_dir):
    got = streams.stream_ingest_samples(spark, split_dir, 1)
    want = analyses.numbered_samples(spark, f"{split_dir}/whole")
    assert_same_rows(spark_rows(got), spark_rows(want), ["recording", "sample_no"])
    again = streams.stream_ingest_samples(spark, split_dir, 1)
    assert_same_rows(spark_rows(again), spark_rows(want), ["recording", "sample_no"])


def test_tables_of_several_files(spark, split_dir, scratch_dir):
    """The same tables as folders of part files, read in one batch."""
    for table in ("accel_samples", "upload_chunks"):
        Path(f"{scratch_dir}/{table}.parquet").mkdir()
        for part in Path(split_dir).glob(f"{table}-*.parquet"):
            shutil.copy(part, f"{scratch_dir}/{table}.parquet/{part.name}")
    want = analyses.numbered_samples(spark, f"{split_dir}/whole")
    assert_same_rows(spark_rows(streams.stream_ingest_samples(spark, scratch_dir)), spark_rows(want),
                     ["recording", "sample_no"])
    want = checks.chunk_completeness(spark, f"{split_dir}/whole")
    assert_same_rows(spark_rows(streams.stream_chunk_checks(spark, scratch_dir)), spark_rows(want), ["chunk_id"])


def test_stream_quarantine(spark, split_dir):
    got = streams.stream_quarantine(spark, split_dir, 1)
    want = analyses.incomplete_lines(spark, f"{split_dir}/whole")
    assert_same_rows(spark_rows(got), spark_rows(want), ["file_path", "line_no"])


def test_stream_chunk_checks(spark, split_dir):
    got = streams.stream_chunk_checks(spark, split_dir, 1)
    want = checks.chunk_completeness(spark, f"{split_dir}/whole")
    assert_same_rows(spark_rows(got), spark_rows(want), ["chunk_id"])


def test_stream_file_progress(spark, split_dir):
    got = streams.stream_file_progress(spark, split_dir, 1)
    s = spark.read.parquet(f"{split_dir}/whole/accel_samples.parquet")
    want = s.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("line_no").alias("lines"),
        F.max("line_no").alias("max_line"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    assert_same_rows(spark_rows(got), spark_rows(want), ["file_path"])


def test_stream_arrival_counts(spark, split_dir):
    got = streams.stream_arrival_counts(spark, split_dir, 1)
    s = spark.read.parquet(f"{split_dir}/whole/accel_samples.parquet")
    want = (s.groupBy(F.window("received_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("chunk_id").alias("chunks"),
                 F.countDistinct("file_path").alias("files"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rows", "chunks", "files"))
    assert_same_rows(spark_rows(got), spark_rows(want), ["window_start"])


def test_stream_live_segment_variance(spark, split_dir):
    got = streams.stream_live_segment_variance(spark, split_dir, 1)
    n = analyses.numbered_samples(spark, f"{split_dir}/whole")
    long = n.selectExpr("recording", "sample_no", "stack(3, 'ax', ax, 'ay', ay, 'az', az) as (axis, value)")
    want = (long.withColumn("segment", F.floor((F.col("sample_no") - 1) / 150).cast("long"))
            .groupBy("recording", "axis", "segment")
            .agg(F.count(F.lit(1)).alias("n"), F.var_samp("value").alias("variance")))
    assert_same_rows(spark_rows(got), spark_rows(want), ["recording", "axis", "segment"])


def test_many_tasks_share_a_part(spark, scratch_dir):
    """With many shuffle partitions, the files of one part are merged by several tasks."""
    lines = spark.range(4000).selectExpr(
        "concat('u/', id % 40, '/a.csv') as file_path", "1L as chunk_id", "id div 40 as line_no", "1D as time",
        "1D as ax", "1D as ay", "1D as az", "1D as atotal", "timestamp'2026-01-01' as received_at")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        merged = latest_lines(lines.union(lines).withColumns({"part": F.lit(3), "_blk": F.lit(0).cast("long")}))
        tasks = [r["count"] for r in merged.groupBy(F.spark_partition_id().alias("task")).count().collect()]
        store = LineStore(spark, scratch_dir)
        store.apply(lines)
        store.apply(lines)
        numbers = store.samples().agg(F.count_distinct("sample_no"), F.max("sample_no")).first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 4000 and max(tasks) < 2000
    assert tuple(numbers) == (4000, 4000)


def test_upload_sessions_brute_force(spark, split_dir):
    got = spark_rows(streams.upload_sessions(spark, split_dir, 1))
    chunks = pd.read_parquet(f"{split_dir}/whole/upload_chunks.parquet")
    want = []
    gap = 30 * 60 * 1_000_000
    for path, g in chunks.groupby("file_path"):
        g = g.sort_values("received_at")
        times = [int(t.value // 1000) for t in g["received_at"]]
        lines = [int(x) for x in g["line_count"].fillna(0)]
        start, prev, count, total = times[0], times[0], 0, 0
        for t, n in zip(times, lines):
            if t - prev > gap:
                want.append({"file_path": path, "session_start": start, "session_end": prev,
                             "chunks": count, "lines": total})
                start, count, total = t, 0, 0
            prev, count, total = t, count + 1, total + n
        want.append({"file_path": path, "session_start": start, "session_end": prev,
                     "chunks": count, "lines": total})
    assert_same_rows(got, want, ["file_path", "session_start"])


def test_merge_sessions_bridging():
    gap = 10
    # Points 0 and 18 are apart; a late point at 9 bridges them.
    assert merge_sessions([(0, 0, 1, 1), (18, 18, 1, 1)], gap) == [(0, 0, 1, 1), (18, 18, 1, 1)]
    assert merge_sessions([(0, 0, 1, 1), (18, 18, 1, 1), (9, 9, 1, 1)], gap) == [(0, 18, 3, 3)]
    assert merge_sessions([(0, 0, 1, 1), (10, 10, 1, 1)], gap) == [(0, 10, 2, 2)]


def test_incremental_ingest_and_report(spark, split_dir):
    whole = f"{split_dir}/whole"
    got = streams.incremental_ingest(spark, whole)
    assert_same_rows(spark_rows(got), spark_rows(analyses.numbered_samples(spark, whole)), ["recording", "sample_no"])
    report = streams.incremental_report(spark, whole)
    assert_same_rows(spark_rows(report), spark_rows(analyses.pvalue_report(spark, whole)), ["pair_no"],
                     rel=1e-9, abs_=1e-12)


def test_incremental_resume_after_stop(spark, split_dir, scratch_dir):
    """Stop after two runs, resume: the same table as one uninterrupted pass."""
    whole = f"{split_dir}/whole"
    root = f"{scratch_dir}/resume"
    streams.incremental_runs(spark, whole, root, runs=5, max_runs=2)
    store = streams.incremental_runs(spark, whole, root, runs=5)
    assert_same_rows(spark_rows(PartitionedTable(spark, f"{root}/quarantine").read()
                                .select(*QUARANTINE)),
                     spark_rows(analyses.incomplete_lines(spark, whole)), ["file_path", "line_no"])
    committed = spark.read.parquet(f"{root}/commits")
    assert committed.count() == committed.distinct().count() == spark.read.parquet(
        f"{whole}/accel_samples.parquet").select("chunk_id").distinct().count()
    assert_same_rows(spark_rows(store.samples()), spark_rows(analyses.numbered_samples(spark, whole)),
                     ["recording", "sample_no"])


def test_a_stop_in_the_middle_of_a_change_loses_nothing(spark, split_dir, scratch_dir, monkeypatch):
    """Stop each kind of change after its rows are written, before they count."""
    whole, root = f"{split_dir}/whole", f"{scratch_dir}/stopped"
    streams.incremental_runs(spark, whole, root, runs=4, max_runs=1)
    before = spark_rows(LineStore(spark, root).samples())
    commit = PartitionedTable._commit
    for broken in ("lines", "quarantine"):
        def stop(table, number, state, broken=broken):
            if table.path.endswith(broken):
                raise KeyboardInterrupt
            commit(table, number, state)

        monkeypatch.setattr(PartitionedTable, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            streams.incremental_runs(spark, whole, root, runs=4)
        if broken == "lines":
            assert_same_rows(spark_rows(LineStore(spark, root).samples()), before, ["recording", "sample_no"])
    monkeypatch.setattr(PartitionedTable, "_commit", commit)
    store = streams.incremental_runs(spark, whole, root, runs=4)
    assert_same_rows(spark_rows(store.samples()), spark_rows(analyses.numbered_samples(spark, whole)),
                     ["recording", "sample_no"])
    assert_same_rows(spark_rows(PartitionedTable(spark, f"{root}/quarantine").read().select(*QUARANTINE)),
                     spark_rows(analyses.incomplete_lines(spark, whole)), ["file_path", "line_no"])


def test_appended_batches_count_once_and_are_merged(spark, scratch_dir):
    add = lambda rows: rows.groupBy("k", "part").agg(F.sum("n").alias("n"))
    table = PartitionedTable(spark, f"{scratch_dir}/counts", add)
    for batch in range(20):
        rows = spark.createDataFrame([("a", batch % 2, 1), ("b", 0, batch)], "k string, part int, n long")
        table.append(rows, batch)
        table.append(rows, batch)  # sent again
    assert {(r.k, r.part, r.n) for r in table.read().collect()} == {("a", 0, 10), ("a", 1, 10), ("b", 0, 190)}
    assert max(map(len, table._state()[1]["parts"].values())) < 8
    assert [r.n for r in table.read([1]).collect()] == [10]


def test_latest_pair_updates_are_the_tests_of_all_lines(spark, split_dir):
    key = ["comparison", "pair_no", "axis"]
    latest = {}
    for row in sorted(spark_rows(streams.stream_pvalue_updates(spark, split_dir, 1)), key=lambda r: r["batch_id"]):
        latest[tuple(row[k] for k in key)] = {k: v for k, v in row.items() if k != "batch_id"}
    want = spark_rows(analyses.pair_tests(spark, f"{split_dir}/whole"))
    assert_same_rows(list(latest.values()), want, key, rel=1e-8)


def test_minutes_of_recording_time(spark, split_dir):
    """All lines in one batch: none is late, and the watermark closes all
    windows but those of the last ten minutes."""
    samples = pd.read_parquet(f"{split_dir}/whole/accel_samples.parquet")
    files = pd.read_parquet(f"{split_dir}/whole/recording_files.parquet")
    lines = samples.merge(files[["file_path", "started_at"]], on="file_path").dropna(subset=["time", "started_at"])
    lines["at"] = lines["started_at"] + pd.to_timedelta((lines["time"] * 1e6).astype("int64"), unit="us")
    lines = lines.drop_duplicates(["file_path", "line_no", "at"])
    lines["minute"] = lines["at"].dt.floor("min")
    lines["recording"] = lines["file_path"].str.replace(r".*/", "", regex=True).str.replace(r"\.[^.]*$", "", regex=True)
    closed = lines[lines["minute"] + pd.Timedelta("1min") <= lines["at"].max() - pd.Timedelta("10min")]
    want = {(r, m.value // 1000): n for (r, m), n in closed.groupby(["recording", "minute"]).size().items()}
    got = {(r["recording"], r["window_start"]): r["samples"]
           for r in spark_rows(streams.stream_event_time_windows(spark, f"{split_dir}/whole"))}
    assert want and got == want


def test_open_minutes_keep_little_state(spark, scratch_dir):
    """Lines sent twice count once, and open windows don't keep every line.
    The recordings are made up for the test."""
    def lines(path, seconds):
        return spark.range(1, seconds * 100 + 1).select(
            F.lit(path).alias("file_path"), F.explode(F.expr("array(1L, 2L)")).alias("chunk_id"),
            F.col("id").alias("line_no"), ((F.col("id") - 1) / 100).alias("time"),
            *[F.lit(0.5).alias(c) for c in ("ax", "ay", "az", "atotal")], F.lit("2026-01-05 12:00:00").cast("timestamp").alias("received_at"))

    lines("a/first.csv", 90).union(lines("a/last.csv", 60)).write.parquet(f"{scratch_dir}/accel_samples.parquet")
    (spark.createDataFrame([("a/first.csv", "2026-01-05 08:00:00"), ("a/last.csv", "2026-01-05 08:11:00")], "file_path string, at string")
     .select("file_path", F.col("at").cast("timestamp").alias("started_at")).write.parquet(f"{scratch_dir}/recording_files.parquet"))
    got = streams.stream_event_time_windows(spark, scratch_dir).collect()
    assert [(r.recording, r.samples) for r in got] == [("first", 6000)]
    place = f"{job_dir(spark, 'stream_event_time_windows', scratch_dir)}/checkpoint"
    kept = [spark.read.format("statestore").option("operatorId", i).load(place).count() for i in (0, 1)]
    assert 0 < sum(kept) < 500  # 9,000 lines
