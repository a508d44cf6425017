"""Streaming and resumable jobs over arriving sample lines and chunks.

Each job reads its source folder as a file stream (new Parquet files are new
arrivals), keeps its state in partitioned tables, and records progress in a checkpoint, so a stopped job resumes where it
committed and a replayed micro-batch changes nothing.  The (spark,
tables_dir) functions run the stream until the available files are consumed
and return the final table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupStateTimeout

import stridelab.functions.sessions as _sessions

from stridelab.config import AXES, DEFAULT, GaitParams
from stridelab.functions.names import recording_name
from stridelab.functions.sessions import merge_sessions
from stridelab.operators import cohorts, signals, significance
from stridelab.operators.cleaning import line_set, line_words, quarantine_incomplete
from stridelab.plans.jobs import report_file
from stridelab.sources.storage import job_dir, replace_table
from stridelab.sources.tables import CHUNKS_SCHEMA, FILES_SCHEMA, SAMPLES_SCHEMA, Tables
from stridelab.streaming.state import LineStore, PartitionedTable, part_of, path_exists, remove_own_folder

# The session merge runs inside Spark tasks; ship it with them.
cloudpickle.register_pickle_by_value(_sessions)


def read_stream(spark: SparkSession, folder: str, name_glob: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files, or tables of several files, in
    ``folder`` whose name matches ``name_glob``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{name_glob}")


def _root(spark: SparkSession, job: str, source: str) -> str:
    return job_dir(spark, job, source)


def run_to_end(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
               mode: str = "update") -> None:
    """Process every available file through ``batch_fn`` and stop."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(batch_fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


class Upserts:
    """foreachBatch sink replacing rows by key in a partitioned table."""

    def __init__(self, table: PartitionedTable, keys: list[str], part_keys: list[str]):
        self.table = table
        self.keys = keys
        self.part_keys = part_keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("part", part_of(*[F.col(c) for c in self.part_keys]))
        touched = rows.select(*self.keys, "part").distinct()
        self.table.merge_groups(rows, touched, self.keys)


class Appends:
    """foreachBatch sink adding what ``count`` makes of each batch alone."""

    def __init__(self, table: PartitionedTable, count: Callable[[DataFrame], DataFrame], part_keys: list[str]):
        self.table = table
        self.count = count
        self.part_keys = part_keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self.count(batch).withColumn("part", part_of(*self.part_keys)), batch_id)


def _sample_stream(spark: SparkSession, folder: str, name_glob: str, files_per_batch):
    return read_stream(spark, folder, name_glob, SAMPLES_SCHEMA, files_per_batch)


# -- current lines: ingest, quarantine ------------------------------------------

def divert_incomplete(store: LineStore, quarantine: PartitionedTable, touched: DataFrame) -> None:
    """Bring the quarantine table up to date for the touched recordings."""
    lines = store.gaps(touched)
    if lines is not None:
        rows = quarantine_incomplete(lines).withColumn("part", part_of("recording"))
        quarantine.merge_groups(rows, touched, ["recording"])


def stream_ingest(spark: SparkSession, folder: str, root: str, name_glob: str = "*.parquet",
                  files_per_batch: int | None = None,
                  on_batch: Callable[[LineStore, DataFrame, int], None] | None = None) -> LineStore:
    """Merge arriving lines into the current-lines store under ``root``.

    Late and resent lines are merged whenever they arrive; nothing is dropped
    for lateness.  The quarantine table is brought up to date for the touched
    recordings after every batch.
    """
    store = LineStore(spark, root)
    quarantine = PartitionedTable(spark, f"{root}/quarantine")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        touched = store.apply(batch)
        divert_incomplete(store, quarantine, touched)
        if on_batch is not None:
            on_batch(store, touched, batch_id)

    run_to_end(_sample_stream(spark, folder, name_glob, files_per_batch), f"{root}/checkpoint", batch_fn)
    return store


def _quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    table = PartitionedTable(spark, f"{root}/quarantine").read()
    if table is None:
        return spark.createDataFrame(
            [], "recording string, file_path string, line_no long, missing array<string>, all_empty boolean")
    return table.select("recording", "file_path", "line_no", "missing", "all_empty")


SAMPLES_GLOB = "accel_samples*.parquet"
CHUNKS_GLOB = "upload_chunks*.parquet"


def stream_ingest_samples(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean numbered samples maintained from the stream of arriving lines."""
    root = _root(spark, "stream_ingest_samples", tables_dir)
    return stream_ingest(spark, tables_dir, root, SAMPLES_GLOB, files_per_batch).samples()


def stream_quarantine(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Incomplete current lines, kept up to date as lines arrive."""
    root = _root(spark, "stream_quarantine", tables_dir)
    stream_ingest(spark, tables_dir, root, SAMPLES_GLOB, files_per_batch)
    return _quarantine_table(spark, root)


# -- per-recording recomputation for touched recordings --------------------------

def touched_moments(store: LineStore, touched: DataFrame, cutoffs: DataFrame,
                    params: GaitParams = DEFAULT) -> DataFrame:
    """Per-signal moments of the touched recordings only."""
    trimmed = store.samples(touched, keep=(params.lo, params.hi))
    filtered = signals.lowpass_recordings(trimmed, cutoffs, params)
    moments = signals.signal_moments(signals.segment_variance(signals.segment_samples(filtered, params.segment_size)))
    return moments.withColumn("part", part_of(F.col("recording")))


def report_from_moments(moments: DataFrame, comparisons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs re-formed from the recordings present, their tests and the report."""
    recordings = moments.select("recording").distinct()
    pairs = cohorts.pair_recordings(cohorts.recording_cohorts(recordings), comparisons)
    tests = significance.two_sample_ttest(pairs, moments.drop("part"))
    return tests, significance.pvalue_report(tests)


def stream_live_segment_variance(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, size: int = 150) -> DataFrame:
    """Raw variance per segment of every recording as lines arrive (no trim,
    no filter); a late line rewrites only its recording's segments."""
    root = _root(spark, "stream_live_segment_variance", tables_dir)
    table = PartitionedTable(spark, f"{root}/segments")

    def on_batch(store: LineStore, touched: DataFrame, batch_id: int) -> None:
        samples = store.samples(touched)
        pairs = ", ".join(f"'{a}', `{a}`" for a in AXES)
        long = samples.select("recording", "sample_no", F.expr(f"stack(3, {pairs}) as (axis, value)"))
        seg = (long.withColumn("segment", F.floor((F.col("sample_no") - 1) / F.lit(size)).cast("long"))
               .groupBy("recording", "axis", "segment")
               .agg(F.count(F.lit(1)).alias("n"), F.var_samp("value").alias("variance"))
               .withColumn("part", part_of(F.col("recording"))))
        table.merge_groups(seg, touched, ["recording"])

    stream_ingest(spark, tables_dir, root, SAMPLES_GLOB, files_per_batch, on_batch=on_batch)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "recording string, axis string, segment long, n long, variance double")
    return out.select("recording", "axis", "segment", "n", "variance")


def stream_pvalue_updates(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-pair p-values re-emitted whenever a batch changes a recording of
    the pair: one row per batch, pair and axis, with the batch id."""
    root = _root(spark, "stream_pvalue_updates", tables_dir)
    tables = Tables(spark, tables_dir)
    moments_table = PartitionedTable(spark, f"{root}/moments")
    updates_path = f"{root}/updates"

    def on_batch(store: LineStore, touched: DataFrame, batch_id: int) -> None:
        moments_table.merge_groups(touched_moments(store, touched, tables.cutoffs), touched, ["recording"])
        moments = moments_table.read()
        if moments is None:
            return
        tests, _ = report_from_moments(moments, tables.comparisons)
        tests = replace_table(tests.select(*significance.TTEST_COLUMNS), f"{root}/tests/{batch_id}")
        before = f"{root}/tests/{batch_id - 1}"
        changed = tests.subtract(spark.read.parquet(before)) if path_exists(spark, before) else tests
        (changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}"))

    stream_ingest(spark, tables_dir, root, SAMPLES_GLOB, files_per_batch, on_batch=on_batch)
    if not path_exists(spark, updates_path):
        return spark.createDataFrame([], significance_schema())
    return spark.read.parquet(updates_path).select("batch_id", *significance.TTEST_COLUMNS)


def significance_schema() -> str:
    return ("batch_id long, comparison string, pair_no long, axis string, a_recording string, "
            "b_recording string, n_a long, n_b long, dof long, mean_a double, mean_b double, "
            "t_stat double, p_value double")


# -- counts of each batch, merged in a table -----------------------------------------

def _merged(keys: list[str], **values) -> Callable[[DataFrame], DataFrame]:
    """Merge the counts of several batches by key."""
    return lambda rows: rows.groupBy(*keys, "part").agg(*[merge(c).alias(c) for c, merge in values.items()])


def stream_arrival_counts(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly arrival volume: rows, distinct chunks and distinct files.

    Each batch adds one small row per (hour, chunk); the final counts are a
    batch aggregation over that table.
    """
    root = _root(spark, "stream_arrival_counts", tables_dir)
    keys = ["window_start", "window_end", "chunk_id", "file_path"]

    def count(batch: DataFrame) -> DataFrame:
        hour = F.window("received_at", "1 hour")
        return (batch.select(hour["start"].alias("window_start"), hour["end"].alias("window_end"), "chunk_id", "file_path")
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))

    table = PartitionedTable(spark, f"{root}/per_chunk", _merged(keys, rows=F.sum))
    src = _sample_stream(spark, tables_dir, SAMPLES_GLOB, files_per_batch)
    run_to_end(src, f"{root}/checkpoint", Appends(table, count, ["chunk_id"]), mode="append")
    rows = table.read()
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, rows long, chunks long, files long")
    return rows.groupBy("window_start", "window_end").agg(
        F.sum("rows").cast("long").alias("rows"), F.countDistinct("chunk_id").alias("chunks"),
        F.countDistinct("file_path").alias("files"))


def _bitmap_bucket():
    """Bucket of 32,768 consecutive line numbers."""
    return F.expr("bitmap_bucket_number(line_no)")


def _line_bitmap():
    """Exact, mergeable set of the line numbers within a bucket."""
    return F.expr("bitmap_construct_agg(bitmap_bit_position(line_no))")


def stream_file_progress(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-file upload progress; distinct lines are counted exactly with
    mergeable line bitmaps kept per (file, 32,768-line bucket)."""
    root = _root(spark, "stream_file_progress", tables_dir)
    table = PartitionedTable(spark, f"{root}/per_bucket", _merged(
        ["file_path", "bucket"], rows=F.sum, bitmap=F.bitmap_or_agg, max_line=F.max, first_received=F.min, last_received=F.max))

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("file_path", _bitmap_bucket().alias("bucket")).agg(
            F.count(F.lit(1)).alias("rows"), _line_bitmap().alias("bitmap"), F.max("line_no").alias("max_line"),
            F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))

    src = _sample_stream(spark, tables_dir, SAMPLES_GLOB, files_per_batch)
    run_to_end(src, f"{root}/checkpoint", Appends(table, count, ["file_path"]), mode="append")
    rows = table.read()
    if rows is None:
        return spark.createDataFrame([], "file_path string, rows long, lines long, max_line long, "
                                         "first_received timestamp, last_received timestamp")
    return rows.groupBy("file_path").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.expr("bitmap_count(bitmap)")).cast("long").alias("lines"),
        F.max("max_line").alias("max_line"), F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"))


def stream_chunk_checks(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Chunk checks from two streams: lines per chunk (exact distinct counts
    via line bitmaps) and the chunk declarations."""
    root = _root(spark, "stream_chunk_checks", tables_dir)
    lines = PartitionedTable(spark, f"{root}/lines", _merged(["chunk_id", "bucket"], rows=F.sum, bitmap=F.bitmap_or_agg))

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy("chunk_id", _bitmap_bucket().alias("bucket")).agg(
            F.count(F.lit(1)).alias("rows"), _line_bitmap().alias("bitmap"))

    src = _sample_stream(spark, tables_dir, SAMPLES_GLOB, files_per_batch)
    run_to_end(src, f"{root}/checkpoint_lines", Appends(lines, count, ["chunk_id"]), mode="append")
    declared = PartitionedTable(spark, f"{root}/chunks")
    chunk_src = read_stream(spark, tables_dir, CHUNKS_GLOB, CHUNKS_SCHEMA, files_per_batch)
    run_to_end(chunk_src, f"{root}/checkpoint_chunks", Appends(declared, lambda batch: batch, ["chunk_id"]), mode="append")
    chunks = declared.read()
    if chunks is None:
        return spark.createDataFrame([], "chunk_id long, file_path string, line_count long, rows long, "
                                         "distinct_lines long, doubled long, truncated boolean, resend boolean")
    counts = lines.read()
    if counts is None:
        counts = spark.createDataFrame([], "chunk_id long, bucket long, rows long, bitmap binary")
    per_chunk = counts.groupBy("chunk_id").agg(
        F.sum("rows").alias("rows"), F.sum(F.expr("bitmap_count(bitmap)")).alias("distinct_lines"))
    first = Window.partitionBy("file_path", "first_line").orderBy("received_at", "chunk_id")
    out = chunks.withColumn("resend", F.row_number().over(first) > 1).join(per_chunk, "chunk_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    return out.select("chunk_id", "file_path", "line_count", rows.alias("rows"), distinct.alias("distinct_lines"),
                      (rows - distinct).alias("doubled"), (distinct < F.col("line_count")).alias("truncated"),
                      "resend")


SESSION_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("chunks", T.LongType()),
    T.StructField("lines", T.LongType()),
])
_SESSION_STATE = "starts array<long>, ends array<long>, chunks array<long>, lines array<long>"


def upload_sessions(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, gap_minutes: float = 30.0) -> DataFrame:
    """Per file, chunk arrivals grouped into sessions split by quiet gaps
    longer than ``gap_minutes``.  A stateful operator keeps each file's
    sessions (not its chunks); late chunks merge into or bridge sessions."""
    root = _root(spark, "upload_sessions", tables_dir)
    gap_us = int(gap_minutes * 60 * 1_000_000)
    src = read_stream(spark, tables_dir, CHUNKS_GLOB, CHUNKS_SCHEMA, files_per_batch)
    events = src.select("file_path", F.unix_micros("received_at").alias("t"),
                        F.coalesce(F.col("line_count"), F.lit(0)).alias("n"))

    def update(key, batches, state):
        items = []
        if state.exists:
            s, e, c, n = state.get
            items = list(zip(s, e, c, n))
        for pdf in batches:
            items += [(int(t), int(t), 1, int(n)) for t, n in zip(pdf["t"], pdf["n"])]
        merged = merge_sessions(items, gap_us)
        state.update(tuple(list(col) for col in zip(*merged)))
        yield pd.DataFrame({
            "file_path": [key[0]] * len(merged),
            "session_start": pd.to_datetime([m[0] for m in merged], unit="us", utc=True),
            "session_end": pd.to_datetime([m[1] for m in merged], unit="us", utc=True),
            "chunks": [m[2] for m in merged],
            "lines": [m[3] for m in merged],
        })

    sessions = events.groupBy("file_path").applyInPandasWithState(
        update, SESSION_SCHEMA, _SESSION_STATE, "update", GroupStateTimeout.NoTimeout)
    table = PartitionedTable(spark, f"{root}/sessions")
    run_to_end(sessions, f"{root}/checkpoint", Upserts(table, ["file_path"], ["file_path"]))
    out = table.read()
    if out is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return out.select(*[f.name for f in SESSION_SCHEMA.fields])


def stream_event_time_windows(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, watermark: str = "10 minutes") -> DataFrame:
    """Samples per minute of recording time (file start + clock), windows
    closed by a watermark; lines arriving after their window closed are
    dropped, which is the point of the query.  A line that is loaded or sent
    again counts once."""
    root = _root(spark, "stream_event_time_windows", tables_dir)
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{tables_dir}/recording_files.parquet").select(
        "file_path", "started_at")
    src = _sample_stream(spark, tables_dir, SAMPLES_GLOB, files_per_batch)
    timed = (src.join(files, "file_path")
             .where((F.abs("time") < F.lit(float("inf"))) & F.col("started_at").isNotNull())
             .withColumn("event_time", F.timestamp_micros(
                 F.unix_micros("started_at") + (F.col("time") * F.lit(1e6)).cast("long"))))
    # The lines of a minute are the bits of one number for every 64 of them, so
    # that lines sent again change nothing and the state stays small.
    lines = (timed.withWatermark("event_time", watermark)
             .groupBy("file_path", F.window("event_time", "1 minute").alias("w"), line_words().alias("word"))
             .agg(F.bit_count(line_set()).alias("samples")))
    counts = (lines.groupBy(recording_name("file_path").alias("recording"), "w")
              .agg(F.sum("samples").alias("samples"))
              .select("recording", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "samples"))
    out_path = f"{root}/windows"
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("recording string, window_start timestamp, window_end timestamp, samples long").parquet(out_path)


# -- resumable runs over chunks in arrival order ------------------------------------

def run_cuts(chunks: DataFrame, runs: int) -> list[int]:
    """Arrival-time cut points (microseconds) splitting the chunks into about
    ``runs`` runs of similar size, from a mergeable quantile sketch rather
    than a global sort; the last cut is the latest arrival."""
    qs = [i / runs for i in range(1, runs)]
    row = chunks.agg(F.percentile_approx(F.unix_micros("received_at"), qs, 10000).alias("q"),
                     F.max(F.unix_micros("received_at")).alias("last")).first()
    if row["last"] is None:
        return []
    return sorted(set([int(v) for v in (row["q"] or [])] + [int(row["last"])]))


def incremental_runs(spark: SparkSession, tables_dir: str, root: str, runs: int = 4,
                     max_runs: int | None = None,
                     on_run: Callable[[LineStore, DataFrame, int], None] | None = None) -> LineStore:
    """Apply the received chunks run by run, in arrival order.

    Run r takes the pending chunks received up to the r-th cut point.  The
    run's chunk ids are written before it is applied and appended to
    ``root``/commits after it; a restarted job skips committed chunks, so no
    chunk is applied twice, and merging keeps the latest version of each
    line whatever the order.  ``max_runs`` stops early (None: run to the
    end).
    """
    tables = Tables(spark, tables_dir)
    store = LineStore(spark, root)
    commits_path = f"{root}/commits"
    chunks = tables.samples.groupBy("chunk_id").agg(F.min("received_at").alias("received_at"))
    quarantine = PartitionedTable(spark, f"{root}/quarantine")
    done = 0
    for cut in run_cuts(chunks, runs):
        if max_runs is not None and done >= max_runs:
            break
        pending = chunks.where(F.unix_micros("received_at") <= F.lit(cut))
        if path_exists(spark, commits_path):
            pending = pending.join(spark.read.parquet(commits_path), "chunk_id", "left_anti")
        # The run's chunk list is written once, so the run reads a fixed
        # set even if it is recomputed after a lost executor.
        run_path = f"{root}/_runs/{uuid.uuid4().hex}"
        pending.select("chunk_id").write.parquet(run_path)
        batch_chunks = spark.read.parquet(run_path)
        if batch_chunks.isEmpty():
            remove_own_folder(spark, run_path)
            continue
        lines = tables.samples.join(batch_chunks, "chunk_id", "left_semi")
        touched = store.apply(lines)
        divert_incomplete(store, quarantine, touched)
        if on_run is not None:
            on_run(store, touched, done)
        batch_chunks.write.mode("append").parquet(commits_path)
        remove_own_folder(spark, run_path)
        done += 1
    return store


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples table kept current chunk run by chunk run; resumes after a
    stop from the last committed run."""
    root = _root(spark, "incremental_ingest", tables_dir)
    return incremental_runs(spark, tables_dir, root).samples()


def incremental_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P-value report refreshed after each run of new chunks.

    Per-signal moments are kept between runs and recomputed only for the
    recordings a run touched; pairs are re-formed every run and the report
    file is rewritten.
    """
    root = _root(spark, "incremental_report", tables_dir)
    tables = Tables(spark, tables_dir)
    moments_table = PartitionedTable(spark, f"{root}/moments")

    def on_run(store: LineStore, touched: DataFrame, run: int) -> None:
        moments_table.merge_groups(touched_moments(store, touched, tables.cutoffs), touched, ["recording"])
        moments = moments_table.read()
        if moments is not None:
            _, report = report_from_moments(moments, tables.comparisons)
            report_file(report, f"{root}/p-values.csv")

    incremental_runs(spark, tables_dir, root, on_run=on_run)
    moments = moments_table.read()
    if moments is None:
        return significance.pvalue_report(spark.createDataFrame([], significance_schema()).drop("batch_id"))
    return report_from_moments(moments, tables.comparisons)[1]


# SQL (DuckDB dialect) stating the final results of the per-file progress
# and hourly arrival streams over the whole table; the tests compare the
# streams with them.
FILE_PROGRESS_SQL = """
SELECT file_path, count(*) AS rows, count(DISTINCT line_no) AS lines, max(line_no) AS max_line,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM accel_samples GROUP BY file_path
"""

ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT chunk_id) AS chunks, count(DISTINCT file_path) AS files
FROM accel_samples GROUP BY 1, 2
"""
