"""Checks of the upload area: headers, file listing against received lines,
chunks, clocks, duplicate uploads and per-recording summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.config import AXES, STANDARD_FIELDS
from stridelab.functions.names import header_names, recording_name
from stridelab.operators.cleaning import NUMBER_BLOCK, line_set, line_words
from stridelab.sources.storage import materialise


def _standard():
    """The usual field names as an array column."""
    return F.array(*[F.lit(f) for f in STANDARD_FIELDS])

_NEEDED = ("time", "ax", "ay", "az")


def header_check(files: DataFrame) -> DataFrame:
    """Classify each listed file's header: missing, standard, reordered,
    incomplete or extra."""
    names = F.when(F.col("header").isNotNull(), header_names("header"))
    out = files.select("file_path", names.alias("names"))
    n = F.col("names")
    has_all_needed = F.lit(True)
    for c in _NEEDED:
        has_all_needed = has_all_needed & F.array_contains(n, c)
    verdict = (F.when(n.isNull(), "missing")
               .when(n == _standard(), "standard")
               .when((F.size(n) == len(STANDARD_FIELDS)) & (F.array_sort(n) == F.array_sort(_standard())),
                     "reordered")
               .when(~has_all_needed, "incomplete")
               .otherwise("extra"))
    return out.withColumn("verdict", verdict)


def file_fields(files: DataFrame) -> DataFrame:
    """(file_path, names) with the header's field names; the usual order for
    a null header."""
    return files.select("file_path", F.coalesce(
        F.when(F.col("header").isNotNull(), header_names("header")), _standard()).alias("names"))


def scan_positional(current: DataFrame, files: DataFrame) -> DataFrame:
    """Bind a file's first three fields to ax, ay, az as 32-bit floats.

    This reproduces reading the files with a three-column positional schema:
    under the usual header, ax holds the clock, ay the x and az the y
    acceleration.  Unlisted files are taken to have the usual header.
    """
    fields = file_fields(files)
    rows = current.join(fields, "file_path", "left")
    names = F.coalesce(F.col("names"), _standard())

    def field(i: int):
        name = F.get(names, i)
        value = F.lit(None).cast("double")
        for c in STANDARD_FIELDS:
            value = F.when(name == c, F.col(c)).otherwise(value)
        return value.cast("float")

    return rows.select(recording_name("file_path").alias("recording"), "file_path", "line_no",
                       field(0).alias("ax"), field(1).alias("ay"), field(2).alias("az"))


def named_file_verdicts(files: DataFrame) -> DataFrame:
    """(file_path, header, accepted): a file is accepted when its header
    names time, ax, ay and az in any order."""
    names = F.when(F.col("header").isNotNull(), header_names("header"))
    ok = F.lit(True)
    for c in _NEEDED:
        ok = ok & F.coalesce(F.array_contains(names, c), F.lit(False))
    return files.select("file_path", "header", ok.alias("accepted"))


def scan_named(current: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of files whose header names every needed column, and the
    rejected files with their header (unlisted files are rejected too)."""
    verdicts = named_file_verdicts(files)
    accepted = verdicts.where("accepted").select("file_path")
    rows = current.join(accepted, "file_path", "left_semi").select(
        recording_name("file_path").alias("recording"), "file_path", "line_no", "time", "ax", "ay", "az")
    unlisted = (current.select("file_path").distinct()
                .join(files.select("file_path"), "file_path", "left_anti")
                .select("file_path", F.lit(None).cast("string").alias("header"),
                        F.lit("unlisted").alias("reason")))
    rejected = verdicts.where(~F.col("accepted")).select(
        "file_path", "header", F.lit("header lacks a needed column").alias("reason"))
    return rows, rejected.unionByName(unlisted)


def file_reconciliation(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Listing against received lines: unlisted files, files without lines
    and line numbers never received."""
    words = samples.groupBy("file_path", line_words().alias("word")).agg(
        F.bit_count(line_set()).alias("lines"), F.bit_count(line_set("line_no >= 1")).alias("positive"),
        F.max("line_no").alias("max_line"))
    per_file = words.groupBy("file_path").agg(
        F.sum("lines").alias("received"), F.max("max_line").alias("max_line"), F.sum("positive").alias("_positive"))
    per_file = per_file.withColumn("has_lines", F.lit(True))
    listed = files.select("file_path", (F.col("line_count") - 1).alias("declared"),
                          F.lit(True).alias("listed"))
    out = listed.join(per_file, "file_path", "full")
    # Every received line number lies in 1..top, since top >= max_line.
    top = F.greatest(F.col("declared"), F.col("max_line"))
    within = F.coalesce(F.col("_positive"), F.lit(0))
    missing = F.when(top.isNull(), F.lit(0)).otherwise(F.greatest(top - within, F.lit(0)))
    return out.select(
        "file_path",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"),
        F.col("declared").cast("long").alias("declared"),
        F.coalesce(F.col("received"), F.lit(0)).cast("long").alias("received"),
        F.col("max_line").cast("long").alias("max_line"),
        missing.cast("long").alias("missing"))


def chunk_completeness(samples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Lines declared against present per chunk, loader doubles and resends."""
    per_chunk = samples.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("line_no").alias("distinct_lines"))
    first = Window.partitionBy("file_path", "first_line").orderBy("received_at", "chunk_id")
    c = chunks.withColumn("resend", F.row_number().over(first) > 1)
    out = c.join(per_chunk, "chunk_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    return out.select(
        "chunk_id", "file_path", "line_count", rows.alias("rows"), distinct.alias("distinct_lines"),
        (rows - distinct).alias("doubled"), (distinct < F.col("line_count")).alias("truncated"),
        "resend")


def shared_stem_recordings(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Recordings made of two or more files that share a name, with their
    number of distinct lines."""
    paths = samples.select("file_path").union(files.select("file_path")).distinct()
    stems = (paths.withColumn("recording", recording_name("file_path"))
             .groupBy("recording").agg(F.array_sort(F.collect_list("file_path")).alias("file_paths"))
             .where(F.size("file_paths") >= 2))
    words = samples.groupBy("file_path", line_words().alias("word")).agg(F.bit_count(line_set()).alias("lines"))
    lines = words.groupBy(recording_name("file_path").alias("recording")).agg(F.sum("lines").alias("lines"))
    return stems.join(lines, "recording", "left").select(
        "recording", "file_paths", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def clock_steps(numbered: DataFrame, block: int = NUMBER_BLOCK) -> DataFrame:
    """Every sample with the time of the one before it in its recording
    (``time_before``) and the ``step`` between them, null if a time is missing.

    Samples are compared within blocks, so that a long recording spreads over
    tasks; the last sample of a block is also the first of the next one.
    """
    own = F.floor(F.col("sample_no") / block)
    last = F.when(F.col("sample_no") % block == block - 1, own + 1)
    rows = numbered.select("recording", "sample_no", F.col("time").alias("time_after"),
                           F.explode(F.array_compact(F.array(own, last))).alias("block"))
    before = F.lag("time_after").over(Window.partitionBy("recording", "block").orderBy("sample_no"))
    return (rows.withColumn("time_before", before).where(F.col("block") == own)
            .select("recording", "sample_no", "time_before", "time_after",
                    (F.col("time_after") - F.col("time_before")).alias("step")))


def _sortable_bits(c: Column) -> Column:
    """A bigint whose signed order is the order of the double ``c``: the IEEE
    bits, with every bit but the sign flipped for negative values (NaN is
    canonical and sorts last, as in Spark)."""
    bits = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToLongBits"),
                           c).cast("long")
    return F.when(bits < 0, bits.bitwiseXOR(F.lit(0x7FFFFFFFFFFFFFFF))).otherwise(bits)


def lower_median(counts: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Exact lower median of ``value`` per ``key``, from rows holding each
    distinct value with its count ``weight``.  Returns key, the median and
    the total weight.

    A radix select over the value's 64 sortable bits, 16 bits per round, so
    no task ever orders the distinct values of a whole key: each round counts the candidates per (key, prefix), finds the prefix
    holding the wanted rank with a running sum over at most 65,536 prefixes
    per key, and narrows the candidates to it.  Each round's choice (one row
    per key) is written, so every round reads only written tables."""
    cand = materialise(counts.select(key, value, weight, _sortable_bits(F.col(value)).alias("_bits")))
    want = cand.groupBy(key).agg(F.sum(weight).alias("_total"))
    want = want.select(key, "_total", F.lit(0).cast("long").alias("_prefix"),
                       F.ceil(F.col("_total") / F.lit(2.0)).cast("long").alias("_rank"))
    w = Window.partitionBy(key).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)
    shifts = (64, 48, 32, 16, 0)
    for above, shift in zip(shifts, shifts[1:]):
        # Values under the prefix chosen so far (every value in the first round).
        under = F.lit(True) if above == 64 else \
            F.shiftright("_bits", above) == F.col("_prefix")
        buckets = (cand.join(want, key).where(under)
                   .groupBy(key, F.shiftright("_bits", shift).alias("_prefix"))
                   .agg(F.sum(weight).alias("_c"), F.first("_total").alias("_total"),
                        F.first("_rank").alias("_rank"))
                   .withColumn("_cum", F.sum("_c").over(w)))
        chosen = buckets.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank")))
        want = materialise(chosen.select(key, "_total", "_prefix",
                                         (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank")))
    med = cand.join(want, key).where(F.col("_bits") == F.col("_prefix"))
    return med.select(key, value, F.col("_total").alias(weight))


def _step_counts(steps: DataFrame) -> DataFrame:
    """How often each step value occurs per recording (merged map-side)."""
    return steps.groupBy("recording", "step").agg(F.count(F.lit(1)).alias("steps"))


def median_steps(counts: DataFrame) -> DataFrame:
    """Lower median step per recording, and the number of its steps."""
    known = counts.where("step is not null")
    return lower_median(known, "recording", "step", "steps").withColumnRenamed("step", "median_step")


def measured_rates(numbered: DataFrame) -> DataFrame:
    """``steps``, their lower median and the sampling rate ``measured_hz`` that
    follows from it, of every recording."""
    counts = materialise(_step_counts(clock_steps(numbered)))
    ms = F.col("median_step")
    return counts.select("recording").distinct().join(median_steps(counts), "recording", "left").select(
        "recording", F.coalesce(F.col("steps"), F.lit(0)).cast("long").alias("steps"), ms,
        F.when((ms > 0) & ~F.isnan(ms), F.round(F.lit(1.0) / ms, 1)).alias("measured_hz"))


def sampling_rate_check(numbered: DataFrame, files: DataFrame) -> DataFrame:
    """Measured sampling rate per recording against the declared rates."""
    declared = (files.select(recording_name("file_path").alias("recording"), "sample_rate_hz")
                .where(F.col("sample_rate_hz").isNotNull())
                .groupBy("recording")
                .agg(F.array_sort(F.collect_set("sample_rate_hz")).alias("declared_hz")))
    return measured_rates(numbered).join(declared, "recording", "left").withColumn(
        "declared_hz", F.coalesce(F.col("declared_hz"), F.array().cast("array<double>")))


def time_gaps(numbered: DataFrame, jump: float = 1.5) -> DataFrame:
    """Consecutive samples whose step exceeds ``jump`` median steps or does
    not move forward."""
    steps = materialise(clock_steps(numbered).where("step is not null"))
    med = median_steps(_step_counts(steps)).select("recording", "median_step")
    out = steps.join(med, "recording")
    return out.where((F.col("step") > F.lit(jump) * F.col("median_step")) | (F.col("step") <= 0)).select(
        "recording", "sample_no", "time_before", "time_after", F.col("step").alias("gap"))


def upload_lag(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Seconds between a file's last change and the arrival of each chunk."""
    out = chunks.join(files.select("file_path", "modified_at"), "file_path", "left")
    lag = (F.unix_micros("received_at") - F.unix_micros("modified_at")) / F.lit(1e6)
    return out.select("chunk_id", "file_path", "received_at", "modified_at", lag.alias("lag_seconds"))


def duplicate_content_files(current: DataFrame) -> DataFrame:
    """Pairs of distinct paths whose lines are identical.

    Each file gets an order-independent fingerprint (line count and XOR of
    two 64-bit row hashes with null markers).  Files sharing a fingerprint
    are then checked row by row against the first path of their group, so
    the exact comparison is linear in the group's lines; the pairs are
    formed only among verified copies.
    """
    vals = ["line_no", "time", "ax", "ay", "az"]
    marks = [F.col(c).isNull().alias(f"_{c}_null") for c in vals]
    row = F.struct(*[F.col(c) for c in vals], *marks)
    h1 = F.xxhash64(row)
    h2 = F.xxhash64(F.lit("salt"), row)
    prints = current.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(h1).alias("_h1"), F.bit_xor(h2).alias("_h2"))
    groups = Window.partitionBy("lines", "_h1", "_h2")
    prints = (prints.withColumn("_rep", F.min("file_path").over(groups))
              .withColumn("_members", F.count(F.lit(1)).over(groups))
              .where(F.col("_members") >= 2))
    content = current.select("file_path", *vals)
    rep_rows = content.select(F.col("file_path").alias("_rep"),
                              *[F.col(c).alias(f"_r_{c}") for c in vals])
    cand = prints.select("file_path", "_rep", "lines").join(content, "file_path")
    matched = cand.join(rep_rows, (cand["_rep"] == rep_rows["_rep"]) & (cand["line_no"] == rep_rows["_r_line_no"]))
    same = F.lit(True)
    for c in vals[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    verified = (matched.where(same).groupBy("file_path", cand["_rep"].alias("_rep"), "lines")
                .agg(F.count(F.lit(1)).alias("_m"))
                .where(F.col("_m") == F.col("lines"))
                .select("file_path", "_rep", "lines"))
    a = verified.select(F.col("file_path").alias("file_a"), "_rep", "lines")
    b = verified.select(F.col("file_path").alias("file_b"), "_rep")
    return a.join(b, "_rep").where(F.col("file_a") < F.col("file_b")).select(
        "file_a", "file_b", F.col("lines").cast("long").alias("lines"))


def recording_catalog(current: DataFrame, complete: DataFrame, files: DataFrame,
                      cohorts: DataFrame, lo: int = 400, hi: int | None = 6400,
                      segment_size: int = 150) -> DataFrame:
    """One summary row per recording: files, line counts at each cleaning
    stage, usable segments, cohort labels and start time."""
    lines = current.groupBy(recording_name("file_path").alias("recording")).agg(
        F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines"))
    comp = complete.groupBy("recording").agg(F.count(F.lit(1)).alias("complete"))
    labels = cohorts.groupBy("recording").agg(
        F.array_sort(F.collect_set("activity")).alias("activities"),
        F.array_sort(F.collect_set("side")).alias("sides"))
    started = files.groupBy(recording_name("file_path").alias("recording")).agg(
        F.min("started_at").alias("started_at"))
    out = (lines.join(comp, "recording", "left").join(labels, "recording", "left")
           .join(started, "recording", "left"))
    n = F.coalesce(F.col("complete"), F.lit(0)).cast("long")
    upper = n if hi is None else F.least(n, F.lit(hi - 1))
    kept = F.greatest(upper - F.lit(lo), F.lit(0)).cast("long")
    empty = F.array().cast("array<string>")
    return out.select(
        "recording", F.col("files").cast("long").alias("files"), F.col("lines").cast("long").alias("lines"),
        n.alias("complete"), kept.alias("kept"),
        F.ceil(kept / F.lit(float(segment_size))).cast("long").alias("segments"),
        F.coalesce(F.col("activities"), empty).alias("activities"),
        F.coalesce(F.col("sides"), empty).alias("sides"),
        "started_at")


def signal_summary(complete: DataFrame) -> DataFrame:
    """Per recording and raw axis: count, range, mean, spread and how many
    samples sit at the minimum and maximum (saturation)."""
    pairs = ", ".join(f"'{a}', `{a}`" for a in AXES)
    long = complete.select("recording", F.expr(f"stack({len(AXES)}, {pairs}) as (axis, value)"))
    stats = long.groupBy("recording", "axis").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
    per_value = long.groupBy("recording", "axis", "value").agg(F.count(F.lit(1)).alias("_c"))
    ends = per_value.groupBy("recording", "axis").agg(
        F.min_by("_c", "value").alias("at_min"), F.max_by("_c", "value").alias("at_max"))
    return stats.join(ends, ["recording", "axis"]).select(
        "recording", "axis", F.col("n").cast("long").alias("n"), "min_value", "max_value", "mean", "stddev",
        F.col("at_min").cast("long").alias("at_min"), F.col("at_max").cast("long").alias("at_max"))


def approx_axis_quantiles(complete: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each recording's raw axes (mergeable sketch)."""
    pairs = ", ".join(f"'{a}', `{a}`" for a in AXES)
    long = complete.select("recording", F.expr(f"stack({len(AXES)}, {pairs}) as (axis, value)"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = long.groupBy("recording", "axis").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("recording", "axis", F.col("n").cast("long").alias("n"),
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_distinct_files_per_day(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct files receiving lines per UTC day (HyperLogLog++)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return samples.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("file_path", rsd).cast("long").alias("files"))


# SQL (DuckDB dialect) over the upload tables stating the same results; the
# tests compare the DataFrame functions with them.
_NAME_SQL = "regexp_replace(regexp_extract({p}, '[^/]*$'), '\\.[^.]*$', '')"

FILE_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT file_path, count(DISTINCT line_no) AS received, max(line_no) AS max_line,
         count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS positive
  FROM accel_samples GROUP BY file_path
), listed AS (
  SELECT file_path, line_count - 1 AS declared FROM recording_files
)
SELECT coalesce(l.file_path, s.file_path) AS file_path,
       l.file_path IS NOT NULL AS listed,
       s.file_path IS NOT NULL AS has_lines,
       l.declared,
       coalesce(s.received, 0) AS received,
       s.max_line,
       CASE WHEN greatest(l.declared, s.max_line) IS NULL THEN 0
            ELSE greatest(greatest(l.declared, s.max_line) - coalesce(s.positive, 0), 0) END AS missing
FROM listed l FULL OUTER JOIN lines s ON l.file_path = s.file_path
"""

CHUNK_COMPLETENESS_SQL = """
WITH per_chunk AS (
  SELECT chunk_id, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines
  FROM accel_samples GROUP BY chunk_id
)
SELECT c.chunk_id, c.file_path, c.line_count,
       coalesce(p.rows, 0) AS rows, coalesce(p.distinct_lines, 0) AS distinct_lines,
       coalesce(p.rows, 0) - coalesce(p.distinct_lines, 0) AS doubled,
       coalesce(p.distinct_lines, 0) < c.line_count AS truncated,
       EXISTS (SELECT 1 FROM upload_chunks o
               WHERE o.file_path = c.file_path AND o.first_line = c.first_line
                 AND (o.received_at < c.received_at
                      OR (o.received_at = c.received_at AND o.chunk_id < c.chunk_id))) AS resend
FROM upload_chunks c LEFT JOIN per_chunk p USING (chunk_id)
"""

UPLOAD_LAG_SQL = """
SELECT c.chunk_id, c.file_path, c.received_at, f.modified_at,
       (epoch_us(c.received_at) - epoch_us(f.modified_at)) / 1e6 AS lag_seconds
FROM upload_chunks c LEFT JOIN recording_files f USING (file_path)
"""

HEADER_CHECK_SQL = """
WITH named AS (
  SELECT file_path,
         CASE WHEN header IS NULL THEN NULL ELSE
           list_transform(string_split(header, ','),
             lambda n: CASE WHEN regexp_replace(n, '^[ \\x{FEFF}]+|[ ]+$', '', 'g') = 'aT' THEN 'atotal'
                       ELSE regexp_replace(n, '^[ \\x{FEFF}]+|[ ]+$', '', 'g') END)
         END AS names
  FROM recording_files
)
SELECT file_path, names,
       CASE WHEN names IS NULL THEN 'missing'
            WHEN names = ['time', 'ax', 'ay', 'az', 'atotal'] THEN 'standard'
            WHEN len(names) = 5 AND list_sort(names) = list_sort(['time', 'ax', 'ay', 'az', 'atotal']) THEN 'reordered'
            WHEN NOT (list_contains(names, 'time') AND list_contains(names, 'ax')
                      AND list_contains(names, 'ay') AND list_contains(names, 'az')) THEN 'incomplete'
            ELSE 'extra' END AS verdict
FROM named
"""

SHARED_STEM_RECORDINGS_SQL = """
WITH paths AS (
  SELECT DISTINCT file_path FROM (SELECT file_path FROM accel_samples UNION ALL SELECT file_path FROM recording_files)
), stems AS (
  SELECT """ + _NAME_SQL.format(p="file_path") + """ AS recording, list_sort(list(file_path)) AS file_paths
  FROM paths GROUP BY 1 HAVING count(*) >= 2
), lines AS (
  SELECT """ + _NAME_SQL.format(p="file_path") + """ AS recording, count(*) AS lines
  FROM (SELECT DISTINCT file_path, line_no FROM accel_samples) GROUP BY 1
)
SELECT s.recording, s.file_paths, coalesce(l.lines, 0) AS lines
FROM stems s LEFT JOIN lines l USING (recording)
"""


def signal_summary_sql(complete_sql: str) -> str:
    """SQL of signal_summary over the statement of the complete lines."""
    return """
WITH complete AS (""" + complete_sql + """),
long AS (
  SELECT recording, 'ax' AS axis, ax AS value FROM complete
  UNION ALL SELECT recording, 'ay', ay FROM complete
  UNION ALL SELECT recording, 'az', az FROM complete
), stats AS (
  SELECT recording, axis, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
         avg(value) AS mean, stddev_samp(value) AS stddev
  FROM long GROUP BY recording, axis
)
SELECT s.recording, s.axis, s.n, s.min_value, s.max_value, s.mean, s.stddev,
       count(*) FILTER (WHERE l.value = s.min_value) AS at_min,
       count(*) FILTER (WHERE l.value = s.max_value) AS at_max
FROM stats s JOIN long l ON l.recording = s.recording AND l.axis = s.axis
GROUP BY s.recording, s.axis, s.n, s.min_value, s.max_value, s.mean, s.stddev
"""


def _steps_sql(numbered_sql: str) -> str:
    return """
WITH numbered AS (""" + numbered_sql + """),
steps AS (
  SELECT a.recording, a.sample_no, b.time AS time_before, a.time AS time_after, a.time - b.time AS step
  FROM numbered a JOIN numbered b ON a.recording = b.recording AND a.sample_no = b.sample_no + 1
  WHERE a.time IS NOT NULL AND b.time IS NOT NULL
), med AS (
  SELECT recording, step AS median_step, steps FROM (
    SELECT recording, step,
           row_number() OVER (PARTITION BY recording ORDER BY step) AS rn,
           count(*) OVER (PARTITION BY recording) AS steps
    FROM steps)
  WHERE rn = CAST(ceil(steps / 2.0) AS BIGINT)
)
"""


def sampling_rate_check_sql(numbered_sql: str) -> str:
    """SQL of sampling_rate_check over the statement of the numbered samples."""
    return _steps_sql(numbered_sql) + """,
declared AS (
  SELECT """ + _NAME_SQL.format(p="file_path") + """ AS recording,
         list_sort(list_distinct(list(sample_rate_hz))) AS declared_hz
  FROM recording_files
  WHERE sample_rate_hz IS NOT NULL AND NOT isnan(sample_rate_hz)
  GROUP BY 1
)
SELECT r.recording, coalesce(m.steps, 0) AS steps, m.median_step,
       CASE WHEN m.median_step > 0 THEN round(1.0 / m.median_step, 1) END AS measured_hz,
       coalesce(d.declared_hz, []::DOUBLE[]) AS declared_hz
FROM (SELECT DISTINCT recording FROM numbered) r
LEFT JOIN med m ON m.recording = r.recording
LEFT JOIN declared d ON d.recording = r.recording
"""


def time_gaps_sql(numbered_sql: str, jump: float = 1.5) -> str:
    """SQL of time_gaps over the statement of the numbered samples."""
    return _steps_sql(numbered_sql) + f"""
SELECT s.recording, s.sample_no, s.time_before, s.time_after, s.step AS gap
FROM steps s JOIN med m ON m.recording = s.recording
WHERE s.step > {jump} * m.median_step OR s.step <= 0
"""
