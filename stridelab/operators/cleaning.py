"""Cleaning of received sample lines: merge versions, drop or quarantine
incomplete lines, and number the samples of every recording.

Lines arrive in chunks that can be loaded twice, resent later or arrive out
of order, so every file line (file_path, line_no) may have several versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.config import AXES
from stridelab.functions.names import file_name, recording_name
from stridelab.sources.storage import materialise

MEASURES = ("time", "ax", "ay", "az", "atotal")

# Lines per numbering block.  Numbering is done per block and stitched with
# per-block offsets, so no task ever sorts a whole (possibly day-long)
# recording.
NUMBER_BLOCK = 1 << 16


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def line_block(block: int = NUMBER_BLOCK) -> Column:
    return F.floor(F.col("line_no") / F.lit(block)).cast("long")


def line_words() -> Column:
    """The number of 64 lines that follow each other, see line_set."""
    return F.shiftright("line_no", 6)


def line_set(where: str = "true") -> Column:
    """The distinct lines among 64 (``line_words``) as the bits of a number;
    counting them takes far fewer rows than one for every line."""
    return F.expr(f"bit_or(CASE WHEN {where} THEN shiftleft(1L, CAST(line_no & 63 AS INT)) ELSE 0L END)")


def current_words(lines: DataFrame) -> DataFrame:
    """The current lines as the bits of numbers (``line_set``), one row for
    every 64 lines of a version: ``live`` holds the lines of which this is the
    last version, and one column for each axis, and ``empty``, those of them
    without it or without any measure.

    ``lines`` holds ``_blk`` and can have several versions of a line.
    """
    axes = {a: line_set(f"{a} IS NULL OR isnan({a})") for a in AXES}
    empty = line_set(" AND ".join(f"{c} IS NULL" for c in MEASURES if c in lines.columns))
    words = lines.groupBy("file_path", "_blk", line_words().alias("word"), "received_at", "chunk_id").agg(
        line_set().alias("live"), empty.alias("empty"), *[gap.alias(a) for a, gap in axes.items()])
    later = (Window.partitionBy("file_path", "_blk", "word").orderBy(F.desc("received_at"), F.desc("chunk_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    shown = F.bitwise_not(F.coalesce(F.bit_or("live").over(later), F.lit(0).cast("long")))
    return (words.withColumn("_shown", shown)
            .withColumns({c: F.col(c).bitwiseAND(F.col("_shown")) for c in ("live", "empty", *axes)}).drop("_shown"))


def first_lines(lines: DataFrame, samples: int, values: DataFrame | None = None) -> DataFrame:
    """Leave out the end of every recording that comes after its first
    ``samples`` complete lines, before versions are merged or lines sorted.

    Lines are counted as bits (``line_set``) and cut between slices of 1,024.
    Only those count that are complete in every version, so whichever version
    is current, enough of them are kept.  ``values`` holds the same lines with
    the axes to look at, if ``lines`` has others.
    """
    gap = " OR ".join(f"{a} IS NULL OR isnan({a})" for a in AXES)
    words = (lines if values is None else values).groupBy("file_path", line_words().alias("word")).agg(
        line_set().alias("all"), line_set(gap).alias("gaps"))
    sure = F.bit_count(F.col("all").bitwiseAND(F.bitwise_not("gaps")))
    slices = words.groupBy("file_path", F.shiftright("word", 4).alias("slice")).agg(F.sum(sure).alias("lines"))
    before = (Window.partitionBy(recording_name("file_path")).orderBy("file_path", "slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    ends = materialise(slices.withColumn("before", F.sum("lines").over(before)).where(F.col("before") >= samples)
                       .groupBy(recording_name("file_path").alias("_recording"))
                       .agg(F.min(F.struct("file_path", "slice")).alias("_end")))
    place = F.struct("file_path", F.shiftright("line_no", 10).alias("slice"))
    return (lines.join(F.broadcast(ends), recording_name("file_path") == F.col("_recording"), "left")
            .where(F.col("_end").isNull() | (place < F.col("_end"))).drop("_recording", "_end"))


def dedupe_samples(samples: DataFrame, blocks: bool = False, deal=("file_path", "_blk")) -> DataFrame:
    """One current version per (file_path, line_no).

    The kept version is the latest received_at, then the largest chunk_id.
    ``versions`` counts all received copies; ``conflicting`` flags lines whose
    copies disagree in any measure (null equals null, NaN equals NaN).

    Few lines have several versions, so the lines are dealt out as they are,
    by file and block of lines, and merged after that.  With ``blocks`` the
    result keeps the block, by which place_lines goes on without another
    shuffle.  ``deal`` can be the file alone, for readers of whole files.
    """
    # Struct ordering is field by field, so the maximum is the latest
    # received_at, then the largest chunk_id; rows tied on both are copies.
    kept = F.max(F.struct("received_at", "chunk_id", *MEASURES))
    stats = []
    for c in MEASURES:
        stats += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    rows = samples.withColumn("_blk", line_block()).repartition(*deal)
    agg = rows.groupBy("file_path", "_blk", "line_no").agg(
        kept.alias("_k"), F.count(F.lit(1)).alias("versions"), *stats)
    conflict = F.lit(False)
    for c in MEASURES:
        n = F.col(f"_n_{c}")
        conflict = conflict | ((n > 0) & (n < F.col("versions"))) | \
            F.coalesce(F.col(f"_min_{c}") != F.col(f"_max_{c}"), F.lit(False))
    return agg.select(
        "file_path", "line_no",
        F.col("_k.chunk_id").alias("chunk_id"),
        F.col("_k.received_at").alias("received_at"),
        *[F.col(f"_k.{c}").alias(c) for c in MEASURES],
        "versions",
        conflict.alias("conflicting"),
        *["_blk"] * blocks,
    )


# SQL (DuckDB dialect) over the table accel_samples stating the same results;
# the tests compare the DataFrame functions with them.
CURRENT_LINES_CTE = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY file_path, line_no
                            ORDER BY received_at DESC, chunk_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_path, line_no) AS versions
  FROM accel_samples
), variants AS (
  SELECT file_path, line_no,
         count(DISTINCT struct_pack(t := time, x := ax, y := ay, z := az, a := atotal)) AS kinds
  FROM accel_samples GROUP BY file_path, line_no
), current AS (
  SELECT r.file_path, r.line_no, r.chunk_id, r.received_at, r.time, r.ax, r.ay, r.az, r.atotal,
         r.versions, v.kinds > 1 AS conflicting,
         regexp_replace(regexp_extract(r.file_path, '[^/]*$'), '\\.[^.]*$', '') AS recording
  FROM ranked r JOIN variants v USING (file_path, line_no)
  WHERE r.rn = 1
)
"""

DEDUPE_SAMPLES_SQL = CURRENT_LINES_CTE + """
SELECT file_path, line_no, chunk_id, received_at, time, ax, ay, az, atotal, versions, conflicting
FROM current
"""

DROP_INCOMPLETE_SQL = CURRENT_LINES_CTE + """
SELECT recording, file_path, line_no, time, ax, ay, az
FROM current
WHERE ax IS NOT NULL AND NOT isnan(ax) AND ay IS NOT NULL AND NOT isnan(ay)
  AND az IS NOT NULL AND NOT isnan(az)
"""

NUMBER_SAMPLES_SQL = CURRENT_LINES_CTE + """
SELECT recording,
       row_number() OVER (PARTITION BY recording ORDER BY file_path, line_no) AS sample_no,
       file_path, line_no, time, ax, ay, az
FROM current
WHERE ax IS NOT NULL AND NOT isnan(ax) AND ay IS NOT NULL AND NOT isnan(ay)
  AND az IS NOT NULL AND NOT isnan(az)
"""

TRIM_SAMPLES_SQL = "SELECT * FROM (" + NUMBER_SAMPLES_SQL + ") WHERE sample_no > 400 AND sample_no < 6400"

QUARANTINE_INCOMPLETE_SQL = CURRENT_LINES_CTE + """
SELECT recording, file_path, line_no,
       list_filter([CASE WHEN ax IS NULL OR isnan(ax) THEN 'ax' END,
                    CASE WHEN ay IS NULL OR isnan(ay) THEN 'ay' END,
                    CASE WHEN az IS NULL OR isnan(az) THEN 'az' END], lambda x: x IS NOT NULL) AS missing,
       (time IS NULL AND ax IS NULL AND ay IS NULL AND az IS NULL AND atotal IS NULL) AS all_empty
FROM current
WHERE ax IS NULL OR isnan(ax) OR ay IS NULL OR isnan(ay) OR az IS NULL OR isnan(az)
"""


def complete_condition(axes=AXES) -> Column:
    cond = F.lit(True)
    for a in axes:
        cond = cond & ~_missing(a)
    return cond


def drop_incomplete(current: DataFrame, *more) -> DataFrame:
    """Keep lines whose three axes all hold a number (infinite values stay),
    and ``more`` columns of them if asked to."""
    return current.where(complete_condition()).select(
        recording_name("file_path").alias("recording"),
        "file_path", "line_no", "time", "ax", "ay", "az", *more)


def quarantine_incomplete(current: DataFrame) -> DataFrame:
    """The lines drop_incomplete removes, with the axes that are missing.

    ``all_empty`` marks lines with every measure null, such as a header line
    repeated inside a file.
    """
    missing = F.filter(F.array(*[F.when(_missing(a), F.lit(a)) for a in AXES]),
                       lambda x: x.isNotNull())
    all_empty = F.lit(True)
    for c in MEASURES:
        all_empty = all_empty & F.col(c).isNull()
    return current.where(~complete_condition()).select(
        recording_name("file_path").alias("recording"),
        "file_path", "line_no",
        missing.alias("missing"),
        all_empty.alias("all_empty"))


def place_lines(current: DataFrame) -> DataFrame:
    """drop_incomplete with the block of every line (``_blk``) and its place
    among the complete lines of its file there (``_place``, from 1).

    ``current`` holds ``_blk``.
    """
    place = F.row_number().over(Window.partitionBy("file_path", "_blk").orderBy("line_no"))
    return current.where(complete_condition()).select(
        recording_name("file_path").alias("recording"),
        "file_path", "line_no", "time", "ax", "ay", "az", "_blk", place.alias("_place"))


def number_rows(df: DataFrame, out: str = "sample_no", start: int = 1,
                keep: tuple[int | None, int | None] | None = None,
                block: int = NUMBER_BLOCK, counted: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... (from ``start``) within each recording in
    (file_path, line_no) order; (file_path, line_no) must be unique.

    The numbering is done in two levels so that a recording of any length is
    spread over many tasks: rows are counted per (recording, file, line
    block), a running sum over that small table gives each block's offset,
    and rows are ranked only within their block, unless place_lines has done
    that.  The offsets are written first, since every task needs them.
    ``counted`` holds how many of the same rows there are by key (``_cnt``,
    which add up), if that is quicker to tell than from ``df``.
    ``keep`` = (lo, hi) gives strict bounds on the numbers wanted; blocks
    that start above are dropped before the rows are ranked.
    """
    keys = ["recording", "file_path", "_blk"]
    placed = "_place" in df.columns
    rows = df if placed else df.withColumn("_blk", line_block(block))
    rows_of = F.count(F.lit(1)) if counted is None else F.sum("_cnt")
    counts = (rows if counted is None else counted).groupBy(*keys).agg(rows_of.alias("_cnt"))
    w = (Window.partitionBy("recording").orderBy("file_path", "_blk")
         .rowsBetween(Window.unboundedPreceding, -1))
    # Blocks without an offset start their recording.
    offsets = materialise(counts.select(*keys, F.sum("_cnt").over(w).alias("_off")).where("_off > 0"))
    lo, hi = keep or (None, None)
    off = F.coalesce("_off", F.lit(0))
    numbered = rows.join(F.broadcast(offsets), keys, "left")
    if hi is not None:
        numbered = numbered.where(off + F.lit(start) < F.lit(hi))
    if not placed:
        numbered = numbered.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy("line_no")))
    numbered = numbered.withColumn(out, (off + F.col("_place") + F.lit(start - 1)).cast("long"))
    if lo is not None:
        numbered = numbered.where(F.col(out) > F.lit(lo))
    if hi is not None:
        numbered = numbered.where(F.col(out) < F.lit(hi))
    return numbered.drop("_blk", "_off", "_place")


def number_samples(complete: DataFrame, keep: tuple[int | None, int | None] | None = None,
                   counted: DataFrame | None = None) -> DataFrame:
    """Number each recording's complete lines in file order, from 1 (see
    number_rows).

    Files sharing a recording name are numbered as one sequence, the file
    whose path sorts first (binary order) first.
    """
    numbered = number_rows(complete, "sample_no", 1, keep, counted=counted)
    return numbered.select("recording", "sample_no", "file_path", "line_no", "time", "ax", "ay", "az")


def source_lineage(samples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Tag every received line with its directory, file name and upload client."""
    from stridelab.functions.names import directory

    clients = chunks.select("chunk_id", "client")
    return samples.join(clients, "chunk_id", "left").select(
        "file_path",
        directory("file_path").alias("directory"),
        file_name("file_path").alias("file_name"),
        "chunk_id", "line_no", "received_at", "client")
