"""Incrementally maintained tables for streaming and resumable jobs.

A table is a set of Parquet folders, dealt into parts by a hash, and a small
file that names the folders which count.  A micro-batch writes new folders
and then a new such file, in one rename: a job that stops before that has
changed nothing, and readers never see half a change.  New rows are appended
and merged when they are read; only a part of many folders is written anew.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelab.config import AXES
from stridelab.functions.names import recording_name
from stridelab.operators.cleaning import (MEASURES, NUMBER_BLOCK, complete_condition, current_words, drop_incomplete,
                                          first_lines, line_block, number_samples)
from stridelab.sources.storage import materialise

NUM_PARTS = 64
#: Folders of a part that are merged into one.
MANY_FOLDERS = 8


def part_of(*cols, parts: int = NUM_PARTS) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(parts)).cast("int")


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, where, files = _file_system(spark, path)
    return bool(files.exists(where))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    _, where, files = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process created."""
    _, where, files = _file_system(spark, path)
    files.delete(where, True)


class PartitionedTable:
    """A table of parts (column ``part``) that changes as a whole.

    ``merge`` makes one row of all rows of a key, whatever their order and
    however often it has been applied to some of them.  The rows of a batch
    are merged before they are added, so it is left out where no part has
    more than one folder; without ``merge``, rows are read as they were
    written.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.merge = merge
        self.own: set[str] = set()  # folders made by this process

    def _state(self) -> tuple[int, dict]:
        """Number and content of the latest file that names the folders."""
        names = [n for n in names_in(self.spark, f"{self.path}/versions") if n.endswith(".json")]
        if not names:
            return 0, {"batch": -1, "parts": {}}
        jvm, where, files = _file_system(self.spark, f"{self.path}/versions/{names[-1]}")
        stream = files.open(where)
        try:
            return int(names[-1].split(".")[0]), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, state: dict) -> None:
        """Make ``state`` count, by renaming a complete file."""
        name = f"{self.path}/versions/{number:012d}"
        jvm, draft, files = _file_system(self.spark, f"{name}.{uuid.uuid4().hex}.draft")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not files.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{name}.json")):
            raise RuntimeError(f"another job has changed {self.path}")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder; returns the folder of each part."""
        folder = uuid.uuid4().hex
        rows.write.partitionBy("part").parquet(f"{self.path}/data/{folder}")
        self.own.add(folder)
        return {n.split("=")[1]: folder for n in names_in(self.spark, f"{self.path}/data/{folder}") if n.startswith("part=")}

    def _rows(self, state: dict, parts: list[int] | None) -> DataFrame | None:
        wanted = None if parts is None else {str(p) for p in parts}
        folders: dict[str, list[str]] = {}
        for part, names in state["parts"].items():
            if wanted is None or part in wanted:
                for name in names:
                    folders.setdefault(name, []).append(part)
        found = None
        for name, own in folders.items():
            top = f"{self.path}/data/{name}"
            reader = self.spark.read.option("basePath", top)
            reader = reader if found is None else reader.schema(found.schema)
            rows = reader.parquet(*[f"{top}/part={p}" for p in own])
            found = rows if found is None else found.unionByName(rows)
        several = any(len(names) > 1 for part, names in state["parts"].items() if wanted is None or part in wanted)
        return self.merge(found) if several and self.merge else found

    def read(self, parts: list[int] | None = None) -> DataFrame | None:
        """The table, or some of its parts; None if there is nothing."""
        return self._rows(self._state()[1], parts)

    def merged(self, parts: list[int] | None = None) -> bool:
        """Whether the table, or some of its parts, can be read as written."""
        wanted = None if parts is None else {str(p) for p in parts}
        return all(len(names) == 1 for part, names in self._state()[1]["parts"].items() if wanted is None or part in wanted)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add rows.  A numbered ``batch`` counts once, also if it is sent
        again after a stop."""
        number, state = self._state()
        if batch is not None and batch <= state["batch"]:
            return
        for part, folder in self._write(rows).items():
            state["parts"].setdefault(part, []).append(folder)
        state["batch"] = state["batch"] if batch is None else batch
        self._commit(number + 1, state)
        full = [int(p) for p, names in state["parts"].items() if len(names) >= MANY_FOLDERS]
        if full:
            self.replace_parts(self.read(full), full)

    def replace_parts(self, rows: DataFrame, parts: list[int]) -> None:
        """Replace the given parts by ``rows``, which belong to them."""
        number, state = self._state()
        written = self._write(rows)
        for part in map(str, parts):
            state["parts"].pop(part, None)
        state["parts"].update({part: [folder] for part, folder in written.items()})
        self._commit(number + 1, state)
        for folder in self.own - {f for names in state["parts"].values() for f in names}:
            remove_own_folder(self.spark, f"{self.path}/data/{folder}")
            self.own.discard(folder)

    def merge_groups(self, new_rows: DataFrame, touched: DataFrame, group_cols: list[str]) -> None:
        """Replace all rows of the touched groups by ``new_rows``.

        ``touched`` holds the group columns and ``part`` of every group the
        batch touched, also groups left with no rows.
        """
        parts = [r["part"] for r in touched.select("part").distinct().collect()]
        if not parts:
            return
        old = self.read(parts)
        if old is not None:
            kept = old.join(touched.select(*group_cols).distinct(), group_cols, "left_anti")
            new_rows = kept.unionByName(new_rows.select(*kept.columns))
        self.replace_parts(new_rows, parts)


#: Lines are dealt by these, so that merging and numbering share a shuffle.
DEAL = ("part", "_slice", "_blk", "file_path")


def measures(lines: DataFrame) -> list[str]:
    return [c for c in MEASURES if c in lines.columns]


def deal(lines: DataFrame, *cols: str) -> DataFrame:
    """Shuffle lines by ``cols``.

    Spark writes the rows for few partitions straight to disk, but sorts those
    for more in memory and spills what doesn't fit there: all lines, where a
    task reads millions.  So there are never more than a few hundred tasks.
    """
    spark = lines.sparkSession
    few = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    many = int(spark.conf.get("spark.sql.shuffle.partitions")) > few > 0
    return lines.repartition(few, *cols) if many else lines.repartition(*cols)


def latest_lines(lines: DataFrame) -> DataFrame:
    """The last received version of every file line, with the measures that
    ``lines`` has, and how far its number is above its place among the
    complete lines of its file and block (``skipped``).

    The number of parts is fixed, so each is cut into slices, the more the
    more shuffle partitions the session has: lines are then spread over all
    tasks, and each still writes to few parts.
    """
    line = ["received_at", "chunk_id", *measures(lines)]
    slices = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16)
    kept = (deal(lines.withColumn("_slice", part_of("file_path", "_blk", parts=slices)), "part", "_slice")
            .groupBy(*DEAL, "line_no").agg(F.max(F.struct(*line)).alias("k"))
            .select(*DEAL, "line_no", *[F.col(f"k.{c}").alias(c) for c in line]))
    so_far = Window.partitionBy(*DEAL).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    place = F.count(F.when(complete_condition(), 1)).over(so_far)
    return kept.select("file_path", "line_no", *line, (F.col("line_no") - place).alias("skipped"), "_blk", "part")


def incomplete_lines(lines: DataFrame) -> DataFrame:
    """The current lines that lack an axis, with null for what they lack and
    0 for every other number; only these get a row of their own."""
    lacks = lambda c: F.expr(f"getbit({c}, _bit) = 1")
    either = F.col(AXES[0])
    for a in AXES[1:]:
        either = either.bitwiseOR(F.col(a))
    found = (current_words(lines).withColumn("_any", either).where("_any != 0")
             .withColumn("_bit", F.expr("explode(filter(sequence(0, 63), i -> getbit(_any, i) = 1))")))
    number = lambda c: F.when(~lacks(c if c in AXES else "empty"), F.lit(0.0)).alias(c)
    return found.select("file_path", (F.shiftleft("word", 6) + F.col("_bit")).alias("line_no"), *map(number, MEASURES))


class LineStore:
    """Current version of every file line, maintained batch by batch.

    Lines are dealt by their recording, so the recordings that a batch has
    changed are read without the others.
    """

    def __init__(self, spark: SparkSession, root: str, block: int = NUMBER_BLOCK):
        self.spark = spark
        self.block = block
        self.lines = PartitionedTable(spark, f"{root}/lines", latest_lines)

    def apply(self, samples: DataFrame) -> DataFrame:
        """Add received lines; returns the touched recordings (recording and
        its part).  Adding lines again changes nothing."""
        rows = samples.withColumn("part", part_of(recording_name("file_path")))
        touched = materialise(rows.select(recording_name("file_path").alias("recording"), "part").distinct())
        if not touched.isEmpty():
            self.lines.append(latest_lines(rows.withColumn("_blk", line_block(self.block))))
        return touched

    def _received(self, touched: DataFrame | None) -> tuple[DataFrame | None, Callable[[DataFrame], DataFrame] | None]:
        """Lines of all or only the ``touched`` recordings as they are kept,
        and what merges their versions (None if there is only one of each)."""
        parts = None if touched is None else [r["part"] for r in touched.select("part").distinct().collect()]
        lines = PartitionedTable(self.spark, self.lines.path).read(parts)
        if lines is not None and touched is not None:
            names = touched.select(F.col("recording").alias("_touched"))
            lines = lines.join(F.broadcast(names), recording_name("file_path") == F.col("_touched"), "left_semi")
        return lines, None if self.lines.merged(parts) else latest_lines

    def current_lines(self, touched: DataFrame | None = None) -> DataFrame | None:
        """Current lines of all or only the ``touched`` recordings."""
        lines, merge = self._received(touched)
        return merge(lines) if merge and lines else lines

    def gaps(self, touched: DataFrame) -> DataFrame | None:
        """At least the incomplete current lines of the ``touched`` recordings,
        see incomplete_lines."""
        lines, merge = self._received(touched)
        return incomplete_lines(lines) if merge and lines else lines

    def samples(self, touched: DataFrame | None = None,
                keep: tuple[int | None, int | None] | None = None) -> DataFrame:
        """Numbered complete samples, as number_samples over these lines.

        With an upper bound in ``keep``, the rest of long recordings is left
        out before versions are merged.  Lines know their place in their
        block, so they are moved only to merge versions.
        """
        lines, merge = self._received(touched)
        if lines is None:
            return self.spark.createDataFrame(
                [], "recording string, sample_no long, file_path string, line_no long, "
                    "time double, ax double, ay double, az double")
        lines = lines.drop("atotal")  # never in samples
        if keep and keep[1] is not None:
            lines = first_lines(lines, keep[1] - 1)
        counted = None
        if merge:
            complete = F.col("live")
            for a in AXES:
                complete = complete.bitwiseAND(F.bitwise_not(a))
            counted = current_words(lines).select(recording_name("file_path").alias("recording"), "file_path", "_blk",
                                                  F.bit_count(complete).alias("_cnt")).where("_cnt > 0")
            lines = merge(lines)
        placed = drop_incomplete(lines, "_blk", (F.col("line_no") - F.col("skipped")).alias("_place"))
        return number_samples(placed, keep, counted)
