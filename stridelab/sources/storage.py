"""Writing tables and single-file reports.

Output locations are always given by the caller.  Jobs that are run without
one place their tables under the session's checkpoint directory
(``spark.checkpoint.dir``), the shared folder a cluster names for exactly
this purpose.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session in local mode that names none gets a fresh scratch folder; on
    a cluster the setting is required, since every executor must reach it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str = "") -> str:
    """Where a job that is run without an output folder keeps its tables: a
    folder for each job and, if given, each source of its input."""
    folder = f"{checkpoint_root(spark)}/stridelab/{name}"
    return f"{folder}/{hashlib.sha1(source.encode()).hexdigest()[:12]}" if source else folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Name of a new folder under the shared checkpoint folder."""
    return f"{job_dir(spark, name)}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    jvm, conf = _hadoop(spark)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(conf).delete(folder, True)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for stages that several branches of a plan read: the stage is
    computed once, the lineage is cut, and a lost executor reads it again.
    Spark deletes the files when nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    sc = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def replace_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier version, and
    return the table read back (which also cuts the lineage)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as exactly one CSV file with a header at ``path``.

    Rows are written in the DataFrame's order within a single partition;
    nulls become empty fields.  Spark writes a folder of parts next to the
    target, the one part is copied over the target file (replacing an
    earlier report) and the folder this call made is removed.
    """
    spark = df.sparkSession
    staging = f"{path}.parts-{uuid.uuid4().hex}"
    (df.write.mode("errorifexists").option("header", True).option("nullValue", "")
     .option("emptyValue", "").csv(staging))
    jvm, conf = _hadoop(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    src_dir = Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir)
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part, found {len(parts)}")
    dst = Path(path)
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], dst.getFileSystem(conf), dst, False, True, conf)
    fs.delete(src_dir, True)
