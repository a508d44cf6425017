"""Declared schemas and loaders for the upload tables.

Every table is read with a declared schema, so a scan never infers types
and Spark can push filters and column selections into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SAMPLES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("chunk_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("ax", T.DoubleType()),
    T.StructField("ay", T.DoubleType()),
    T.StructField("az", T.DoubleType()),
    T.StructField("atotal", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("header", T.StringType()),
    T.StructField("sample_rate_hz", T.DoubleType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("modified_at", T.TimestampType()),
])

CHUNKS_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("first_line", T.LongType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
])

PAIRS_SCHEMA = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("comparison", T.StringType()),
    T.StructField("pair_no", T.LongType()),
    T.StructField("a_file_path", T.StringType()),
    T.StructField("b_file_path", T.StringType()),
])

COMPARISONS_SCHEMA = T.StructType([
    T.StructField("comparison", T.StringType()),
    T.StructField("a_activity", T.StringType()),
    T.StructField("a_side", T.StringType()),
    T.StructField("b_activity", T.StringType()),
    T.StructField("b_side", T.StringType()),
    T.StructField("report_order", T.IntegerType()),
])

CUTOFFS_SCHEMA = T.StructType([
    T.StructField("axis", T.StringType()),
    T.StructField("cutoff", T.DoubleType()),
    T.StructField("filter_order", T.IntegerType()),
])

SCHEMAS = {
    "accel_samples": SAMPLES_SCHEMA,
    "recording_files": FILES_SCHEMA,
    "upload_chunks": CHUNKS_SCHEMA,
    "recording_pairs": PAIRS_SCHEMA,
    "comparisons": COMPARISONS_SCHEMA,
    "axis_cutoffs": CUTOFFS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the upload area with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def samples(self) -> DataFrame:
        return self._read("accel_samples")

    @property
    def files(self) -> DataFrame:
        return self._read("recording_files")

    @property
    def chunks(self) -> DataFrame:
        return self._read("upload_chunks")

    @property
    def pairs(self) -> DataFrame:
        return self._read("recording_pairs")

    @property
    def comparisons(self) -> DataFrame:
        return self._read("comparisons")

    @property
    def cutoffs(self) -> DataFrame:
        return self._read("axis_cutoffs")
