"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table, and returns a table
with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelab.llm.boilerplate import drop_shared_lines
from stridelab.llm.contamination import drop_contaminated
from stridelab.llm.language import drop_unidentified, learn_languages
from stridelab.llm.queries import SITES, packed_documents
from stridelab.llm.simhash import drop_near_copies
from stridelab.sources.storage import scratch_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages of the labelled documents."""
    return drop_unidentified(docs, learn_languages(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that unrelated pages of ten or more sites share."""
    return drop_shared_lines(docs, SITES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, words=3, distance=2)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", remove_boilerplate),
    ("near copies", remove_near_copies),
    ("benchmarks", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder of tables.

    Every stage's result is written to the shared scratch folder and read
    again, so that a lost executor costs no more than one stage.
    """
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
