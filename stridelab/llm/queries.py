"""The operators with their usual settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelab.llm import (alignment, boilerplate, contamination, language, packing, phrases, private_data, records,
                           repeats, sharding, simhash, toxicity, vectors)
from stridelab.sources.storage import materialise, remove_folder, scratch_folder

SEQUENCE_TOKENS = 2048
SITES = 10


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), 0, SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packed_documents(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups: 3-word shingles, at most 2 of 64 bits apart."""
    groups = simhash.simhash_groups(_table(spark, tables_dir, "documents"), words=3, distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards with near equal bytes."""
    return (sharding.balanced_shards(_table(spark, tables_dir, "documents"), 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sites share."""
    return boilerplate.drop_shared_lines(_table(spark, tables_dir, "documents"), SITES)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    folder = scratch_folder(spark, "token-records")
    records.write_token_records(_table(spark, tables_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"), 2)
    read = materialise(records.read_token_records(spark, folder)
                        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    remove_folder(spark, folder)
    return read


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.learn_languages(docs.where(~held_out))
    return (language.identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def leaked_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination.benchmark_passages(_table(spark, tables_dir, "documents"),
                                            _table(spark, tables_dir, "benchmark"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between all vectors of equal label, from cosine 0.98."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"), 0.98)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and spans."""
    docs = _table(spark, tables_dir, "documents")
    found = private_data.private_spans(docs, private_data.learn_field(docs))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    place = F.create_map(*[F.lit(x) for i, k in enumerate(private_data.KINDS) for x in (k, i)])
    every = F.transform(F.array_sort(F.transform(
        F.concat("exact", "added"), lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"),
                                                       s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    counts = [F.expr(f"cast(size(filter(exact, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("exact")), 256).alias("base_sha256"),
                        joined(every).alias("spans"), F.size("added").cast("long").alias("n_added"),
                        (F.size("exact") + F.size("added")).cast("long").alias("n_spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the bytes of earlier strings of 100 bytes."""
    found = repeats.repeated_spans(_table(spark, tables_dir, "documents"), 100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2(repeats.without_spans(F.col("bytes"), F.col("spans")), 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language, over all documents."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer agree on all documents."""
    return alignment.token_alignment(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                     _tokenizer("piece_bpe_32k.model"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth are never learned from."""
    docs, held_out = _table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = _table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.learn_toxicity(docs.where(~held_out), known.where("toxic = 1"), prior)
    scored = toxicity.toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
