"""Token ids in files of framed records, with an index for shuffled reads.

A record is framed as in the common record files of training pipelines: the
payload's length (8 bytes), its masked CRC-32C (4), the payload, and the
payload's masked CRC-32C (4), all little-endian.  The payload is the document
id (8 bytes) and the token ids, 2 bytes each if the vocabulary allows, else 4.
"""

from __future__ import annotations

import struct
import uuid
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelab.llm.tokens import encoder

POLYNOMIAL = 0x82F63B78
BLOCK = 256
CHUNK = 256


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC of each byte value followed by 0 to 7 zero bytes; and what BLOCK
    zero bytes make of each of the four bytes of a CRC."""
    one = np.arange(256, dtype="u4")
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(POLYNOMIAL), one >> 1)
    steps = [one]
    for _ in range(7):
        steps.append(steps[-1] >> 8 ^ one[steps[-1] & 255])
    shift = np.arange(256, dtype="u4") << np.arange(0, 32, 8, dtype="u4")[:, None]
    for _ in range(BLOCK):
        shift = shift >> 8 ^ one[shift & 255]
    return np.stack(steps), shift


def masked_crc32c(parts: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each of several byte strings of at least 4 bytes.

    Works on all blocks of all strings at once: zeros in front don't change a
    CRC that starts at 0, so every string is padded to whole blocks.
    """
    steps, shift = _tables()
    blocks = np.array([-(-len(p) // BLOCK) for p in parts])
    stops = np.cumsum(blocks)
    data = np.zeros(int(stops[-1]) * BLOCK, "u1")
    for part, stop in zip(parts, (stops * BLOCK).tolist()):
        data[stop - len(part):stop] = np.frombuffer(part, "u1")
        data[stop - len(part):stop - len(part) + 4] ^= 255  # the usual start value
    words = data.view("<u4").reshape(-1, BLOCK // 4)
    crc = np.zeros(len(words), "u4")
    for i in range(0, BLOCK // 4, 2):
        low, high = words[:, i] ^ crc, words[:, i + 1]
        crc = steps[7][low & 255] ^ steps[6][low >> 8 & 255] ^ steps[5][low >> 16 & 255] ^ steps[4][low >> 24]
        crc ^= steps[3][high & 255] ^ steps[2][high >> 8 & 255] ^ steps[1][high >> 16 & 255] ^ steps[0][high >> 24]
    total = np.zeros(len(parts), "u4")
    order = np.argsort(-blocks, kind="stable")
    longest = blocks[order]
    for i in range(int(longest[0]), 0, -1):  # the i-th block from the end
        live = order[:np.searchsorted(-longest, -i, "right")]
        t = total[live]
        t = shift[0][t & 255] ^ shift[1][t >> 8 & 255] ^ shift[2][t >> 16 & 255] ^ shift[3][t >> 24]
        total[live] = t ^ crc[stops[live] - i]
    total = ~total
    return (total >> 15 | total << 17) + np.uint32(0xA282EAD8)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the tokens of every document, in ascending ``doc_id`` order.

    ``folder`` is on a file system that all executors reach.  Each task
    writes one file; the table ``index`` beside them has ``doc_id``,
    ``shard``, ``file``, ``at`` (the record's first byte), ``size`` and
    ``n_tokens``.  A task that runs again writes a new file, and only the
    files that the index names count.  Every document ends with ``end_id``;
    a null or empty text is that id alone.
    """

    def write(batches):
        encode, shard = encoder(tokenizer), TaskContext.get().partitionId()
        width = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        store, path = _open(folder)
        name, at = f"tokens-{shard:06d}-{uuid.uuid4().hex}.{width[1:]}", 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for i in range(0, len(batch), CHUNK):
                    part = batch.iloc[i:i + CHUNK]
                    ids = [np.append(np.frombuffer(x, "<u4"), end_id).astype(width)
                           for x in encode.encode(list(part["text"]))]
                    loads = [struct.pack("<q", d) + x.tobytes() for d, x in zip(part["doc_id"].tolist(), ids)]
                    heads = [struct.pack("<Q", len(x)) for x in loads]
                    sums = masked_crc32c(heads + loads).astype("<u4")
                    sizes = np.array([len(x) + 16 for x in loads])
                    for head, a, load, b in zip(heads, sums, loads, sums[len(loads):]):
                        out.write(b"".join((head, a.tobytes(), load, b.tobytes())))
                    yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shard": shard, "file": name,
                                        "at": at + np.cumsum(sizes) - sizes, "size": sizes,
                                        "n_tokens": [len(x) for x in ids]})
                    at += int(sizes.sum())

    store, path = _open(folder)
    store.create_dir(path)
    (docs.select("doc_id", "text").where("doc_id is not null")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(write, "doc_id long, shard int, file string, at long, size long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def _records(stream):
    """Payloads of a file, one by one; a damaged one is an error."""
    while head := stream.read(12):
        load = stream.read(struct.unpack("<Q", head[:8])[0])
        yield head[:8], head[8:], load, stream.read(4)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, from the files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    Raises an error if a checksum doesn't match.
    """

    def read(batches):
        store, path = _open(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"].tolist()):
                with store.open_input_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
                    held, size = [], 0
                    for record in _records(stream):
                        held.append(record)
                        size += len(record[2])
                        if size > 1 << 22:
                            rows, start = _checked(name, held, start)
                            yield rows
                            held, size = [], 0
                    if held:
                        yield _checked(name, held, start)[0]

    files = (spark.read.parquet(f"{folder}/index").groupBy("shard", "file")
             .agg(F.sum("n_tokens").alias("n_tokens")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return starts.repartition(max(1, files.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _checked(name: str, records: list[tuple], start: int) -> tuple[pd.DataFrame, int]:
    heads, head_sums, loads, sums = zip(*records)
    if masked_crc32c([*heads, *loads]).astype("<u4").tobytes() != b"".join([*head_sums, *sums]):
        raise ValueError(f"a record of {name} is damaged")
    ids = [np.frombuffer(x, f"<{name[-2:]}", offset=8).astype("<u4") for x in loads]
    n = np.array([len(x) for x in ids])
    rows = pd.DataFrame({"doc_id": [struct.unpack("<q", x[:8])[0] for x in loads],
                         "start": start + np.cumsum(n) - n, "n_tokens": n, "ids": [x.tobytes() for x in ids]})
    return rows, start + int(n.sum())
