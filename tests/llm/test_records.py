import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stridelab.llm.records import masked_crc32c, read_token_records, write_token_records


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def test_checksums():
    assert plain_crc32c(b"123456789") == 0xE3069283
    parts = [b"123456789", b"abcd", os.urandom(255), os.urandom(256), os.urandom(257), os.urandom(3000), b"\0" * 40]
    want = [((c >> 15 | c << 17) + 0xA282EAD8) % (1 << 32) for c in map(plain_crc32c, parts)]
    assert masked_crc32c(parts).tolist() == want


def test_round_trip(spark, odd_docs, odd_rows, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_records(odd_docs.repartition(3), f"{scratch_dir}/records", path, 2)
    rows = read_token_records(spark, f"{scratch_dir}/records").orderBy("start").collect()
    plain, start = Tokenizer.from_file(path), 0
    assert len(rows) == len(odd_rows)
    for r, (doc_id, text, *_) in zip(rows, sorted(odd_rows, key=lambda x: x[0])):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(want))
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        start += len(want)
    index = spark.read.parquet(f"{scratch_dir}/records/index").where("doc_id = 9").first()
    with open(f"{scratch_dir}/records/{index.file}", "rb") as f:  # one record alone
        f.seek(index["at"])
        record = f.read(index["size"])
    assert int.from_bytes(record[:8], "little") == len(record) - 16
    assert int.from_bytes(record[12:20], "little") == 9


def test_damage_is_found(spark, odd_docs, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_records(odd_docs, f"{scratch_dir}/records", path, 2)
    name = max((f for f in os.listdir(f"{scratch_dir}/records") if f.startswith("tokens")),
               key=lambda f: os.path.getsize(f"{scratch_dir}/records/{f}"))
    with open(f"{scratch_dir}/records/{name}", "r+b") as f:
        f.seek(-6, 2)
        byte = f.read(1)
        f.seek(-6, 2)
        f.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception, match="damaged"):
        read_token_records(spark, f"{scratch_dir}/records").collect()


def test_empty_table(spark, no_docs, scratch_dir):
    write_token_records(no_docs, f"{scratch_dir}/records", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    assert read_token_records(spark, f"{scratch_dir}/records").count() == 0
