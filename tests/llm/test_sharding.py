import zlib
from collections import defaultdict

from plain import sentences

from stridelab.llm.sharding import balanced_shards, schedule


def test_copies_stay_together_and_slots_have_no_gaps(odd_docs, odd_rows, no_docs):
    rows = balanced_shards(odd_docs, 4).collect()
    shard, slots = {}, defaultdict(list)
    texts = {r[0]: r[1] or "" for r in odd_rows}
    for r in rows:
        text = texts[r.doc_id]
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert shard.setdefault(text, r.shard) == r.shard
        slots[r.shard].append(r.slot)
    assert len(rows) == len(odd_rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(no_docs, 4).count() == 0


def test_sizes_are_nearly_equal(spark):
    docs = spark.createDataFrame([(i, sentences(i // 3, 5 + i % 97)) for i in range(3000)], "doc_id long, text string")
    load = [r["sum(size)"] for r in balanced_shards(docs, 16).groupBy("shard").sum("size").collect()]
    assert len(load) == 16 and max(load) - min(load) < 0.01 * max(load)


def test_schedule_takes_the_longest_first():
    assert schedule({"a": 3, "b": 3, "c": 2, "d": 2, "e": 2}, 2) == {"a": 0, "b": 1, "c": 0, "d": 1, "e": 0}
