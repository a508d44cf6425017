import os
import random

import pytest
from plain import sentences
from pyspark.sql import functions as F

from stridelab.llm.repeats import front_code, merge_runs, repeated_spans, without_spans


def plain_spans(rows, length):
    """By looking up every string of that length."""
    seen, spans = set(), {}
    for doc_id, text in sorted({(d, t) for d, t in rows}, key=lambda x: x[0]):
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered.update(range(i, i + length))
            seen.add(data[i:i + length])
        edges = [i for i in range(len(data) + 1) if (i in covered) != (i - 1 in covered)]
        spans[doc_id] = (data, list(zip(edges[::2], edges[1::2])))
    return spans


def check(spark, rows, length=100):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_spans(docs, length)
    got = found.select("doc_id", "bytes", "spans", without_spans(F.col("bytes"), F.col("spans")).alias("kept")).collect()
    want = plain_spans(rows, length)
    assert len(got) == len(rows)
    for r in got:
        data, spans = want[r.doc_id]
        assert [tuple(s) for s in r.spans] == spans, r.doc_id
        assert bytes(r.kept) == b"".join(data[a:b] for a, b in zip([0, *(e for _, e in spans)],
                                                                   [*(s for s, _ in spans), len(data)]))
    return want


def test_passages_copies_and_odd_rows(spark, odd_rows):
    r = random.Random(9)
    texts = [sentences(i, r.randint(5, 150)) for i in range(60)]
    shared = [sentences(900 + i, 40) for i in range(4)]
    for i in range(60):  # passages, near copies and overlaps of exactly 99 to 101 bytes
        texts.append(f"{texts[i][:r.randint(0, 300)]} {r.choice(shared)} {texts[-1][-r.randint(90, 110):]}")
    texts += [texts[3]] * 5 + [texts[4][:99], texts[5][:100], "a" * 500, "ab" * 300, "é" * 120, shared[0] * 3]
    order = list(range(len(texts)))
    r.shuffle(order)
    rows = list(zip(order, texts)) + [(1000 + x[0], x[1]) for x in odd_rows]
    want = check(spark, rows)
    assert sum(len(s) for _, s in want.values()) > 60


def test_empty_table(spark):
    assert repeated_spans(spark.createDataFrame([], "doc_id long, text string"), 100).count() == 0


@pytest.mark.parametrize("runs", [1, 2, 3, 7, 16])
def test_merge_gives_sorted_order_and_common_prefixes(runs):
    r = random.Random(runs)
    made = [sorted((bytes(r.choices(b"ab", k=r.randint(0, 40))), b"left", i, j) for j in range(r.randint(0, 60)))
            for i in range(runs)]
    got = list(merge_runs([front_code(m) for m in made]))
    assert [g[1] for g in got] == sorted(e[0] for m in made for e in m)
    assert sorted(tuple(g[1:]) for g in got) == sorted(e for m in made for e in m)
    for a, b in zip(got, got[1:]):
        assert b[0] == len(os.path.commonprefix([a[1], b[1]]))
