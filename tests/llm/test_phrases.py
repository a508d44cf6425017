import random
import re
from collections import Counter

import pytest

from stridelab.llm.phrases import collocations


def plain_collocations(rows, least, top, absorbed=50):
    """Every step as it is defined, phrase by phrase."""
    lower = {i: i + 32 for i in range(65, 91)}
    counts, result = {}, []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        good = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in good.items():
            if len(p) == 2 and any(100 * c >= absorbed * a and p in (q[:2], q[1:]) for q, c in good.items() if len(q) == 3):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def made_up(seed: int, words: int) -> str:
    """Few made-up words, so that many phrases repeat, and all separators."""
    r = random.Random(seed)
    known = ["New", "york", "ab", "é", "É", "x y", "c", "d's", "ef", " "]
    return "".join(r.choice(known) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\r\n", ".", "; ", "\x0b"])
                   for _ in range(words))


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_equals_plain_counts(spark, odd_rows, coalesce):
    # Without merged partitions, the sorted streams are cut in several places.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    rows = [(r.choice(["en", "fr", None]), made_up(i, i)) for i in range(120) for r in [random.Random(i)]]
    rows += [(r[2], r[1]) for r in odd_rows] + [("en", "the the the the " * 40), ("fr", "new york " * 30)]
    docs = spark.createDataFrame([(*x, "x", "y") for x in rows], "lang string, text string, n string, phrase string")
    got = sorted(map(tuple, collocations(docs.repartition(5), 10, 60).collect()))
    assert got == plain_collocations(rows, 10, 60) and len(got) > 100
    every = sorted(map(tuple, collocations(docs, 2, 100_000, 80).collect()))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert every == plain_collocations(rows, 2, 100_000, 80)


def test_large_counts_stay_exact(spark):
    # Products of these counts pass 64 bits only after the factor of a million.
    rows = [("en", "a b " * 3000 + "c " * 70_000)] * 60
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs).collect())) == plain_collocations(rows, 10, 2000)


def test_nothing_to_count(spark, no_docs):
    assert collocations(no_docs).collect() == []
