import re
from collections import Counter

import xxhash
from plain import components

from stridelab.llm.components import connected_components
from stridelab.llm.simhash import drop_near_copies, near_pairs, simhash_groups


def plain_fingerprint(text, words):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not tokens:
        return 0
    runs = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    bits = Counter()
    for run in runs:
        h = xxhash.xxh64_intdigest(run.encode(), 42)
        bits.update(b for b in range(64) if h >> b & 1)
    return sum(1 << b for b in range(64) if 2 * bits[b] > len(runs))


def test_groups_of_odd_rows(odd_docs, odd_rows):
    want = [plain_fingerprint(r[1], 3) for r in odd_rows]
    ids = [r[0] for r in odd_rows]
    links = [(a, b) for a, x in zip(ids, want) for b, y in zip(ids, want) if (x ^ y).bit_count() <= 2]
    reach = components(ids, links)
    got = simhash_groups(odd_docs, 3, 2).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == sorted(
        (i, f, reach[i]) for i, f in zip(ids, want))


def test_drop_keeps_one_of_each_group_and_all_columns(odd_docs, no_docs):
    kept = drop_near_copies(odd_docs, 3, 2)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 5, 8, 9, 10]
    assert drop_near_copies(no_docs, 3, 2).count() == 0


def test_pairs_match_all_against_all(spark):
    import random
    r = random.Random(5)
    values = {r.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(4):
            values.add(v ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))))
    values |= {0, 1, 3, (1 << 64) - 1, 1 << 63}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance, segments in ((2, 2), (3, 3), (3, 2)):
        got = {tuple(p) for p in near_pairs(prints, distance, segments).collect()}
        assert got == {(a, b) for a in signed for b in signed
                       if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_components_of_paths_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    edges += [(300, 300), (301, None), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 130)} | {200: 200, 201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
