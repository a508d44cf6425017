"""Near-duplicate texts by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.llm.components import connected_components
from stridelab.sources.storage import materialise

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype="u1")[:, None], axis=1, bitorder="little").astype("i8")


def fingerprint(text: str | None, words: int) -> int:
    """Majority of the 64 hash bits over all shingles of ``words`` words.

    A-Z count as a-z; ASCII white space separates words; repeated shingles
    count each time.  A text of fewer words is one shingle; one without any
    word, or null, has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    stops = ends[words - 1:].tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    octets = hashes.view("u1").reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every text."""

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in text], dtype="i8")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_pairs(prints: DataFrame, distance: int, segments: int = 2) -> DataFrame:
    """All pairs of distinct ``fingerprint`` values that differ in 1 to
    ``distance`` bits, as columns ``a`` and ``b``.

    Multi-index hashing: fingerprints that close differ in at most
    ``distance // segments`` bits of some segment.  So a fingerprint looks up
    the values within that distance of its segment in the segment's table,
    and the full distance decides.  Of two segments that differ, only the one
    with a 0 at the lowest differing bit asks for the other.
    """
    width = 64 // segments
    probes = []
    for s in range(segments):
        bits = range(s * width, 64 if s == segments - 1 else (s + 1) * width)
        own = sum(1 << b for b in bits)
        for r in range(distance // segments + 1):
            for flipped in combinations(bits, r):
                probes.append((s, _signed(own), _signed(sum(1 << b for b in flipped)),
                               _signed(1 << flipped[0]) if flipped else 0))

    def probe(*values: int):
        return F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(("s", "own", "flip", "low"), values)])

    fp = F.col("fingerprint")
    exact = F.array(*[probe(*p) for p in probes if p[2] == 0])
    table = (prints.select(fp, F.explode(exact).alias("p"))
             .select(F.col("p.s").alias("segment"), fp.bitwiseAND(F.col("p.own")).alias("value"), fp.alias("b")))
    asked = (prints.select(fp, F.explode(F.array(*[probe(*p) for p in probes])).alias("p"))
             .where(fp.bitwiseAND(F.col("p.low")) == 0)
             .select(F.col("p.s").alias("segment"), F.col("p.flip").alias("flip"),
                     fp.bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.own")).alias("value"), fp.alias("a")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    once = (F.col("flip") != 0) | (F.col("a") < F.col("b"))
    joined = asked.join(table, (asked["segment"] == table["segment"]) & (asked["value"] == table["value"])
                        & close & once)
    return joined.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``distance`` bits apart.

    Returns every row's ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest ``doc_id`` reachable through links.  Copies share a fingerprint
    and enter the search once.
    """
    prints = materialise(fingerprints(docs, words))
    first = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    pairs = near_pairs(first.select("fingerprint"), distance)
    edges = (pairs.join(first.toDF("a", "x"), "a").join(first.toDF("b", "y"), "b").select("x", "y"))
    groups = (first.join(connected_components(edges), first["first"] == F.col("node"), "left")
              .select(F.col("fingerprint").alias("_of"), F.coalesce("component", "first").alias("component_id")))
    return (prints.join(groups, F.col("fingerprint") == F.col("_of"))
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_copies(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """The documents without near copies: of each group the one with the
    smallest ``doc_id`` stays.  Columns stay as they are."""
    groups = simhash_groups(docs, words, distance)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
