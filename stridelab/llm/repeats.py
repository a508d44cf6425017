"""Removing long byte strings that occurred before, by sorting suffixes.

Sorting every suffix of a corpus would move it many times over.  But two equal
strings of ``length`` bytes also agree on which of their short inner strings
has the smallest hash.  So only suffixes that start at such anchors are
sorted, and only where an anchor occurs twice.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelab.llm.frames import small_side
from stridelab.sources.storage import materialise

#: Bytes of an anchor.
ANCHOR = 32
#: Texts whose anchors a task finds at once.
CHUNK = 256
#: Bytes of text for each part of the sorted suffixes.
PART_BYTES = 16 << 20
_FACTOR = 0x9E3779B97F4A7C15


def _slide(values: np.ndarray, width: int, take) -> np.ndarray:
    """``take`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = take(values[:-done], values[done:])
        done *= 2
    return take(values[:len(values) - width + done], values[width - done:]) if width > done else values


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, "i8"), np.zeros(0, "u8")
    powers = np.full(len(data), _FACTOR, "u8")
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    inverse = np.full(len(data), pow(_FACTOR, -1, 1 << 64), "u8")
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    sums = np.concatenate([np.zeros(1, "u8"), np.add.accumulate((np.frombuffer(data, "u1") + np.uint64(1)) * powers)])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1]
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width = length - ANCHOR + 1
    least = _slide(hashes, width, np.minimum)
    pad = np.zeros(width - 1, "u8")
    places = np.flatnonzero(hashes == _slide(np.concatenate([pad, least, pad]), width, np.maximum))
    return places, hashes[places]


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix; the first ``known`` bytes are equal."""
    end = min(len(a), len(b))
    while known < end and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def front_code(entries: list[tuple]) -> bytes:
    """A sorted run of ``(suffix, left, doc, place)``: of each suffix only
    what differs from the one before."""
    out, before = [], b""
    for suffix, left, doc, place in entries:
        same = _common(before, suffix, 0)
        out += [struct.pack("<HHHqq", same, len(suffix) - same, len(left), doc, place), suffix[same:], left]
        before = suffix
    return b"".join(out)


def _decode(run: bytes) -> Iterator[list]:
    """Entries of a run: ``[common prefix with the one before, suffix, ...]``."""
    at, before = 0, b""
    while at < len(run):
        same, rest, left, doc, place = struct.unpack_from("<HHHqq", run, at)
        at += 22
        before = before[:same] + run[at:at + rest]
        at += rest + left
        yield [same, before, run[at - left:at], doc, place]


def merge_runs(runs: list[bytes]) -> Iterator[list]:
    """Merge sorted runs with a loser tree that knows common prefixes.

    Every contender keeps the length of its common prefix with the last
    winner.  The longer one is the smaller string; only equal ones are
    compared, from there on.  Each entry comes with its common prefix with
    the one before it.
    """
    sources = [_decode(r) for r in runs]
    size = 1 << max(0, len(sources) - 1).bit_length()
    heads = [next(s, None) for s in sources] + [None] * (size - len(sources))
    losers = [0] * size

    def duel(a: int, b: int) -> tuple[int, int]:
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        same = _common(x[1], y[1], x[0])
        if x[1][same:same + 1] <= y[1][same:same + 1]:
            y[0] = same
            return a, b
        x[0] = same
        return b, a

    def play(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = duel(play(2 * node), play(2 * node + 1))
        return winner

    best = play(1)
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + size) // 2
        while node:
            best, losers[node] = duel(best, losers[node])
            node //= 2


def _repeated(group: list[list], length: int) -> Iterator[tuple[int, int, int]]:
    """``(doc, start, end)`` of what repeats earlier strings around an anchor.

    ``group``: entries that share the anchor, in sorted order.  A string can
    only occur twice if its part from the anchor on is in a common prefix with
    a neighbour in that order.
    """
    reach = [max(e[0] if i else 0, group[i + 1][0] if i + 1 < len(group) else 0) for i, e in enumerate(group)]
    seen, whole, last = {}, set(), None
    for (_, right, left, doc, place), most in sorted(zip(group, reach), key=lambda x: x[0][3:]):
        if (doc, place) == last:  # a repeated row
            continue
        last = doc, place
        if (left, right) in whole:
            if len(left) + len(right) >= length:
                yield doc, place - len(left), place + len(right)
            continue
        whole.add((left, right))
        text, covered = left + right, []
        for start in range(0, min(len(left), len(left) - length + most) + 1):
            string, here = text[start:start + length], (doc, place - len(left) + start)
            if seen.setdefault(string, here) < here:
                covered.append(here[1])
            else:
                seen[string] = here
        if covered:
            yield doc, covered[0], covered[-1] + length


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Bytes that are covered by a string of ``length`` bytes which also
    starts earlier: in a document with a smaller ``doc_id``, or before it in
    the same one.

    Returns every row's ``doc_id``, its ``text`` as UTF-8 ``bytes`` (null:
    none), and ``spans``: the maximal repeated runs as ``start`` and ``end``.
    Strings never cross documents.  Rows without a ``doc_id`` are left out;
    rows that repeat one are the same document.

    Whole copies of a text are settled by their hash and enter the search
    once.  A passage between different texts is compared in one group.  Places
    with the same surroundings are settled before that, in the task that reads
    them, and enter the group once.
    """
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = materialise(docs.select("doc_id", F.md5("text").alias("md5"), F.octet_length("text").alias("bytes")))
    firsts = prints.groupBy("md5").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = materialise(prints.join(firsts, "md5").where("doc_id != first").select(F.col("doc_id").alias("copy")))
    parts = max(1, -(-(prints.agg(F.sum("bytes")).first()[0] or 0) // PART_BYTES))

    def find(batches):
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.iloc[at:at + CHUNK]
                places, hashes = zip(*[anchors(t.encode(), length) for t in part["text"]])
                yield pd.DataFrame({"doc": np.repeat(part["doc_id"].to_numpy(), [len(p) for p in places]),
                                    "place": np.concatenate(places).astype("i4"),
                                    "hash": np.concatenate(hashes).view("i8")})

    def sort(batches):
        for batch in batches:
            first, later, runs = {}, [], {}
            for doc, text, wanted in zip(batch["doc_id"].tolist(), batch["text"], batch["wanted"]):
                data = text.encode()
                for w in wanted:
                    p = w["place"]
                    around = w["part"], data[p:p + length], data[max(0, p - length + ANCHOR):p]
                    here = doc, p
                    known = first.setdefault(around, here)
                    if known != here:  # all strings around the later one have occurred
                        first[around] = min(known, here)
                        doc_, p_ = max(known, here)
                        if len(around[1]) + len(around[2]) >= length:
                            later.append((doc_ % parts, doc_, p_ - len(around[2]), p_ + len(around[1])))
            for (part, right, left), here in first.items():
                runs.setdefault(part, []).append((right, left, *here))
            yield pd.DataFrame({"part": list(runs), "run": [front_code(sorted(r)) for r in runs.values()],
                                "doc": 0, "start": 0, "end": 0})
            merged = []
            for span in sorted(later):
                if merged and merged[-1][1] == span[1] and span[2] <= merged[-1][3]:
                    merged[-1] = *merged[-1][:3], max(merged[-1][3], span[3])
                else:
                    merged.append(span)
            if merged:
                yield pd.DataFrame(merged, columns=["part", "doc", "start", "end"]).assign(run=None)

    def merge(table: pd.DataFrame) -> pd.DataFrame:
        settled = table["run"].isna()
        spans, group = list(table.loc[settled, ["doc", "start", "end"]].itertuples(index=False, name=None)), []
        for entry in merge_runs(table.loc[~settled, "run"].tolist()):
            if entry[0] < ANCHOR:
                if len(group) > 1:
                    spans += _repeated(group, length)
                group = []
            group.append(entry)
        if len(group) > 1:
            spans += _repeated(group, length)
        return pd.DataFrame(spans, columns=["doc", "start", "end"])

    found = (docs.join(small_side(copies, 2_000_000), F.col("doc_id") == F.col("copy"), "left_anti")
             .mapInPandas(find, "doc long, place int, hash long"))
    twice = (found.withColumn("n", F.count("*").over(Window.partitionBy("hash"))).where("n > 1")
             .groupBy("doc").agg(F.collect_set(F.struct(
                 "place", F.pmod("hash", F.lit(parts)).cast("int").alias("part"))).alias("wanted")))
    spans = (docs.join(twice, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "wanted")
             .mapInPandas(sort, "part int, run binary, doc long, start int, end int").groupBy("part")
             .applyInPandas(merge, "doc long, start int, end int")
             .groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")))
    whole = copies.distinct().withColumnRenamed("copy", "_copy")
    runs = F.aggregate("found", F.expr("cast(array() as array<struct<start: int, end: int>>)"), lambda done, s: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.get(done, F.size(done) - 1)["start"].alias("start"),
            F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    size = F.octet_length("text")
    every = F.array(F.struct(F.lit(0).alias("start"), size.alias("end")))
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    return (docs.join(spans, F.col("doc_id") == F.col("doc"), "left")
            .join(whole, F.col("doc_id") == F.col("_copy"), "left")
            .select("doc_id", F.encode("text", "utf-8").alias("bytes"),
                    F.when(F.col("_copy").isNotNull(), F.when(size >= length, every).otherwise(none))
                    .otherwise(F.coalesce(runs, none)).alias("spans")))


def without_spans(data: Column, spans: Column) -> Column:
    """The bytes outside of sorted, separate spans."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data)))
    return F.aggregate(F.arrays_zip(starts.alias("a"), ends.alias("b")), F.lit(b""), lambda kept, s: F.concat(
        kept, F.substring(data, s["a"] + 1, s["b"] - s["a"])))
