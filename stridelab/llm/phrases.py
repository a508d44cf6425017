"""Phrases whose words belong together, from exact counts of a whole corpus.

Phrases of one, two and three words are counted one length after the other.
A phrase can only be frequent if its parts are, so each pass looks at a bitmap
of the frequent phrases one word shorter and leaves out most of the rest.  The
frequent counts then lie as two sorted streams, one in the order of their
first words and one in that of their last words.  In the first, every phrase
comes right after its own beginnings, and in the second after its own endings,
so one pass over each gives the counts of all parts.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelab.sources.storage import materialise

LONGEST = 3
#: Bytes of text, and words, that are counted in one go.
CHUNK, SLICE = 6_000_000, 1_000_000
#: Bytes of text that are split into words in one go.
TEXTS = 500_000
#: Bits of the bitmaps.  A fuller one lets more rare phrases through, which
#: are then counted in vain.
BITS = 1 << 27
_UPPER = bytes(range(65, 91))
_TABLE = bytes.maketrans(_UPPER + b"\t.,;:!?\x0b\x0c\r", _UPPER.lower() + b" " + b"\n" * 9)


def words_of(texts: list[bytes]) -> list[bytes]:
    """Words of all texts, with a line end between pieces: phrases don't
    cross stops, commas, colons, semicolons, exclamation or question marks,
    line ends or the ends of texts."""
    return [w for w in b"\n".join(texts).translate(_TABLE).replace(b"\n", b" \n ").split(b" ") if w]


class Words:
    """Words of many texts as numbers.  Their texts come a few at a time, so
    only distinct words are kept as text."""

    def __init__(self):
        self.places = defaultdict(count().__next__)
        self.end = self.places[b"\n"]
        self.runs = []

    def add(self, texts: list[bytes]) -> None:
        words = words_of(texts)
        self.runs += [np.fromiter(map(self.places.__getitem__, words), "i4", len(words)), np.array([self.end], "i4")]


def _known(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bits = bits & np.uint64(BITS - 1)
    return bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype("u1") & 1 > 0


def count_slice(vocabulary: list[bytes], ids: np.ndarray, size: int,
                bitmap: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``size`` words and how often they occur.  ``ids``
    are places in the vocabulary, where a line end comes first."""
    if len(vocabulary) > SLICE + LONGEST:  # a phrase of three places has to fit 63 bits
        used, ids = np.unique(np.append(ids, 0), return_inverse=True)
        vocabulary, ids = [vocabulary[i] for i in used.tolist()], ids[:-1]
    runs = [ids[i:len(ids) - size + 1 + i] for i in range(size)]
    keep = np.ones(len(runs[0]), bool)
    for run in runs:
        keep &= run != 0
    if size > 1:
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in vocabulary), "u8", len(vocabulary))
        for run, after in zip(runs, runs[1:] if size > 2 else [None] * size):
            keep &= _known(bitmap, hashes[run] if after is None else hashes[run] ^ hashes[after] << np.uint64(1))
    key = np.zeros(int(keep.sum()), "i8")
    for run in runs:
        key = key * len(vocabulary) + run[keep]
    key, n = np.unique(key, return_counts=True)
    parts = []
    for _ in range(size):
        key, last = np.divmod(key, len(vocabulary))
        parts.insert(0, pa.array(vocabulary, pa.binary()).take(pa.array(last)))
    return (pc.binary_join_element_wise(*parts, b" ") if size > 1 else parts[0]), n


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Bits of the hashes of frequent phrases of one or two words: a few
    megabytes, however many there are."""
    hashes = [F.xxhash64(F.col("words")[i]) for i in range(2)]
    mixed = F.when(F.size("words") > 1, hashes[0].bitwiseXOR(F.shiftleft(hashes[1], 1))).otherwise(hashes[0])
    place = (mixed.bitwiseAND(F.lit(BITS - 1)) + 1).alias("place")
    rows = (phrases.select(place).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bitmap = np.zeros(BITS // 8, "u1")
    for row in rows:
        bits = np.frombuffer(row["bits"], "u1")
        bitmap[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return bitmap


def _counts(docs: DataFrame, size: int, bitmap: np.ndarray | None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of ``size`` words that
    can be frequent; for single words also their total, without a phrase."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def phrases_of(batches):
        waiting, fresh, held, new = defaultdict(Words), defaultdict(list), 0, 0

        def number():
            for lang, texts in fresh.items():
                waiting[lang].add(texts)
            fresh.clear()

        def rows():
            number()
            for lang in list(waiting):
                words = waiting.pop(lang)
                vocabulary, ids = list(words.places), np.concatenate(words.runs)
                del words
                for at in range(0, len(ids), SLICE):
                    phrases, n = count_slice(vocabulary, ids[at:at + SLICE + size - 1], size, shared.value)
                    phrases, n = phrases.cast(pa.string()), pa.array(n, pa.int64())
                    if size == 1:
                        yield pa.record_batch([pa.array([lang]), pa.array([None], pa.string()), pa.array([pc.sum(n).as_py() or 0])],
                                              ["lang", "phrase", "n"])
                    for i in range(0, len(n), 100_000):
                        part = n[i:i + 100_000]
                        yield pa.record_batch([pa.array([lang] * len(part), pa.string()), phrases[i:i + 100_000], part],
                                              ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                text = text.as_py()
                fresh[lang].append(text)
                held, new = held + len(text), new + len(text)
                if new > TEXTS:
                    number()
                    new = 0
                if held > CHUNK:
                    yield from rows()
                    held = 0
        yield from rows()

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (texts.mapInArrow(phrases_of, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")))


def _parts_seen(counts: DataFrame, order: str, name: str) -> DataFrame:
    """Counts of the phrases that each one begins with, in the sorted stream
    of ``order``: the latest count of each length before it."""
    stream = materialise(counts.repartitionByRange("lang", order).withColumn("part", F.spark_partition_id()))
    sizes = range(1, LONGEST)
    of_size = lambda k: F.when(F.size(order) == k, F.col("n"))
    ends = stream.groupBy("part").agg(*[F.max_by(of_size(k), F.when(F.size(order) == k, F.struct("lang", order)))
                                        .alias(f"_{k}") for k in sizes])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part of the stream
    ends = ends.select("part", *[F.last(f"_{k}", ignorenulls=True).over(earlier).alias(f"_{k}") for k in sizes])
    before = Window.partitionBy("part").orderBy("lang", order).rowsBetween(Window.unboundedPreceding, 0)
    seen = [F.last(of_size(k), ignorenulls=True).over(before).alias(f"{name}{k}") for k in sizes]
    return (stream.select("*", *seen).join(ends, "part")
            .select("lang", "words", "n", *[F.coalesce(f"{name}{k}", f"_{k}").alias(f"{name}{k}") for k in sizes])
            .where(F.size("words") > 1))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase that occurs ``a`` times is cut where that leaves the lowest
    score, a million times a * a / (l * r), rounded down, for parts that
    occur l and r times (the first such place).  Phrases that occur fewer
    than ``least`` times don't count.  Nor do those inside a longer such
    phrase that occurs at least ``absorbed`` percent as often.

    Returns ``lang`` (``und`` where it is null), ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``.  Null and empty
    texts have no words; repeated rows count each time.
    """
    totals, found, bitmap = None, [], None
    for size in range(1, LONGEST + 1):
        counts = _counts(docs, size, bitmap).where((F.col("n") >= least) | F.col("phrase").isNull())
        counts = materialise(counts.withColumn("words", F.split("phrase", " ")))
        if size == 1:
            totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
        found.append(counts.where("phrase is not null").select("lang", "words", "n"))
        if size < LONGEST:
            bitmap = _bitmap(found[-1])
    every = found[0].union(found[1]).union(found[2])
    every = every.withColumn("backwards", F.reverse("words"))
    left, right = _parts_seen(every, "words", "l"), _parts_seen(every, "backwards", "r")
    longer = (found[-1].select("lang", "n", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("words"))
              .groupBy("lang", "words").agg(F.max("n").alias("longer")))
    whole = lambda c: F.col(c).cast("decimal(18,0)")

    def cut(k: int, size: int):
        l, r = f"l{k}", f"r{size - k}"
        score = F.call_function("div", whole("n") * whole("n") * 1_000_000, whole(l) * whole(r))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))

    best = F.when(F.size("words") == 2, cut(1, 2)).otherwise(F.least(cut(1, 3), cut(2, 3)))
    phrases = (left.join(right.drop("n").hint("merge"), ["lang", "words"]).join(longer.hint("merge"), ["lang", "words"], "left")
               .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("n")))
               .select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), best.alias("best"))
               .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of each part of a language first, so that no task ranks all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    nth = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    some = phrases.withColumn("part", part).withColumn("rank", nth("lang", "part")).where(F.col("rank") <= top)
    return (some.withColumn("rank", nth("lang")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
