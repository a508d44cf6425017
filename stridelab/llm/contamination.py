"""Finding passages of benchmark items in documents, with Spark SQL alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelab.llm.frames import small_side
from stridelab.sources.storage import materialise

#: Bits in which the fingerprints of similar passages may differ.  At a
#: similarity of 0.8 ten differ on average, with a deviation of three.
RADIUS = 22


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it appears."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words: letters and digits, any case."""
    tokens = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    hashes = _once(tokens, lambda w: F.transform(w, lambda x, i: F.when(
        i + words <= F.size(w), F.xxhash64(x, *[F.get(w, i + k) for k in range(1, words)]))))
    return F.filter(hashes, lambda h: h.isNotNull())


def _fingerprint(hashes: Column) -> Column:
    """SimHash: the bits set in over half the hashes."""
    ones = F.aggregate(hashes, F.array_repeat(F.lit(0), 64), lambda total, h: F.transform(
        total, lambda n, bit: n + F.getbit(h, bit).cast("int")))
    return _once(F.size(hashes), lambda size: F.aggregate(ones, F.lit(0).cast("long"), lambda total, n: F.shiftleft(
        total, 1).bitwiseOR(F.when(2 * n > size, 1).otherwise(0).cast("long"))))


def _block_masks(blocks: int) -> Column:
    """The fingerprint's bits in ``blocks`` parts of nearly equal width."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5,
                       similarity: float = 0.8) -> DataFrame:
    """Passages of documents that are similar to a benchmark item.

    A passage is as long as the item, in shingles of ``words`` words, and is
    reported if the two bags of shingles have a weighted Jaccard similarity
    of at least ``similarity``.  Case and punctuation don't matter.

    A similar passage holds most of the item's shingles, so each shared one
    tells where the item would start in the document.  Parts of the item can
    have moved, so passages that start at a shared shingle are tried too, if
    enough shared ones follow: any similar passage can be shifted to such a
    start without losing one.  The passages get SimHash fingerprints; one
    within the radius agrees with the item's in at least one block of bits,
    and those are compared shingle by shingle.

    Returns ``doc_id``, ``item_id``, ``start`` (shingles of the document
    before the passage) and ``similarity``.  Null and empty texts, and items
    of fewer than ``words`` words, match nothing; a repeated item or document
    is reported once.
    """
    items = materialise(benchmark.select(F.col("item_id").alias("item"), _shingles(F.col("text"), words).alias("wanted"))
                         .where(F.size("wanted") > 0)
                         .select("item", "wanted", F.size("wanted").alias("n"), _fingerprint(F.col("wanted")).alias("fp"))
                         .distinct())
    places = items.select("item", "n", F.posexplode("wanted").alias("q", "shingle"))
    found = (docs.select(F.col("doc_id").alias("doc"), F.posexplode(_shingles(F.col("text"), words)).alias("p", "hash"))
             .join(small_side(places.select(F.col("shingle").alias("hash")).distinct()), "hash"))
    hits = materialise(found.distinct())
    starts = hits.join(small_side(places), hits["hash"] == places["shingle"])
    enough = (starts.groupBy("doc", "item", "n").agg(F.count_distinct("p").alias("shared"))
              .where(F.col("shared") >= similarity * F.col("n")).select("doc", "item"))
    likely = starts.join(enough, ["doc", "item"])
    # In lengths of the item, the last place of a passage is less than 1 from its first.
    follow = F.expr("count(*) over (partition by doc, item order by p / n "
                    "range between current row and 0.9999999D following)")
    moved = (likely.select("doc", "item", "n", "p").distinct().withColumn("follow", follow)
             .where(F.col("follow") >= similarity * F.col("n")).select("doc", "item", "n", F.col("p").alias("start")))
    windows = materialise(likely.select("doc", "item", "n", (F.col("p") - F.col("q")).alias("start"))
                           .union(moved).distinct())
    texts = docs.select("doc_id", "text")
    by_doc = windows.groupBy("doc").agg(F.collect_list(F.struct("item", "n", "start")).alias("asked"))
    passages = (texts.join(small_side(by_doc), F.col("doc_id") == F.col("doc"))
                .select("doc", _shingles(F.col("text"), words).alias("all"), "asked")
                .select("doc", "all", F.explode("asked").alias("w")))
    first = F.greatest(F.lit(0), F.least("w.start", F.size("all") - F.col("w.n")))
    passages = (passages.select("doc", F.col("w.item").alias("item"), first.alias("start"),
                                F.slice("all", first + 1, F.col("w.n")).alias("passage")).distinct())
    apart = _fingerprint(F.col("passage")).bitwiseXOR(F.col("fp"))
    close = (passages.join(small_side(items), "item").withColumn("apart", apart)
             .where(F.exists(_block_masks(RADIUS + 1), lambda m: F.col("apart").bitwiseAND(m) == 0)
                    & (F.bit_count("apart") <= RADIUS)))
    shared = (close.select("doc", "item", "start", "n", F.size("passage").alias("m"),
                           F.explode("passage").alias("shingle"))
              .groupBy("doc", "item", "start", "n", "m", "shingle").agg(F.count("*").alias("here"))
              .join(small_side(places.groupBy("item", "shingle").agg(F.count("*").alias("there"))),
                    ["item", "shingle"])
              .groupBy("doc", "item", "start", "n", "m").agg(F.sum(F.least("here", "there")).alias("both")))
    return (shared.withColumn("similarity", F.col("both") / (F.col("n") + F.col("m") - F.col("both")))
            .where(F.col("similarity") >= similarity)
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "start", "similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5,
                      similarity: float = 0.8) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    hit = benchmark_passages(docs, benchmark, words, similarity).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["_hit"], "left_anti")
