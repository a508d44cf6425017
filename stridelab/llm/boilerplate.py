"""Removing lines that many unrelated pages of many sites share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stridelab.llm.frames import small_side
from stridelab.sources.storage import materialise


#: A sketch's estimate this far from the threshold is trusted; nearer ones
#: are counted exactly.  Over five standard errors of a sketch of 2^12 cells.
MARGIN = 0.1
DOCS_PER_FAMILY = 4
#: Independent hashes whose minima tell families apart.
HASHES = 64
_SEEDS = np.random.default_rng(1).integers(0, 1 << 63, HASHES, dtype="u8")


def _line_hashes(text):
    return F.transform(F.split(text, "\n"), lambda x: F.xxhash64(F.trim(x)))


@F.pandas_udf(ArrayType(LongType()))
def _least(lines: pd.Series) -> pd.Series:
    """The smallest of each of ``HASHES`` hashes over a page's line hashes."""
    def least(page: np.ndarray) -> np.ndarray:
        found = np.full(HASHES, np.iinfo("i8").max, "u8")
        for i in range(0, len(page), 1024):
            mixed = (page[i:i + 1024].view("u8")[:, None] ^ _SEEDS) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(1)
            found = np.minimum(found, mixed.min(axis=0))
        return found.view("i8")

    return lines.map(least)


def shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes of cross-site boilerplate.

    A line is boilerplate if at least ``min_sites`` distinct values of
    ``source`` carry it, in unrelated documents.  Copies of a document share
    nearly all lines, hence mostly their smallest line hash, which stands for
    the family: there must be a family for every ``DOCS_PER_FAMILY``
    documents.  So a text that was copied to many sites is not boilerplate.
    Lines without text never are.

    The smallest hash can also be that of a boilerplate line, which makes one
    family of unrelated pages.  So the families are the mean over ``HASHES``
    hashes, and the share of lines that a page has for itself decides.

    Lines that are too rare in total drop out first.  HyperLogLog sketches of
    the sites of all others merge per line; only lines near the threshold
    have their sites counted exactly.  Families are counted for lines on
    enough sites.
    """
    pages = (docs.where(F.col("source").isNotNull() & F.col("text").isNotNull())
             .select("source", F.array_remove(F.array_distinct(_line_hashes(F.col("text"))),
                                              F.xxhash64(F.lit(""))).alias("lines")))
    lines = pages.select("source", F.explode("lines").alias("line"))
    frequent = materialise(lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line"))
    seen = materialise(lines.join(small_side(frequent), "line"))
    spread = materialise(seen.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source")).alias("sites")))
    near = F.abs(F.col("sites") - min_sites) <= MARGIN * min_sites + 1
    exact = (seen.join(small_side(spread.where(near).select("line")), "line").distinct().groupBy("line")
             .agg(F.count("*").alias("sites")))
    wide = materialise(spread.where(~near).union(exact).where(F.col("sites") >= min_sites).select("line"))
    families = (pages.select("lines", _least(F.col("lines")).alias("least")).select("least", F.explode("lines").alias("line"))
                .join(small_side(wide), "line").select("line", F.posexplode("least").alias("nth", "family"))
                .groupBy("line", "nth", "family").agg(F.count("*").alias("n")))
    return (families.groupBy("line").agg(F.count("*").alias("families"), F.sum("n").alias("n"))
            .where(F.col("families") * DOCS_PER_FAMILY >= F.col("n")).select("line"))


def drop_shared_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """The documents without their boilerplate lines (see ``shared_lines``).

    All rows and columns stay; only ``text`` changes, and only where a line
    goes.  A document of boilerplate alone becomes an empty text; null stays
    null.  Rows with the same ``doc_id`` lose the lines that any of them has
    in common with other sites.
    """
    shared = materialise(shared_lines(docs, min_sites)).withColumnRenamed("line", "_shared")
    lines = docs.select(F.col("doc_id").alias("_doc"), F.explode(_line_hashes(F.col("text"))).alias("_line"))
    gone = (lines.join(shared, F.col("_line") == F.col("_shared"))
            .groupBy("_doc").agg(F.collect_set("_line").alias("_gone")))
    joined = docs.join(gone, docs["doc_id"] == gone["_doc"], "left")
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"),
                                 lambda x: ~F.array_contains(gone["_gone"], F.xxhash64(F.trim(x)))), "\n")
    text = F.when(gone["_gone"].isNull(), docs["text"]).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
