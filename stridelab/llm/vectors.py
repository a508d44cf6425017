"""Near-duplicate vectors by cosine, exactly, with cover trees."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.llm.components import connected_components
from stridelab.sources.storage import materialise

#: Vectors of a block, and the most cells that the blocks are cut from.
BLOCK = 2048
CELLS = 64
LEAF = 24
_ROUNDING = 1e-9


@dataclass
class Node:
    """Vectors within ``radius`` of the one in the center."""

    center: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(unit: np.ndarray, members: np.ndarray, reach: float = 2.0) -> Node:
    """Nested levels of centers: each level's are further apart than its
    reach, cover all members within it, and have half the reach of the one
    above."""
    away = np.linalg.norm(unit[members] - unit[members[0]], axis=1)
    node = Node(int(members[0]), members, float(away.max()))
    if len(members) <= LEAF or node.radius <= _ROUNDING:
        node.children = [Node(int(m), np.array([m]), 0.0) for m in members] if len(members) > 1 else []
        return node
    while reach >= node.radius:
        reach /= 2
    left = members
    while left.size:
        close = np.linalg.norm(unit[left] - unit[left[0]], axis=1) <= reach
        node.children.append(cover_tree(unit, left[close], reach))
        left = left[~close]
    return node


class Links:
    """Number of linked vectors, and the groups that links connect."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.count = copies, np.zeros(len(copies), "i8")
        self.parent = list(range(len(copies)))

    def root(self, a: int) -> int:
        while self.parent[a] != a:
            self.parent[a] = a = self.parent[self.parent[a]]
        return a

    def join(self, some: np.ndarray, others: np.ndarray) -> None:
        for a, b in zip(some.tolist(), others.tolist()):
            a, b = self.root(a), self.root(b)
            self.parent[max(a, b)] = min(a, b)

    def pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.count, a, self.copies[b])
        np.add.at(self.count, b, self.copies[a])
        self.join(a, b)

    def all_of(self, a: Node, b: Node) -> None:
        """Every vector of one node with every one of the other."""
        self.count[a.members] += self.copies[b.members].sum()
        if a is b:
            self.count[a.members] -= self.copies[a.members]
        else:
            self.count[b.members] += self.copies[a.members].sum()
        self.join(np.append(a.members, b.members), np.full(len(a.members) + len(b.members), a.center))


def traverse(a: Node, b: Node, vectors: np.ndarray, unit: np.ndarray, cosine: float, links: Links) -> None:
    """Find all links between two trees, or within one.

    A pair of nodes is left out if their balls are too far apart, and taken
    whole if they are close enough together; else its children are compared.
    """
    reach = np.sqrt(2 - 2 * cosine)
    norms = np.linalg.norm(vectors, axis=1)
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if a is b and 2 * a.radius < reach - _ROUNDING:
            links.all_of(a, a)
            continue
        some, others = a.children or [a], b.children or [b]
        x, y = (np.array([n.center for n in nodes]) for nodes in (some, others))
        rx, ry = (np.array([n.radius for n in nodes]) for nodes in (some, others))
        apart = np.sqrt(np.maximum(0, 2 - 2 * unit[x] @ unit[y].T))
        both = rx[:, None] + ry
        close = apart <= both + reach + 1e-7
        if a is b:
            close = np.triu(close)
        i, j = np.nonzero(close)
        single = np.array([len(n.members) == 1 for n in some])[i] & np.array([len(n.members) == 1 for n in others])[j]
        p, q = x[i[single]], y[j[single]]
        p, q = p[p != q], q[p != q]
        exact = np.einsum("ij,ij->i", vectors[p], vectors[q]) / (norms[p] * norms[q]) >= cosine
        links.pairs(p[exact], q[exact])
        for m, n in zip(i[~single].tolist(), j[~single].tolist()):
            if some[m] is not others[n] and apart[m, n] + both[m, n] < reach - 1e-7:
                links.all_of(some[m], others[n])
            else:
                stack.append((some[m], others[n]))


def _blocks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their block, and pairs of blocks that can hold links.

    A cell is what is nearest to one of a few vectors (chosen by a hash); a
    block is a cell's share of a label, cut further if it is too large.
    """
    largest = rows.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    chosen = (rows.select("vec_id", "vector", "width").orderBy(F.xxhash64("vec_id")).limit(
        int(min(CELLS, max(1, largest // BLOCK)))).collect())
    width = max((len(r.vector) for r in chosen), default=0)
    pivots = np.array([r.vector for r in chosen if len(r.vector) == width], "f8").reshape(-1, max(width, 1))
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1), 1e-300)[:, None]

    @F.pandas_udf("cell int, away double")
    def nearest(vector: pd.Series) -> pd.DataFrame:
        cells = np.zeros((len(vector), 2))
        for i, v in enumerate(vector):
            if len(v) == width:
                v = np.asarray(v, "f8")
                apart = np.linalg.norm(pivots - v / np.linalg.norm(v), axis=1)
                cells[i] = apart.argmin(), apart.min()
            else:
                cells[i] = 0, 2  # another width: one cell that reaches everywhere
        return pd.DataFrame({"cell": cells[:, 0].astype("i4"), "away": cells[:, 1]})

    rows = materialise(rows.withColumn("near", nearest("vector")).select("*", "near.cell", "near.away").drop("near"))
    cuts = (rows.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("cuts")))
    rows = (rows.join(cuts, ["label", "width", "cell"])
            .withColumn("block", F.struct("label", "width", "cell", F.pmod(F.xxhash64("vec_id"), "cuts").alias("cut"))))
    rows = materialise(rows.select("block", "vec_id", "vector", "copies", "away"))
    balls = rows.groupBy("block").agg(F.max("away").alias("radius"))
    apart = [(i, j, float(np.linalg.norm(a - b))) for i, a in enumerate(pivots) for j, b in enumerate(pivots)]
    apart = F.broadcast(rows.sparkSession.createDataFrame(apart, "i int, j int, apart double"))
    a, b = (balls.select(F.col("block.label").alias(f"label_{s}"), F.col("block.width").alias(f"width_{s}"),
                         F.col("block").alias(s), F.col("radius").alias(f"radius_{s}")) for s in "ab")
    pairs = (a.join(b, (F.col("label_a") == F.col("label_b")) & (F.col("width_a") == F.col("width_b"))
                    & (F.col("a") <= F.col("b")))
             .join(apart, (F.col("a.cell") == F.col("i")) & (F.col("b.cell") == F.col("j"))))
    return rows, pairs


def near_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links between vectors of equal ``label`` with at least this ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors that are
    null, zero or hold a null or non-finite number link with nothing, nor do
    those without a label, nor vectors of different lengths.

    Returns every row's ``vec_id``, ``n_links`` (other vectors linked with it
    directly), ``component_id`` (the smallest ``vec_id`` reachable through
    links) and ``kept`` (whether that is its own).  Equal vectors enter the
    search once.  A label may hold any share of the rows: it is cut into
    blocks, and pairs of blocks are compared that the covering balls allow.
    """
    fine = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    given = vectors.select("vec_id", "label", "embedding")
    usable = given.where(fine)
    rows = materialise(usable.groupBy("label", F.col("embedding").alias("vector"))
                        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                        .withColumn("width", F.size("vector")))
    blocks, pairs = _blocks(rows)
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-7
    pairs = materialise(pairs.where(F.col("apart") <= F.col("radius_a") + F.col("radius_b") + reach).select("a", "b"))
    sides = (pairs.select("a", "b", F.col("a").alias("side"))
             .union(pairs.where("a != b").select("a", "b", F.col("b").alias("side"))))
    dealt = (blocks.join(sides, F.col("block") == F.col("side"))
             .select("a", "b", (F.col("block") == F.col("a")).alias("first"), "vec_id", "vector", "copies"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        data = np.array(group["vector"].tolist(), "f8")
        unit = data / np.linalg.norm(data, axis=1)[:, None]
        ids, links = group["vec_id"].to_numpy(), Links(group["copies"].to_numpy())
        first = group["first"].to_numpy()
        trees = [cover_tree(unit, np.flatnonzero(side)) for side in (first, ~first) if side.any()]
        traverse(trees[0], trees[-1], data, unit, cosine, links)
        linked = np.flatnonzero(links.count)
        return pd.DataFrame({"vec_id": ids[linked], "links": links.count[linked],
                             "root": ids[[links.root(i) for i in linked.tolist()]]})

    found = materialise(dealt.groupBy("a", "b").applyInPandas(compare, "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec_id", "root"))
    same = (rows.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
    placed = usable.join(same, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_vector")))
    alone = given.where(~F.coalesce(fine, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                               F.col("vec_id").alias("component_id"))
    return (placed.select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
