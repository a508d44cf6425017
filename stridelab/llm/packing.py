"""Packing documents into training sequences of a fixed number of tokens.

Long documents are cut into full pieces first.  What remains is bin packing,
and two pieces of the same length are interchangeable, so the packing is
planned on the number of pieces of each length: at most ``capacity`` numbers,
whatever the size of the corpus.  The plan is then applied to the pieces by
their place among those of their length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.llm.frames import number_rows
from stridelab.llm.tokens import encoder
from stridelab.sources.storage import materialise

#: Texts encoded at once by a task.
CHUNK = 256


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokens of every document, cut only where it is longer than a sequence.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before the piece), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers).
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part, rows = batch.iloc[at:at + CHUNK], []
                for doc_id, ids in zip(part["doc_id"], encode(list(part["text"]))):
                    ids += end
                    rows += [(doc_id, i // capacity, i, min(capacity, len(ids) // 4 - i),
                              ids[4 * i:4 * (i + capacity)]) for i in range(0, len(ids) // 4, capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fillings(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Undominated ways to fill the bin of the largest piece, least waste first.

    A filling is dominated if another one with fewer pieces leaves no more
    room: what it would use up can then go elsewhere just as well.  While
    over three of the largest remaining pieces fit, they are taken as they
    come; the last one to three pieces are chosen for the room left.
    """
    top = int(np.flatnonzero(counts)[-1])
    left, chosen, room = counts[:capacity - top + 1].copy(), [top], capacity - top
    if top < len(left):
        left[top] -= 1
    while True:
        have = np.flatnonzero(left[:room + 1])
        if not have.size:
            return [chosen]
        big = int(have[-1])
        take = min(int(left[big]), room // big - 2)
        if take <= 0:
            break
        chosen, room = chosen + [big] * take, room - take * big
        left[big] -= take
    below = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))

    def pairs(items: np.ndarray, space: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest partner of each item in the space; 0: none."""
        partner = below[space - items]
        single = (partner == items) & (left[items] < 2)
        partner = np.where(single, below[np.maximum(items - 1, 0)], partner)
        return partner, items + partner

    options = [(big, [big])]
    partner, total = pairs(have, room)
    if total.max() > big:
        best = np.flatnonzero(total == total.max())
        for i in {int(best[-1]), int(best[len(best) // 2])}:
            options.append((int(total[i]), [int(have[i]), int(partner[i])]))
    if total.max() < room:
        found = (int(total.max()), [])
        for first in have[::-1][:48].tolist():
            left[first] -= 1
            rest = have[(have <= room - first) & (left[have] > 0)]
            if rest.size:
                others, sums = pairs(rest, room - first)
                i = int(sums.argmax())
                trio = [first, int(rest[i]), int(others[i])]
                if first + sums[i] > found[0] and all(left[x] + (x == first) >= n
                                                      for x, n in Counter(trio).items() if x):
                    found = (first + int(sums[i]), trio)
            left[first] += 1
            if found[0] == room:
                break
        if found[1]:
            options.append(found)
    options.sort(key=lambda x: (-x[0], len(x[1])))
    return [chosen + [x for x in extra if x] for _, extra in options]


def undominated(room: int, items: tuple, waste: int, steps: Iterator):
    """All undominated fillings of ``room`` from ``items`` (descending) that
    leave at most ``waste``, as the places of what they take; it ends with
    ``steps``."""
    def go(at: int, space: int, taken: tuple):
        if next(steps, None) is None:
            return
        if at == len(items):
            if space <= waste and not dominated(space, taken):
                yield taken
            return
        if items[at] <= space:
            yield from go(at + 1, space - items[at], (*taken, at))
        while at + 1 < len(items) and items[at + 1] == items[at]:  # equal pieces: leave out all that follow
            at += 1
        if space - sum(items[at + 1:]) <= waste:
            yield from go(at + 1, space, taken)

    def dominated(space: int, taken: tuple) -> bool:
        """Another piece fits, or a larger one in the place of one taken."""
        rest = [x for i, x in enumerate(items) if i not in taken]
        return any(y < x <= y + space for y in {0, *(items[i] for i in taken)} for x in rest)

    yield from go(0, room, ())


def complete_search(items: list[int], capacity: int, bins: int, max_steps: int = 500_000) -> list[list[int]] | None:
    """A packing of a few pieces into ``bins`` bins, or None if there is none
    (or none is found in ``max_steps``).  Every undominated filling of the
    largest piece's bin is tried that wastes no more than is left."""
    dead, steps = set(), iter(range(max_steps))

    def go(left: tuple, bins: int):
        if not left:
            return []
        waste = bins * capacity - sum(left)
        if waste < 0 or left in dead:
            return None
        for taken in undominated(capacity - left[0], left[1:], waste, steps):
            rest = go(tuple(x for i, x in enumerate(left[1:]) if i not in taken), bins - 1)
            if rest is not None:
                return [[left[0], *(left[1:][i] for i in taken)], *rest]
        dead.add(left)
        return None

    return go(tuple(sorted(items, reverse=True)), bins)


def plan_bins(counts: np.ndarray, capacity: int, max_nodes: int = 20_000, together: int = 64) -> list[tuple[dict, int]]:
    """Bins for ``counts[n]`` pieces of each length n: what is in a bin, and
    how many such bins there are.

    Bin completion: branch on the fillings of the bin of the largest piece,
    the tightest one first, and repeat a filling as long as its pieces last.
    The first descent is a best-fit packing; it is the solution to beat.
    A branch ends when its waste so far rules out a better packing.  The
    search stops at the lower bound or after ``max_nodes`` bins considered.
    If it ends above the bound, the emptiest bins, with ``together`` pieces
    at most, are packed anew by a complete search as long as that saves one.
    """
    sizes = np.arange(len(counts))
    total = int((counts * sizes).sum())
    bound = max(-(-total // capacity), int(counts[capacity // 2 + 1:].sum()))
    best, fewest, nodes = None, float("inf"), 0
    stack = [(counts.astype("i8"), 0, 0, None)]
    while stack and (best is None or nodes < max_nodes):
        left, bins, waste, steps = stack.pop()
        nodes += 1
        if waste > (fewest - 1) * capacity - total:
            continue
        if not left.any():
            if bins < fewest:
                best, fewest = steps, bins
            if fewest == bound:
                break
            continue
        for filling in reversed(fillings(left, capacity)):
            need = Counter(filling)
            copies = min(int(left[n]) // k for n, k in need.items())
            rest = left.copy()
            for n, k in need.items():
                rest[n] -= k * copies
            stack.append((rest, bins + copies, waste + copies * (capacity - sum(filling)),
                          (steps, dict(need), copies)))
    plan = []
    while best:
        best, need, copies = best
        plan.append((need, copies))
    plan = plan[::-1]
    size = lambda need: sum(n * k for n, k in need.items())
    while fewest > bound:
        plan.sort(key=lambda bin: -size(bin[0]))
        opened, pieces = [], 0
        while plan and (pieces := pieces + sum(plan[-1][0].values())) <= together:  # one bin at a time
            need, copies = plan.pop()
            opened.append(need)
            if copies > 1:
                plan.append((need, copies - 1))
        if len(opened) < 2:
            return plan + [(need, 1) for need in opened]
        found = complete_search([n for need in opened for n, k in need.items() for _ in range(k)], capacity, len(opened) - 1)
        plan += [(dict(Counter(items)), 1) for items in found] if found else [(need, 1) for need in opened]
        if not found:
            break
        fewest -= 1
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces into as few sequences as the search finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    Adds ``sequence_id`` and ``offset``; sequences have no gaps, and no more
    than ``capacity`` tokens.  An empty table stays empty.
    """
    pieces = materialise(pieces)
    counts = np.zeros(capacity + 1, "i8")
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    used, rows, first = Counter(), [], 0
    for need, copies in plan_bins(counts, capacity):
        offset = 0
        for length, each in need.items():
            rows.append((length, used[length], first, each, offset))
            used[length] += each * copies
            offset += length * each
        first += copies
    length, rank, first, each, offset = np.array(sorted(rows), "i8").reshape(-1, 5).T
    keys = (length << 48) + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (size.to_numpy() << 48) + nth.to_numpy(), "right") - 1
        turn = nth.to_numpy() - rank[at]
        return pd.DataFrame({"sequence_id": first[at] + turn // each[at],
                             "offset": offset[at] + turn % each[at] * size.to_numpy()})

    ranked = number_rows(pieces, "length", ["doc_id", "piece"], "_nth")
    return (ranked.withColumn("_place", place("length", "_nth"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
