"""Finding personal data: exact patterns, and a skip-chain random field for
what the patterns miss.

The patterns find e-mail addresses, IPv4 addresses, payment cards and phone
numbers.  The random field labels the words around them that hold a digit or
an at sign: neighbours influence each other, and so do distant words that
repeat the same name or number, so that one clear mention in a document also
uncovers the ones written differently.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.sources.storage import materialise


KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS]
SURE = 0.9
ROUNDS = 15

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data that has its exact form,
    sorted; the kind is a place in KINDS."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _EMAIL.match(text, start)):
            found.append((start, 0, m.end()))
            end = m.end()
        else:
            end = at + 1
        at = text.find("@", end)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = "".join(c for c in m[0] if "0" <= c <= "9")
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _marked_words(text: str) -> list[tuple[int, int]]:
    """Words that hold a digit or an at sign, without stops around them."""
    words, end = [], 0
    for m in _MARK.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        after = _SPACE.search(text, m.end())
        end = after.start() if after else len(text)
        word = text[start:end]
        words.append((start + len(word) - len(word.lstrip(".,;:!?\"'")), start + len(word.rstrip(".,;:!?\"'"))))
    return words


def _shape(word: str) -> str:
    """A word's form: digits as 9, runs of letters as a, and pairs of parts
    that repeat as two of them.  Words with as many digits as a card show
    whether their check digit is right."""
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
    digits = "".join(c for c in word if "0" <= c <= "9") if 14 <= form.count("9") <= 19 else ""
    if digits and "a" not in form:
        return f"{len(digits)} digits, {'right' if _luhn(digits) else 'wrong'}, {'apart' if len(form) > len(digits) else 'joined'}"
    parts: list[str] = []
    for part in re.findall(r"9+|[^9]a?", form):
        parts.append(part)
        if parts[-2:] == parts[-4:-2] == parts[-6:-4]:
            del parts[-2:]
    return "".join(parts)


def _written_otherwise(text: str, spans: list, every: int = 4) -> tuple[str, list]:
    """The text with one in ``every`` spans written again at its end, in a
    form that the patterns don't know, and the spans of those mentions."""
    added = []
    for start, kind, end in spans[zlib.crc32(text.encode()) % every::every]:
        found = text[start:end]
        digits = "".join(c for c in found if "0" <= c <= "9")
        again = {"email": lambda: found.split("@")[0] + "@" + found.split("@")[1].replace(".", "-dot-"),
                 "ip": lambda: found.replace(".", "-"),
                 "card": lambda: ".".join(digits[i:i + 4] for i in range(0, len(digits), 4)),
                 "phone": lambda: f"{digits[:-7]}/{digits[-7:-4]}/{digits[-4:]}"}[KINDS[kind]]()
        text += "\n\n\n"  # too far away to be a neighbour
        added.append((len(text), kind, len(text) + len(again)))
        text += again
    return text, added


def _repeats(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Each word with the next one that has the same letters and digits, or
    the same last seven digits."""
    last, edges = {}, set()
    for i, (a, b) in enumerate(words):
        word = text[a:b]
        digits = "".join(c for c in word if "0" <= c <= "9")
        for key in {"".join(filter(str.isalnum, word)).lower(), digits[-7:] if len(digits) > 6 else ""} - {""}:
            if key in last:
                edges.add((last[key], i))
            last[key] = i
    return sorted(edges)


def _graph(text: str, spans: list) -> tuple[list, np.ndarray, list, list]:
    """Words, their known labels (0: none known), neighbours and repeats."""
    words = _marked_words(text)
    known = np.zeros(len(words), "i8")
    starts, reach = [s for s, _, _ in spans], []
    for s, kind, e in spans:  # the span that reaches furthest so far
        reach.append(max(reach[-1], (e, kind)) if reach else (e, kind))
    for i, (a, b) in enumerate(words):
        at = bisect_right(starts, b - 1) - 1
        if at >= 0 and reach[at][0] > a:
            known[i] = reach[at][1] + 1
    chain = [(i, i + 1) for i in range(len(words) - 1) if words[i + 1][0] - words[i][1] <= 2]
    return words, known, chain, _repeats(text, words)


@dataclass
class Field:
    """Log potentials of a word's shape, of neighbours and of repeats."""

    shapes: dict[str, np.ndarray]
    chain: np.ndarray
    repeats: np.ndarray

    def label(self, text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The spans that the patterns miss.

        Words within a given span keep its kind.  The others get their label
        by loopy belief propagation over neighbours and repeats.
        """
        words, known, chain, repeats = _graph(text, spans)
        if known.all():
            return []
        own = np.array([self.shapes.get(_shape(text[a:b]), self.shapes[""]) for a, b in words])
        own[known > 0] = -50
        own[known > 0, known[known > 0]] = 0
        edges = np.array(chain + repeats, "i8").reshape(-1, 2)
        pair = np.concatenate([np.tile(self.chain, (len(chain), 1, 1)), np.tile(self.repeats, (len(repeats), 1, 1))])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        sent, back = np.zeros((len(source), len(LABELS))), np.roll(np.arange(len(source)), len(edges))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            told = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
            told -= np.logaddexp.reduce(told, axis=1, keepdims=True)
            if len(told) == 0 or np.abs(told - sent).max() < 1e-4:
                sent = told
                break
            sent = (told + sent) / 2
        belief = own.copy()
        np.add.at(belief, target, sent)
        share = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
        best = np.where((known == 0) & (share.max(axis=1) >= SURE), share.argmax(axis=1), 0)
        found = []
        for i, ((a, b), kind) in enumerate(zip(words, best.tolist())):
            if kind and found and (i - 1, i) in chain and best[i - 1] == kind:
                found[-1] = (found[-1][0], kind - 1, b)
            elif kind:
                found.append((a, kind - 1, b))
        return found


def _pair_potential(counts: np.ndarray) -> np.ndarray:
    """How much more often two labels meet than by chance."""
    joint = (counts + counts.T + 0.5) / (2 * counts.sum() + 0.5 * counts.size)
    return np.log(joint / np.outer(joint.sum(0), joint.sum(0)))


def learn_field(docs: DataFrame, max_docs: int = 10_000) -> Field:
    """Fit the potentials one by one, with the exact patterns as labels.

    Some of what the patterns find is written once more in another form, so
    that the field learns which forms and repeats they miss.

    Uses whole texts of at most ``max_docs`` documents that hold a digit or
    an at sign, chosen by a hash of ``doc_id``.
    """
    chosen = (docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id"))
              .limit(max_docs).distinct().withColumnRenamed("doc_id", "chosen"))
    sample = (docs.select("doc_id", "text").join(F.broadcast(materialise(chosen)), F.col("doc_id") == F.col("chosen"))
              .select("text"))

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                spans = pattern_spans(text)
                text, added = _written_otherwise(text, spans)
                words, known, chain, repeats = _graph(text, spans + added)
                seen.update((_shape(text[a:b]), 0, int(k)) for (a, b), k in zip(words, known))
                seen.update(("chain", int(known[i]), int(known[j])) for i, j in chain)
                seen.update(("repeats", int(known[i]), int(known[j])) for i, j in repeats)
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["what", "a", "b", "n"])

    counts = (sample.mapInPandas(count, "what string, a int, b int, n long")
              .groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect())
    size = len(LABELS)
    prior = np.array([1.0] + [0.02] * len(KINDS))  # a new shape is most likely nothing
    shapes, chain, repeats = {"": prior.copy()}, np.eye(size), np.eye(size)
    for r in counts:
        table = {"chain": chain, "repeats": repeats}.get(r.what)
        if table is None:
            shapes.setdefault(r.what, prior.copy())[r.b] += r.n
        else:
            table[r.a, r.b] += r.n
    return Field({k: np.log(v / v.sum()) for k, v in shapes.items()}, _pair_potential(chain), _pair_potential(repeats))


def private_spans(docs: DataFrame, model: Field) -> DataFrame:
    """``doc_id``, ``exact`` and ``added`` of every row: the spans that have
    an exact form, and those that the random field adds.

    A span is ``kind``, ``start`` and ``end`` in code points, the end
    exclusive; they are sorted by start, then kind.  Null and empty texts
    have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"exact {span}, added {span}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            exact = pattern_spans(text) if text and _MARK.search(text) else []
            added = shared.value.label(text, exact) if text and _MARK.search(text) else []
            rows.append([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans] for spans in (exact, added)])
        return pd.DataFrame(rows, columns=["exact", "added"])

    return docs.select("doc_id", find("text").alias("_found")).select("doc_id", "_found.*")
