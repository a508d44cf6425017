"""Language of a text by interpolated Kneser-Ney character models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelab.llm.frames import small_side
from stridelab.sources.storage import materialise


ORDER = 4
DISCOUNT = 0.75
#: Symbols of a text that may be in another language than the rest.
PIECE = 128
#: A language's limit lies so many deviations above this quantile of its
#: held-out texts: rare texts, such as one word over and over, come near it.
QUANTILE, MARGIN = 0.98, 8.0
#: Odd multipliers of the hash of up to ORDER symbols.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "u8")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; 0 for what isn't a letter."""
    table = np.zeros(0x110000, "u4")
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            table[c] = ord(ch.lower()[0])
    return table


def symbols(text: str | None) -> np.ndarray:
    """Letters of a text with one 0 between words, ORDER - 1 zeros before and
    one after; empty if it has no letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le"), "<u4")]
    keep = codes > 0
    if not keep.any():
        return codes[:0]
    keep[1:] |= keep[:-1]  # the first symbol after each word
    codes = codes[keep]
    return np.concatenate([np.zeros(ORDER - 1 - (codes[0] == 0), "u4"), codes,
                           np.zeros(int(codes[-1] != 0), "u4")])


def _hash(grams: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(grams[0]), "u8")
    for gram, factor in zip(grams, _FACTORS):
        total += (gram.astype("u8") + np.uint64(1)) * factor
    return total ^ total >> np.uint64(32)


def _windows(codes: np.ndarray, size: int) -> list[np.ndarray]:
    """All runs of ``size`` symbols that end where a run of ORDER ends."""
    skip, n = ORDER - size, len(codes) - ORDER + 1
    return [codes[skip + i:skip + i + n] for i in range(size)]


class Table:
    """Values by hash, in a sorted array with the first place of each prefix."""

    BITS = 18

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = [np.vstack([v[order], np.full((1, v.shape[1]), np.nan, "f4")]).astype("f4") for v in values]
        prefixes = np.arange(1 << self.BITS, dtype="u8") << np.uint64(64 - self.BITS)
        self.first = np.searchsorted(self.keys[:-1], prefixes).astype("i4")

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted hash; the last place (no values): not there."""
        at = self.first[wanted >> np.uint64(64 - self.BITS)]
        late = np.flatnonzero(self.keys[at] < wanted)
        while late.size:
            at[late] += 1
            late = late[self.keys[at[late]] < wanted[late]]
        return np.where(self.keys[at] == wanted, at, len(self.keys) - 1)


@dataclass
class LanguageModel:
    """Models of several languages over shared tables, one for each order.

    ``usual``: cross-entropy and spread of typical texts of each language;
    ``limits``: how many deviations above it a text of the language can be.
    """

    languages: list[str]
    tables: list[Table]
    unseen: np.ndarray
    usual: np.ndarray | None = None
    limits: np.ndarray | None = None

    def surprise(self, codes: np.ndarray) -> np.ndarray:
        """Bits of each symbol under each language."""
        n, top = len(codes) - ORDER + 1, self.tables[-1]
        at = top.find(_hash(_windows(codes, ORDER)))
        bits = top.values[0][at]
        open_ = np.flatnonzero(at == len(top.keys) - 1)
        spent = np.zeros((len(open_), len(self.languages)), "f4")
        for size in range(ORDER - 1, -1, -1):
            if not open_.size:
                break
            if size == 0:
                bits[open_] = spent + self.unseen
                break
            table = self.tables[size - 1]
            before = [w[open_] for w in (codes[ORDER - 1 - size + i:][:n] for i in range(size))]
            spent += np.nan_to_num(table.values[1][table.find(_hash(before))])
            at = table.find(_hash([w[open_] for w in _windows(codes, size)]))
            bits[open_] = spent + table.values[0][at]
            rest = at == len(table.keys) - 1
            open_, spent = open_[rest], spent[rest]
        return bits

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The language with the lowest cross-entropy per symbol, the share of
        probability it gets, and whether the text is unlike all languages."""
        codes = symbols(text)
        if not codes.size:
            return "und", 0.0, True
        bits = self.surprise(codes)
        mean = bits.mean(axis=0, dtype="f8")
        best = int(mean.argmin())
        share = 1 / np.exp2(np.maximum(-60, (mean[best] - mean) * len(bits))).sum()
        strange = self.limits is not None and self.distance(bits, best) > self.limits[best]
        return self.languages[best], float(share), bool(strange)

    def distance(self, bits: np.ndarray, language: int) -> float:
        """Deviations above the usual cross-entropy; short texts deviate more.

        Each piece of the text counts in the language that suits it best, so
        a text in several known languages isn't far from them.
        """
        above = np.add.reduceat(bits - self.usual[:, 0], np.arange(0, len(bits), PIECE)).min(axis=1).sum() / len(bits)
        return above / np.sqrt(self.usual[language, 1] ** 2 + (bits[:, language].var() + 1) / len(bits))


def kneser_ney(counts: pd.DataFrame, languages: list[str]) -> LanguageModel:
    """Interpolated Kneser-Ney models from counts of runs of ORDER symbols.

    ``counts``: ``lang``, ``s0`` .. and ``n``.  Below the highest order, a
    run counts as often as different symbols precede it.
    """
    number, columns = len(languages), [f"s{i}" for i in range(ORDER)]
    counts = counts.assign(lang=counts["lang"].map({x: i for i, x in enumerate(languages)}))
    orders = [counts]
    for size in range(ORDER - 1, 0, -1):
        lower = orders[0].groupby(["lang", *columns[-size:]]).size().rename("n").reset_index()
        orders.insert(0, lower)
    alphabet = max(2, orders[0][columns[-1]].nunique() + 1)
    unseen = np.full(number, np.log2(alphabet), "f4")
    tables, lower = [], None
    for size, seen in enumerate(orders, 1):
        own = columns[-size:]
        runs = seen[own].drop_duplicates().to_numpy("u4")
        keys = _hash(list(runs.T))
        order = np.argsort(keys)
        runs, keys = runs[order], keys[order]
        n = np.zeros((len(keys), number))
        n[np.searchsorted(keys, _hash(list(seen[own].to_numpy("u4").T))), seen["lang"]] = seen["n"]
        contexts, which = np.unique(_hash(list(runs[:, :-1].T)) if size > 1 else np.zeros(len(keys), "u8"),
                                    return_inverse=True)
        total, kinds = np.zeros((len(contexts), number)), np.zeros((len(contexts), number))
        np.add.at(total, which, n)
        np.add.at(kinds, which, n > 0)
        back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        if size == 1:
            below = np.exp2(-unseen)[None, :]
            unseen = (unseen - np.log2(back[0])).astype("f4")
        else:
            previous = tables[-1]
            below = np.exp2(-previous.values[0][previous.find(_hash(list(runs[:, 1:].T)))].astype("f8"))
            weights = np.zeros((len(previous.keys), number), "f4")
            place = previous.find(contexts)
            weights[place] = -np.log2(back)
            weights[-1] = 0
            previous.values.append(weights)
        chance = np.maximum(n - DISCOUNT, 0) / np.maximum(total[which], 1) + back[which] * below
        tables.append(Table(keys, -np.log2(chance)))
    return LanguageModel(languages, tables, unseen)


def _middle(values: np.ndarray, weights: np.ndarray) -> float:
    """Weighted median."""
    order = np.argsort(values)
    total = np.cumsum(weights[order])
    return float(values[order][np.searchsorted(total, total[-1] / 2)])


def learn_languages(docs: DataFrame, docs_per_language: int = 1500) -> LanguageModel:
    """Fit the models on documents whose ``lang`` is known.

    Reads ``docs_per_language`` whole documents of each language, chosen by a
    hash of ``doc_id``.  A fifth of them isn't counted but shows how unlike
    its language a text can be.  These texts stand for the language that the
    model gives them, and medians and a quantile describe them, so that a few
    odd texts or wrong labels don't move the limit.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    hashed = F.xxhash64("doc_id")
    # The smallest hashes, some to spare, so that no task ranks a whole language.
    low = hashed / 2.0 ** 64 + 0.5 <= 4 * docs_per_language / F.col("count")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "doc_id"))
    chosen = (known.join(small_side(known.groupBy("lang").count()), "lang").where(low)
              .withColumn("nth", rank).where(F.col("nth") <= docs_per_language)
              .select(F.col("doc_id").alias("chosen"), "nth").distinct())
    sample = materialise(docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"))
                          .select("lang", "text", (F.col("nth") % 5 == 0).alias("test")).repartition(16))
    columns = [f"s{i}" for i in range(ORDER)]

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                runs = [np.stack(_windows(c, ORDER), 1) for c in map(symbols, texts) if c.size]
                if runs:
                    runs = np.concatenate(runs)
                    _, first, n = np.unique(_hash(list(runs.T)), return_index=True, return_counts=True)
                    yield pd.DataFrame(runs[first].astype("i8"), columns=columns).assign(lang=lang, n=n)

    schema = ", ".join(f"{c} long" for c in columns) + ", lang string, n long"
    counts = (sample.where("not test").select("lang", "text").mapInPandas(count, schema)
              .groupBy("lang", *columns).agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return LanguageModel([], [], np.zeros(0, "f4"))
    model = kneser_ney(counts, sorted(counts["lang"].unique()))

    def measure(batches):
        for batch in batches:
            rows = []
            for codes in map(symbols, batch["text"]):
                if codes.size:
                    bits = model.surprise(codes)
                    mean = bits.mean(axis=0, dtype="f8")
                    best = int(mean.argmin())
                    away = 0.0 if model.usual is None else float(model.distance(bits, best))
                    rows.append((best, float(mean[best]), len(bits), away))
            yield pd.DataFrame(rows, columns=["best", "mean", "n", "away"])

    def held_out() -> list[pd.DataFrame]:
        tests = (sample.where("test").select("text")
                 .mapInPandas(measure, "best int, mean double, n long, away double").toPandas())
        return [tests[tests["best"] == i] for i in range(len(model.languages))]

    usual = np.tile([np.log2(30.0), 1.0], (len(model.languages), 1))
    for i, own in enumerate(held_out()):
        if len(own) > 1:
            mean, n = own["mean"].to_numpy(), own["n"].to_numpy()
            center = _middle(mean, n)
            usual[i] = center, max(1.4826 * _middle(np.abs(mean - center), n), 0.05)
    model.usual = usual
    model.limits = MARGIN + np.array([max(0.0, own["away"].quantile(QUANTILE)) if len(own) else 0.0 for own in held_out()])
    return model


def _judge(model: LanguageModel, docs: DataFrame):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judge(text: pd.Series) -> pd.DataFrame:
        known = shared.value
        rows = [known.judge(t) if known.languages else ("und", 0.0, True) for t in text]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return judge(docs["text"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every
    row, from its text alone.

    A text without any letter, or null, is ``und`` and rejected; so is every
    text if no language was learned.  A text that is unlike all languages
    gets the nearest one, and is rejected.
    """
    return docs.select("doc_id", _judge(model, docs).alias("_judged")).select("doc_id", "_judged.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that ``identify_languages`` doesn't reject."""
    judged = docs.select(*docs.columns, _judge(model, docs).alias("_judged"))
    return judged.where("not _judged.rejected").select(*docs.columns)
