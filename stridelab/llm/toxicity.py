"""Toxic texts, learned from confirmed toxic ones and unlabelled text.

Unlabelled text holds toxic texts too, so it can't stand for clean text.  Its
risk is corrected by the share of toxic texts (the class prior): what they
would cost as clean texts is taken off again.  The corrected risk of clean
texts can't be below zero in truth; where training pushes it there, the step
goes the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.llm.language import ORDER, symbols
from stridelab.sources.storage import materialise

#: Letters, with word borders, of a feature; and the bits of its hash.
SIZE, BITS = 5, 20
#: Features that a model looks at: those that most set toxic texts apart.
#: Each is in at least HOLDERS toxic texts.
FEATURES, HOLDERS = 256, 4
STEPS, RATE, BATCH, DECAY = 600, 0.1, 256, 1e-4
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], "u4")


def features_of(text: str | None) -> np.ndarray:
    """Hashes of all runs of ``SIZE`` letters of a text; none without letters."""
    codes = symbols(text)[ORDER - 2:] + np.uint32(1)  # one border in front, as between words
    runs = max(len(codes) - SIZE + 1, 0)
    total = np.zeros(runs, "u4")
    for i, factor in enumerate(_FACTORS):
        total += codes[i:i + runs] * factor
    return (total ^ total >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BITS)


@dataclass
class ToxicityModel:
    """Weights of hashed features (0: not looked at), and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        found = features_of(text)
        kept, n = np.unique(found[self.weights[found] != 0], return_counts=True)
        level = self.bias + float(self.weights[kept] @ np.sqrt(100 * n / max(len(found), 1)))
        return float(1 / (1 + np.exp(-np.clip(level, -30, 30))))


def _chance(level: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(level, -30, 30)))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 1) -> tuple[np.ndarray, float]:
    """Logistic weights and bias by the non-negative risk of positive and
    unlabelled examples (rows), with a share ``prior`` of positive ones."""
    random = np.random.default_rng(seed)
    weights = np.zeros(toxic.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        p = toxic[random.integers(0, len(toxic), BATCH)]
        u = unlabelled[random.integers(0, len(unlabelled), 4 * BATCH)]
        at_p, at_u = p @ weights[:-1] + weights[-1], u @ weights[:-1] + weights[-1]
        as_clean = prior * _chance(at_p) / len(p)
        clean = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        if clean >= 0:
            slope_p, slope_u = -prior * _chance(-at_p) / len(p) - as_clean, _chance(at_u) / len(u)
        else:
            slope_p, slope_u = as_clean, -_chance(at_u) / len(u)
        slope = np.append(p.T @ slope_p + u.T @ slope_u + DECAY * weights[:-1], slope_p.sum() + slope_u.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        rate = RATE * (1 - step / (STEPS + 1))
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    # Move the border to where the corrected share of wrong decisions is least.
    above = lambda rows, cuts: 1 - np.searchsorted(np.sort(rows @ weights[:-1] + weights[-1]), cuts) / len(rows)
    cuts = np.linspace(-4, 4, 161)
    found = prior * above(toxic, cuts)
    wrong = prior - found + np.maximum(above(unlabelled, cuts) - found, 0)
    best = cuts[wrong <= wrong.min() + 1e-9]
    return weights[:-1], float(weights[-1] - best[np.abs(best).argmin()])


def _about(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the documents, by a hash of their id; all if there
    are fewer."""
    share = min(rows / max(docs.count(), 1), 1)
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def learn_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, toxic_texts: int = 4000,
                   unlabelled_texts: int = 12000) -> ToxicityModel:
    """Fit a model on unlabelled ``docs`` (``doc_id``, ``text``), those in
    ``confirmed`` (``doc_id``) being toxic.

    ``prior`` is the share of toxic documents in ``docs``.  Reads about
    ``toxic_texts`` confirmed and ``unlabelled_texts`` other whole texts.
    Without confirmed texts or letters in them, every text gets the prior as
    its score.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    docs = docs.where("text is not null").select("doc_id", "text")
    chosen = F.broadcast(_about(confirmed.select("doc_id").distinct(), toxic_texts))  # the parameter bounds it
    sample = materialise(docs.join(chosen, "doc_id", "left_semi").select("text", F.lit(True).alias("toxic"))
                         .union(_about(docs, unlabelled_texts).select("text", F.lit(False))).repartition(16))

    def holders(batches):
        seen, texts = np.zeros((2, 1 << BITS), "u4"), [0, 0]
        for batch in batches:
            for text, kind in zip(batch["text"], batch["toxic"]):
                seen[int(kind), np.unique(features_of(text))] += 1
                texts[int(kind)] += 1
        yield pd.DataFrame({"seen": [zstandard.compress(seen.tobytes(), 1)], "clean": texts[0], "toxic": texts[1]})

    seen, texts = np.zeros((2, 1 << BITS)), np.zeros(2)
    for row in sample.mapInPandas(holders, "seen binary, clean long, toxic long").toLocalIterator():
        seen += np.frombuffer(zstandard.decompress(row["seen"]), "u4").reshape(2, -1)
        texts += row["clean"], row["toxic"]
    weights = np.zeros(1 << BITS, "f4")
    every, bad = seen / np.maximum(texts, 1)[:, None]
    clean = np.maximum(every - prior * bad, 0) / (1 - prior)
    gain = np.where(seen[1] >= HOLDERS, bad * np.log((bad + 0.01) / (clean + 0.01)), 0)
    chosen = np.sort(np.argsort(-gain)[:FEATURES])
    chosen = chosen[gain[chosen] > 0]
    if not len(chosen):
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))

    def look(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = features_of(text)
                kept, n = np.unique(place[found], return_counts=True)
                rows.append((kept[kept >= 0], np.sqrt(100 * n[kept >= 0] / max(len(found), 1))))
            yield pd.DataFrame({"toxic": batch["toxic"], "at": [a for a, _ in rows], "size": [x for _, x in rows]})

    kinds = {True: [], False: []}
    for row in sample.mapInPandas(look, "toxic boolean, at array<int>, size array<double>").toLocalIterator():
        values = np.zeros(len(chosen), "f4")
        values[row["at"]] = row["size"]
        kinds[row["toxic"]].append(values)
    weights[chosen], bias = fit(np.stack(kinds[True]), np.stack(kinds[False]), prior)
    return ToxicityModel(weights, bias)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text.
    Null texts and those without letters get the score of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return text.map(shared.value.score, na_action=None).astype("f8")

    return docs.select("doc_id", score("text").alias("score"))
