import random

import numpy as np
from plain import sentences

from stridelab.llm.toxicity import features_of, fit, learn_toxicity, toxicity


def text(seed: int, bad: bool) -> str:
    """Made-up prose; made-up swear words mark the toxic texts."""
    r = random.Random(seed)
    words = sentences(seed, r.randint(20, 300)).split()
    for _ in range(1 + len(words) // 30 if bad else 0):
        words.insert(r.randrange(len(words)), r.choice(["Zwockel", "grumpfz", "vlotzen", "quarxig"]))
    return " ".join(words)


def test_held_out_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, text(i, i % 6 == 0), int(i % 6 == 0)) for i in range(1800)],
                                 "doc_id long, text string, toxic int")
    known = docs.where("doc_id < 1200")
    # Half of the toxic texts are confirmed; the others are unlabelled like the rest.
    model = learn_toxicity(known, known.where("toxic = 1 and doc_id % 12 = 0"), 1 / 6)
    held_out = docs.where("doc_id >= 1200")
    rows = toxicity(held_out, model).collect()
    wrong = [r for r in rows if (r.score >= 0.5) != (r.doc_id % 6 == 0)]
    assert len(rows) == 600 and len(wrong) < 12 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity(odd_docs, model).where("score is not null").count() == odd_docs.count()
    assert toxicity(no_docs, model).count() == 0


def test_corrected_risk_finds_the_share():
    r = np.random.default_rng(1)
    make = lambda toxic: np.stack([toxic * (r.random(len(toxic)) < 0.95), r.random(len(toxic)) < 0.5], 1).astype("f4")
    weights, bias = fit(make(np.ones(500)), make((r.random(4000) < 0.3).astype(float)), 0.3)
    chance = lambda x: 1 / (1 + np.exp(-(weights @ x + bias)))
    assert chance([1, 0]) > 0.9 and chance([1, 1]) > 0.9 and chance([0, 0]) < 0.1 and chance([0, 1]) < 0.1


def test_nothing_to_learn_from(spark, odd_docs, no_docs):
    model = learn_toxicity(odd_docs, no_docs, 0.25)
    assert {round(r.score, 9) for r in toxicity(odd_docs, model).collect()} == {0.25}


def test_features():
    assert len(features_of(None)) == len(features_of("12 .")) == 0
    assert set(features_of("Abcdefg")) <= set(features_of("x abcdefg y"))
