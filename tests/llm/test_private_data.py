import random
import re

from plain import sentences

from stridelab.llm.private_data import KINDS, _shape, learn_field, pattern_spans, private_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(found)


def test_patterns_match_the_plain_expressions():
    r = random.Random(4)
    parts = ["a.b@c.de", "@", "a@b", "x@y.z@q.r", "1.2.3.4", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "é@a.b",
             "4111111111111112", "+1 (988) 555-2485", "+12", " ", "-", "+", ".", "ü", "007.1.1.255", "%@-.-", "9" * 25]
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 12)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("1" * 200_000 + "a" * 200_000 + "@" * 1000) == []


def test_repeats_are_found_and_clean_text_is_left_alone(spark, odd_docs, no_docs):
    """The people and numbers are made up."""
    r = random.Random(1)
    phone = lambda: (r.randint(200, 999), r.randint(1000, 9999))
    rows = []
    for i in range(400):
        a, b = phone()
        word = [f"+1 ({a}) 555-{b}", f"joe.{i}@mail.example.com", f"10.0.{i % 250}.7", "version 2.0.", f"in {1900 + i % 99}"]
        rows.append((i, f"{sentences(i, 9)} {word[i % 5]} {sentences(i + 1, 9)}"))
    rows += [(1000, "Call +1 (321) 555-7788 now. Or (321) 555-7788, he said."), (1001, "Since 1999 version 2.0. is out"),
             (1002, sentences(5, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_field(docs)
    got = {x.doc_id: x for x in private_spans(docs, model).collect()}
    spans = lambda s: [(x.kind, x.start, x.end) for x in s]
    assert spans(got[1000].exact) == [("phone", 5, 22)]
    assert spans(got[1000].added) == [("phone", 31, 45)]
    assert not any(got[i].exact or got[i].added for i in (1001, 1002))
    assert not any(got[i].added for i in range(400))
    assert private_spans(odd_docs, model).count() == odd_docs.count()
    assert private_spans(no_docs, learn_field(no_docs)).count() == 0


def test_mentions_in_other_forms_are_found(spark):
    """Made-up cards, addresses and numbers, written exactly and otherwise."""
    r = random.Random(8)
    rows, hidden = [], {}
    for i in range(900):
        digits = "".join(r.choices("0123456789", k=15))
        check = next(c for c in "0123456789" if plain_spans(digits + c))
        card, ip = digits + check, ".".join(str(r.randint(1, 255)) for _ in range(4))
        exact, other = r.choice([(card, ".".join(card[k:k + 4] for k in range(0, 16, 4))), (ip, ip.replace(".", "-")),
                                 (f"joe{i}@mail.example.com", f"joe{i}@mail-dot-example-dot-com")])
        rows.append((i, f"{sentences(i, 9)} {exact} {sentences(i + 1, 9)} since {1900 + i % 99}, 3.5 of 2-3"))
        if i >= 600:
            text = f"{rows[-1][1]} {sentences(i, 5)} "
            hidden[i] = (len(text), len(text + other))
            rows[-1] = (i, text + other)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = learn_field(docs.where("doc_id < 600"))
    got = {x.doc_id: [(s.start, s.end) for s in x.added] for x in private_spans(docs, model).collect()}
    assert sum(hidden[i] in got[i] for i in hidden) >= 0.9 * len(hidden)
    assert sum(len(got[i]) for i in range(600)) <= 6


def test_shapes_show_whole_words():
    link = "https://example.com/" + "path/" * 5000
    assert _shape(link + "index") != _shape(link + "joe@mail.example.com") and len(_shape(link)) < 40
