import re
from collections import Counter

from plain import sentences

from stridelab.llm.contamination import benchmark_passages, drop_contaminated


def bag(words, size=5):
    return Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def similar(text, item):
    """Best weighted similarity of any passage as long as the item."""
    a, b = (re.findall(r"[^\W_]+", (x or "").lower()) for x in (text, item))
    want, best = bag(b), 0.0
    for i in range(max(1, len(a) - len(b) + 1)):
        have = bag(a[i:i + len(b)])
        union = (have | want).total()
        best = max(best, (have & want).total() / union if want and union else 0)
    return best


def test_finds_what_trying_every_passage_finds(spark):
    items = [(i, sentences(1000 + i, 20 + 7 * i)) for i in range(8)] + [(8, sentences(1008, 80))] + [(90, "too short"), (91, None), (92, "")]
    rows = []
    for i, (item, text) in enumerate(items[:9]):
        words, around = text.split(), sentences(i, 50)
        rows += [(10 * i, f"{around} {text.upper()}! {around}"), (10 * i + 1, text),
                 (10 * i + 2, f"{around} {' '.join(words[:10] + ['new'] + words[10:])}"),
                 (10 * i + 3, f"{around} {' '.join(words[:-2])}"), (10 * i + 4, " ".join(words[::-1])),
                 (10 * i + 5, f"{' '.join(words[:len(words) // 2])} {around}"), (10 * i + 6, around)]
        swapped = " ".join(words[len(words) // 2:] + words[:len(words) // 2])
        rows += [(10 * i + 7, f"{around} {swapped} {around}"), (10 * i + 8, f"{around} {swapped}"), (10 * i + 9, swapped)]
    rows += [(500, None), (501, ""), (502, "too short"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, bench).collect()}
    want = {(d, i) for d, text in rows for i, item in items if similar(text, item) >= 0.8}
    assert got == want and len(want) > 16
    kept = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert kept == {d for d, _ in rows} - {d for d, _ in want}


def test_odd_rows(spark, odd_docs, no_docs, odd_rows):
    bench = spark.createDataFrame([(1, odd_rows[4][1], 1.0), (None, None, None)], "item_id long, text string, hash double")
    assert {r.doc_id for r in benchmark_passages(odd_docs, bench).collect()} == {5, 6, 7}
    assert drop_contaminated(odd_docs, bench).columns == odd_docs.columns
    assert benchmark_passages(no_docs, bench).count() == 0
    assert benchmark_passages(odd_docs, bench.limit(0)).count() == 0
