from plain import sentences

from stridelab.llm.boilerplate import drop_shared_lines, shared_lines


def test_only_lines_of_unrelated_pages_on_many_sites_go(spark):
    rows = []
    for i in range(12):  # a notice on unrelated pages of 12 sites
        rows.append((i, f"{sentences(i, 20)}\n All rights reserved. \n{sentences(i + 50, 20)}", f"site{i}"))
    for i in range(9):  # one on 9 sites only
        rows.append((100 + i, f"{sentences(200 + i, 20)}\nContact us", f"site{i}"))
    for i in range(15):  # a page copied to 15 sites
        rows.append((300 + i, f"{sentences(7, 30)}\n\n{sentences(8, 30)}", f"site{i}"))
    for i in range(30):  # a line that one site repeats
        rows.append((400 + i, f"{sentences(500 + i, 20)}\nHome", "site1"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs, 10).collect()}
    for doc_id, text, _ in rows:
        assert got[doc_id] == text.replace("\n All rights reserved. \n", "\n")
    assert shared_lines(docs, 10).count() == 1
    assert shared_lines(docs, 9).count() == 2


def test_short_pages_lose_their_menu_whatever_its_words(spark):
    rows = []
    for own, menu in ((1, 1), (3, 5)):
        for wording in range(40):
            shared = [f"menu {own} {wording} {i}" for i in range(menu)]
            rows += [(len(rows) + site, "\n".join([f"text {own} {wording} {site} {i}" for i in range(own)] + shared),
                      f"site{site}") for site in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in drop_shared_lines(docs, 10).collect()}
    assert got == {d: "\n".join(x for x in t.split("\n") if x.startswith("text")) for d, t, _ in rows}


def test_many_sites_are_past_the_margin(spark):
    rows = [(i, f"{sentences(i, 9)}\nnotice\n{'rare' if i < 25 else 'other'}", f"site{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert shared_lines(docs, 26).count() == 2
    assert shared_lines(docs, 25).count() == 3


def test_odd_rows_stay(odd_docs, no_docs):
    got = drop_shared_lines(odd_docs, 3)
    assert got.columns == odd_docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, odd_docs.collect()))
    assert drop_shared_lines(no_docs, 3).count() == 0
