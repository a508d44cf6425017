import random


from stridelab.llm.language import identify_languages, learn_languages, symbols

ENDINGS = {"aa": ["tion", "ing", "the", "er"], "bb": ["eux", "ment", "que", "ai"], "cc": ["ung", "ß", "ich", "keit"]}


def prose(lang: str, seed: int, words: int) -> str:
    """Made-up words of a made-up language."""
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(ENDINGS[lang] + ["an", "re"], k=r.randint(1, 3))) for _ in range(words))


def test_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(lang, i, 3 + i % 60), lang) for i in range(300) for lang in ENDINGS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 200"), 150)
    got = identify_languages(docs.where("doc_id >= 200").withColumn("doc_id", docs["doc_id"]), model)
    truth = {(d, t): lang for d, t, lang in rows}
    judged = docs.where("doc_id >= 200").orderBy("lang", "doc_id")
    right = []
    for lang in ENDINGS:
        own = identify_languages(judged.where(judged["lang"] == lang), model).collect()
        right += [r.lang_pred == lang for r in own]
        assert not any(r.rejected for r in own) and all(0 <= r.score <= 1 for r in own)
    assert len(truth) == 900 and got.count() == 300 and sum(right) > 0.97 * len(right)
    strange = spark.createDataFrame([(1, "зщж щзж " * 50), (2, "12 !?"), (3, None), (4, "")], "doc_id long, text string")
    rows = identify_languages(strange, model).orderBy("doc_id").collect()
    assert all(r.rejected for r in rows)
    assert rows[0].lang_pred in ENDINGS and [r.lang_pred for r in rows[1:]] == ["und"] * 3
    assert identify_languages(odd_docs, model).count() == odd_docs.count()
    assert identify_languages(no_docs, model).count() == 0


def test_unlike_texts_are_rejected_despite_wrong_labels(spark):
    noise = lambda seed, letters: " ".join("".join(random.Random(f"{seed} {i}").choices(letters, k=6)) for i in range(60))
    rows = [(i, prose(lang, i, 80), lang) for i in range(400) for lang in ENDINGS]
    # Made-up wrong labels: another script, another known language and noise.
    rows += [(1000 + i, noise(i, "абвгдежзиклм"), "aa") for i in range(4)]
    rows += [(1010 + i, prose("cc", 1000 + i, 2000), "bb") for i in range(4)]
    rows += [(1020 + i, noise(i, "bcdfhjklmpqvwxyz") * 20, "cc") for i in range(4)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    strange = ["Другой язык с другими буквами и словами, которых здесь никто не знает. " * 3,
               "Suomen kieli kuuluu uralilaisten kielten ryhmään ja sitä puhutaan pääosin Suomessa. " * 3,
               noise("new", "abcdefghijklmnopqrstuvwxyz")]
    known = [prose(lang, 5000 + i, 5 + 20 * i) for i in range(30) for lang in ENDINGS]
    known += [prose("aa", 1, 400) + "\n" + prose("cc", 1, 400)]  # two languages
    assert [model.judge(t)[2] for t in strange] == [True] * 3
    assert not any(model.judge(t)[2] for t in known)


def test_nothing_to_learn_from(odd_docs, no_docs):
    assert {r.lang_pred for r in identify_languages(odd_docs, learn_languages(no_docs)).collect()} == {"und"}


def test_symbols():
    assert [chr(c) if c else "_" for c in symbols("1 Ab, c")] == list("___ab_c_")
    assert symbols("12 .").size == 0
