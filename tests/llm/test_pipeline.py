import corpus_pipeline
from plain import sentences


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir, odd_rows):
    bench = sentences(900, 40)
    rows = [(i, sentences(i, 80), "en", f"site{i % 12}") for i in range(100, 160)]
    rows += [(200 + i, f"{sentences(i + 300, 60)}\nAll rights reserved.", "en", f"site{i}") for i in range(12)]
    rows += [(300, rows[0][1], "en", "site5"), (301, f"{sentences(1, 9)} {bench} {sentences(2, 9)}", "en", "site5"),
             (302, "!? 1", "en", "site5"), (303, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {d: t.replace("\nAll rights reserved.", "") for d, t, *_ in rows if d < 300}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(texts)
