"""Documents may have columns of any name."""

from pyspark.sql import functions as F

from stridelab.llm import contamination, language, private_data, toxicity


def test_names_that_operators_use_themselves(spark, odd_docs):
    taken = ("nth", "chosen", "doc", "item", "n", "asked", "toxic", "hash", "test")
    docs = odd_docs.select("*", *[F.lit("x").alias(c) for c in taken])
    rows = odd_docs.count()
    assert language.identify_languages(docs, language.learn_languages(docs)).count() == rows
    assert private_data.private_spans(docs, private_data.learn_field(docs)).count() == rows
    items = odd_docs.where("doc_id = 10").select(F.lit(1).alias("item_id"), "text", F.lit("x").alias("doc"))
    assert [r.doc_id for r in contamination.benchmark_passages(docs, items).collect()] == [10]
    assert toxicity.toxicity(docs, toxicity.learn_toxicity(docs, docs.where("doc_id < 9"), 0.5)).count() == rows
