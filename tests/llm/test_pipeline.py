"""The pipeline's stages: each keeps the columns and applies its decisions."""

import corpus_pipeline
from tidemark.llm.mixing import word_count

MADE_UP = "q8Zr4Tx1Lm9Wd3Vb"  # a secret invented for the test


def test_stages_change_only_what_they_should(spark, tmp_dir):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(20))
    rows = [(i, text(i), "en", f"s{i % 2}", 5) for i in range(10)] + [(10, text(1), "en", "s0", 5), (11, None, None, None, None)]
    rows += [(12, f"{text(12)} token={MADE_UP}", "en", "s1", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near copies"](spark, docs, tmp_dir)
    assert single.columns == docs.columns
    assert sorted(x.doc_id for x in single.collect()) == [*range(10), 11, 12]
    twice = stages["near copies"](spark, docs.unionAll(docs), tmp_dir)
    assert sorted(x.doc_id for x in twice.collect()) == [*range(10), 11, 12]
    masked = {x.doc_id: x for x in stages["secrets"](spark, docs, tmp_dir).collect()}
    assert masked[12].text == f"{text(12)} [SECRET]" and masked[12].n_chars == len(masked[12].text)
    assert masked[1].text == text(1) and masked[11].text is None
    mixed = stages["mixing"](spark, docs, tmp_dir)
    assert mixed.columns == docs.columns
    assert mixed.select(word_count("text").alias("n")).groupBy().sum("n").first()[0] >= 300
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert packed.count() > 0 and {"doc_id", "sequence_id", "ids"} <= set(packed.columns)
