from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.repeated_passages import drop_passages


def test_stages_filter_and_keep_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3] > kept[4] > kept[0] / 3


def test_run_returns_tokens(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 50
    assert all(len(r.token_ids) == 4 * r.n_tokens for r in rows)


def test_repeated_rows_and_rows_without_an_id(spark, sf0001):
    texts = [" ".join(f"{letter}{i * i % 97}" for i in range(60)) for letter in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = [(1, texts[0]), (2, texts[1]), (None, texts[2])]

    def found(frame):
        return sorted(map(tuple, frame.collect()), key=str)

    assert found(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf0001)) == sorted(once, key=str)
    cut = once + [(1, ""), (None, ""), (None, "")]
    assert found(corpus_pipeline.drop_seen_lines(spark, docs, sf0001)) == sorted(cut, key=str)
    passages = drop_passages(docs).select("doc_id", F.col("kept").cast("string"))
    assert found(passages) == sorted(cut, key=str)
