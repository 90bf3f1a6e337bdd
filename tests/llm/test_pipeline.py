import corpus_pipeline
from tests.llm.rows import documents, odd_texts


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    assert rows / 2 < docs.select("doc_id").distinct().count() < rows


def test_last_stage_gives_token_ids(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == ["doc_id", "lang", "source", "token_ids"]
    assert out.where("size(token_ids) = 0").count() == 0 and out.count() > 0


def test_odd_and_empty_tables_pass_every_stage(spark, sf0001):
    docs = documents(spark, odd_texts())
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() >= 1, name
        assert stage(spark, docs.limit(0), sf0001).count() == 0, name
