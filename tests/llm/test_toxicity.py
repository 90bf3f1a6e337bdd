import os
import random

from pyspark.sql import functions as F

from pvfleet.llm import toxicity
from tests.llm.rows import PROSE, documents, odd_texts

# Mild insults, put into prose for the test.
INSULTS = ["fool", "clod", "oaf"]


def rated(spark, count=400):
    pick, words = random.Random(8), PROSE.lower().split()
    rows = []
    for i in range(count):
        text = pick.choices(words, k=30)
        if i % 4 == 0:
            text[3:3] = pick.choices(INSULTS, k=2)
        rows.append(" ".join(text))
    docs = documents(spark, rows)
    return docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")


def test_held_out_texts_are_told_apart(spark):
    docs, ratings = rated(spark)
    model = toxicity.learn_terms(docs, ratings.where("doc_id < 300"))
    scores = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity(docs["text"], model).alias("s")).collect()
    assert all((r.s >= toxicity.TOXIC) == (r.doc_id % 4 == 0) for r in scores)


def test_pairs_of_terms_can_count_more_than_their_sum():
    rows = [([1, 2], 1), ([1], 0), ([2], 0), ([], 0)] * 20
    model = toxicity.fit_terms(rows, [1, 2], rounds=2000, decay=0.0)
    own = model.weights
    assert model.base + own[:, 0].sum() + (own[0, 1:] * own[1, 1:]).sum() > 1
    assert all(model.base + w < -0.5 for w in own[:, 0])


def test_a_term_that_only_counts_next_to_a_sign_is_learnt(spark):
    # "bakers" is as common in toxic texts as in others, but decides whether "fool" is toxic.
    texts = ["the fool bakers"] * 60 + ["the fool sat"] * 60 + ["the bakers sat"] * 340 + ["the hill was wet"] * 480 + ["an oaf"] * 60
    docs = documents(spark, texts)
    model = toxicity.learn_terms(docs, docs.selectExpr("doc_id", "int(doc_id < 60 OR doc_id >= 940) AS toxic"))
    assert model.score("the fool bakers") > 0.5 > model.score("the fool sat")
    assert model.score("the bakers sat") < 0.3


def test_odd_rows_and_missing_ratings(spark):
    docs, ratings = rated(spark)
    model = toxicity.learn_terms(docs, ratings)
    odd = documents(spark, odd_texts())
    scores = odd.select("text", toxicity.toxicity(odd["text"], model).alias("s")).collect()
    assert len(scores) == len(odd_texts()) and all(0 <= r.s < toxicity.TOXIC for r in scores)
    assert len({r.s for r in scores if r.text == PROSE}) == 1
    assert toxicity.learn_terms(docs, ratings.limit(0)).score("fool") < 0.01


def test_job_scores_labelled_documents(spark, sf001):
    out = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    held = out.where("held_out").groupBy("toxic").agg(F.avg("score").alias("s")).collect()
    means = {r.toxic: r.s for r in held}
    assert means[1] > means[0] + 0.4
