import math
import random

from pyspark.sql import functions as F

from pvfleet.llm import multiset_hash
from tests.llm.rows import PROSE, documents, odd_texts


def vectors(spark, texts):
    docs = documents(spark, texts)
    return [r.v for r in docs.select("doc_id", multiset_hash.paragraph_vectors(docs["text"]).alias("v")).orderBy("doc_id").collect()]


def test_order_of_paragraphs_does_not_matter_but_text_does(spark):
    a, b, c, d, e = vectors(spark, ["one two\nthree four\nfive", "five\none two\nthree four", "one two\nthree four\nfive six", None, ""])
    assert a == b and a != c and d == e


def test_paragraphs_are_inserted_and_deleted(spark):
    both, one, other = vectors(spark, [PROSE + "\n" + "a b c " * 50, PROSE, "a b c " * 50])
    row = spark.createDataFrame([(both, one, other)], "x array<long>, a array<long>, b array<long>")
    r = row.select(multiset_hash.add_vectors(F.col("a"), F.col("b")).alias("sum"),
                   multiset_hash.add_vectors(F.col("x"), F.col("b"), -1).alias("rest")).first()
    assert r["sum"] == both and r.rest == one


def test_next_lower_orders_any_ids(spark, monkeypatch):
    monkeypatch.setattr(multiset_hash, "ONE_TASK", 5)
    monkeypatch.setattr(multiset_hash, "CELL", 10)
    keys = [-(2**62), -3, 0, 1, 2, 9, 10, 11, 500, 501, 10**12, 10**12 + 1]
    got = dict(map(tuple, multiset_hash.next_lower(spark.createDataFrame([(k,) for k in keys], "key long")).collect()))
    assert got == dict(zip(keys, [None, *keys]))


def test_edited_text_takes_the_next_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(multiset_hash, "CELL", 4)
    texts = [(i * 3, f"{i} {PROSE}"[: 20 + 17 * i], "s") for i in range(12)] + [(100, "é" * 7, "s"), (101, None, "s"), (102, "", "s")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in multiset_hash.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, key=lambda t: -t[0])
    for (key, text, _), (_, following, _) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        r = rows[key]
        digest = spark.range(1).select(F.sha2(F.lit(edited), 256)).first()[0]
        assert (r.n_chars, r.edited_sha256) == (len(text), digest)
        assert (r.near_edited == 1.0) == (edited == text) and 0 <= r.near_next <= 1


def test_likeness_follows_the_shared_part(spark):
    words = [f"w{i}" for i in range(900)]
    a, b, c = vectors(spark, [" ".join(words[:600]), " ".join(words[:400] + words[600:800]), " ".join(words[600:])])
    row = spark.createDataFrame([(a, b, c)], "a array<long>, b array<long>, c array<long>")
    near, far = row.select(multiset_hash.likeness(F.col("a"), F.col("b")), multiset_hash.likeness(F.col("a"), F.col("c"))).first()
    assert math.isclose(near, 2 / 3, abs_tol=0.25) and far < 0.4


def test_unrelated_long_texts_are_unlike(spark):
    # Counters of texts with 3 million pairs, as independent hashes would fill them.
    pick, pairs = random.Random(7), 3_000_000

    def vector():
        counts = [(pairs // 2 + round(pick.gauss(0, 866))) % 2**20 for _ in range(63)]
        return [1, pick.randrange(2**60), pairs] + [sum(c << (21 * j) for j, c in enumerate(counts[i:i + 3])) for i in range(0, 63, 3)]
    row = spark.createDataFrame([(vector(), vector())], "a array<long>, b array<long>")
    assert row.select(multiset_hash.likeness(F.col("a"), F.col("b"))).first()[0] < 0.5


def test_odd_rows(spark, tmp_path):
    docs = documents(spark, odd_texts())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = multiset_hash.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(rows) == len(odd_texts())
    assert len({r.fingerprint for r in rows}) == len({t[1] if isinstance(t, tuple) else t or "" for t in odd_texts()} - {None})


def test_likeness_of_texts_without_blanks(spark):
    """Chinese text, and lists with one word a line."""
    pick = random.Random(2)
    signs = ["".join(chr(pick.randint(0x4E00, 0x9FA5)) for _ in range(900)), "\n".join("".join(pick.choices("abcdefghij", k=9)) for _ in range(300))]
    for text in signs:
        cut = len(text) * 2 // 3
        a, b, c = vectors(spark, [text, text[:cut] + text[:len(text) - cut][::-1], text[::-1]])
        row = spark.createDataFrame([(a, b, c)], "a array<long>, b array<long>, c array<long>")
        near, far = row.select(multiset_hash.likeness(F.col("a"), F.col("b")), multiset_hash.likeness(F.col("a"), F.col("c"))).first()
        assert near > 0.4 and far < near
