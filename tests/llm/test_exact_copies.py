import hashlib
import string

import pytest

from pvfleet.llm import exact_copies
from pvfleet.session import run_folder
from tests.llm.rows import PROSE, documents, odd_texts

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_groups(rows):
    """``doc_id, keep_id, group_size, digest`` of each row, and how many rows each text keeps."""
    groups = {}
    for key, text in rows:
        groups.setdefault((text or "").translate(FOLD), []).append(key)
    return sorted(((key, max(keys, key=lambda k: (k is not None, k)), len(keys), hashlib.sha256(text.encode()).digest())
                   for text, keys in groups.items() for key in keys), key=str), len(groups)


def check(out, rows):
    found, (want, texts) = out.collect(), plain_groups(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found), key=str) == want
    assert all(r.doc_id == r.keep_id for r in found if r.kept) and sum(r.kept for r in found) == texts


def varied_texts():
    texts = [f"{word} {i % 7}" for i in range(60) for word in ("River", "river", "Été", "été")]
    return texts + odd_texts() + [PROSE.upper(), PROSE.lower(), "Aİ", "aİ", "ai̇"]


@pytest.mark.parametrize("key_bytes", [32, 1])
def test_matches_grouping_whole_texts(spark, key_bytes):
    """With one byte of the digest, many different texts share a key and must be told apart."""
    folder = run_folder(spark, "test_copies")
    docs = documents(spark, varied_texts())
    docs.repartition(5).write.parquet(f"{folder}/docs")
    out = exact_copies.mark_copies(spark, f"{folder}/docs", f"{folder}/store", key_bytes=key_bytes)
    check(out, [(r.doc_id, r.text) for r in docs.collect()])


def test_later_files_meet_what_is_remembered(spark):
    """Small batches and a second call give what one pass over everything gives."""
    folder = run_folder(spark, "test_copies")
    docs = documents(spark, varied_texts())
    early, late = docs.where("doc_id % 3 > 0 OR doc_id IS NULL"), docs.where("doc_id % 3 = 0")
    early.repartition(4).write.parquet(f"{folder}/docs")
    check(exact_copies.mark_copies(spark, f"{folder}/docs", f"{folder}/store", batch=1), [(r.doc_id, r.text) for r in early.collect()])
    late.repartition(2).write.mode("append").parquet(f"{folder}/docs")
    check(exact_copies.mark_copies(spark, f"{folder}/docs", f"{folder}/store", batch=1), [(r.doc_id, r.text) for r in docs.collect()])
    changes = spark.read.parquet(f"{folder}/store/changes").select("batch").distinct().count()
    assert changes >= 6
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") != exact_copies.STATE["spark.sql.streaming.stateStore.providerClass"]


def test_no_documents(spark):
    folder = run_folder(spark, "test_copies")
    documents(spark, ["a"]).limit(0).write.parquet(f"{folder}/docs")
    assert exact_copies.mark_copies(spark, f"{folder}/docs", f"{folder}/store").count() == 0


def test_a_table_of_one_file(spark):
    folder = run_folder(spark, "test_copies")
    documents(spark, ["a", "A", "b"]).coalesce(1).write.parquet(f"{folder}/docs")
    file = spark.read.parquet(f"{folder}/docs").inputFiles()[0]
    check(exact_copies.mark_copies(spark, file, f"{folder}/store"), [(0, "a"), (1, "A"), (2, "b")])
