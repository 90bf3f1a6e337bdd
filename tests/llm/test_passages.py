import random

import pyarrow as pa

from pvfleet.llm import passages
from tests.llm.rows import documents, odd_texts


def plain_removal(rows):
    """What stays of each text, with every window compared as it stands."""
    words = [(key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, w in words:
        for i in range(len(w) - 12):
            window = tuple(w[i:i + 13])
            rank = (key is None, key)
            first[window] = min(first.get(window, rank), rank)
    out = []
    for key, w in words:
        keep = [True] * len(w)
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < (key is None, key):
                keep[i:i + 13] = [False] * 13
        out.append((key, len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep) if k).decode()))
    return sorted(out, key=str)


def check(spark, texts):
    docs = documents(spark, texts).repartition(3)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, passages.remove_repeated_passages(docs).collect()), key=str) == plain_removal(rows)


def test_matches_comparing_all_windows(spark):
    pick = random.Random(2)
    shared = [" ".join(pick.choices("abcdefgh", k=pick.randint(10, 40))) for _ in range(8)]
    texts = []
    for _ in range(120):
        parts = [pick.choice(shared) if pick.random() < 0.4 else " ".join(pick.choices("abcdefghijklmnopqrst", k=9)) for _ in range(5)]
        words = " ".join(parts).split()
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = "edited"
        texts.append("\n".join([" ".join(words[:20]), " ".join(words[20:])]))
    check(spark, texts)


def test_odd_rows(spark):
    check(spark, odd_texts())
    assert passages.remove_repeated_passages(documents(spark, odd_texts()).limit(0)).count() == 0


def test_portions_of_any_size_agree(spark, monkeypatch):
    pick = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [f"{pick.random()} {pick.random()} {passage} {pick.random()} {i}" for i in range(60)]
    for size in (200, 2000, 10**6):
        monkeypatch.setattr(passages, "PORTION", size)
        check(spark, texts)


def test_automata_of_any_size_agree(monkeypatch):
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(["a b c d e f g h", "i j k l m n o", "p q r s t u v w x"]) for _ in range(6))) for i in range(40)]
    texts = pa.table({"portion": pa.array([0] * 40, pa.int32()), "id": [i for i, _ in rows], "text": [t for _, t in rows]})
    windows = passages.name_windows(texts, passages.name_anchors(texts)).rename_columns(["portion", "anchor", "digest", "first", "high"])
    for size in (1, 15, 1000):
        monkeypatch.setattr(passages, "SHARD", size)
        out = passages.remove_windows(texts, windows).to_pylist()
        assert sorted((tuple(r.values()) for r in out), key=str) == plain_removal(rows)


def test_a_common_passage_is_named_once_by_each_portion():
    passage = " ".join(f"p{i}" for i in range(20))
    texts = pa.table({"portion": pa.array([0] * 500, pa.int32()), "id": range(500), "text": [f"{passage} {i}" for i in range(500)]})
    windows = passages.name_windows(texts, passages.name_anchors(texts)).to_pylist()
    assert sum((w["low"], w["high"]) == (0, 499) for w in windows) == 8 and sum(w["high"] is None for w in windows) == 500 and len(windows) == 508


def test_many_texts_without_an_id_are_told_apart(spark):
    pick = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [(None, " ".join(pick.choices("abcdefghijklmnopqrst", k=pick.choice([3, 30]))) + (f" {passage}" if i % 2 else ""), "s") for i in range(1500)]
    check(spark, [(1, passage, "s"), *texts])
