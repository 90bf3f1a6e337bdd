import random

import pytest

from pvfleet.llm import mixing
from tests.llm.rows import documents, odd_texts


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share by weight, stop sources that are full, and share the excess again."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    targets, full, left = dict.fromkeys(names, 0.0), set(), share * sum(sizes.values())
    while len(full) < len(names):
        level = left / sum(weight[n] for n in names if n not in full)
        over = {n for n in names if n not in full and level * weight[n] > most * sizes[n]}
        if not over:
            return targets | {n: level * weight[n] for n in names if n not in full} | {n: most * sizes[n] for n in full}
        full |= over
        left -= sum(most * sizes[n] for n in over)
    return {n: most * sizes[n] for n in names}


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 5000, "c": 900, "d": 1, None: 40}, {"a": 7}, {"a": 0, "b": 0}, {"a": 50, "b": 20, "c": 10},
    {"é": 50, "z": 60, "Z": 70, "": 80}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_sources_come_near_their_targets(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice(["a", "b", "c", None]), pick.randint(0, 50), pick.random() + 0.01) for i in range(2000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    for slices in (4096, 8):
        out = mixing.mix_sources(sized, slices=slices).collect()
        assert len(out) == len(rows)
        for source in ("a", "b", "c", None):
            own = [r for r in out if r.source == source]
            assert abs(sum(r.taken for r in own) - own[0].target) <= 50
            assert own[0].source_size == sum(r.size for r in own)
            times = {r.taken // r.size for r in own if r.size}
            assert max(times) - min(times) <= 1 and max(times) <= 2  # complete passes come first
    again = mixing.mix_sources(sized.repartition(5), slices=8).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in out}


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "ab"[i % 2], 10, 1.0 if i % 4 < 2 else 0.1) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    out = [r for r in mixing.mix_sources(sized, weights=(1,), share=0.3).collect() if r.taken]
    assert sum(r.quality == 1.0 for r in out) > 3 * sum(r.quality == 0.1 for r in out)


def test_texts_repeat_as_often_as_they_are_taken(spark):
    docs = documents(spark, odd_texts())
    out = mixing.repeat_by_mix(docs)
    assert out.columns == docs.columns
    assert all((r.text or "").strip() for r in out.collect())
    assert mixing.repeat_by_mix(docs.limit(0)).count() == 0


def test_slices_are_even_whatever_the_quality(spark):
    """Two thirds of the texts are poor, and columns may have the names that the mix uses."""
    rows = [(i, "poor" if i % 3 else "good", 10, 0.05 if i % 3 else 1.0, "t", "s") for i in range(6000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, target string, slice_start string")
    slices = mixing.deal_slices(sized, 17, 10).groupBy("mix_slice").count().collect()
    assert len(slices) == 10 and max(r["count"] for r in slices) < 900
    out = mixing.mix_sources(sized, slices=10)
    assert out.columns == ["doc_id", "source", "size", "quality", "slice_start", "source_size", "target", "taken"]
    assert out.where("slice_start = 's' AND target > 0").count() == 6000
