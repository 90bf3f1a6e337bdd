import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from pvfleet.llm import divergence
from pvfleet.session import run_folder
from tests.llm.rows import DOCS, documents, odd_texts

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_audit(rows, least_docs):
    """Every pair of sources and every term compared as they stand."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang, own in docs.items():
        kept = [t for t, n in own.items() if n >= least_docs]
        groups = {s: {t: c[t] for t in kept} for (of, s), c in counts.items() if of == lang}
        whole = {t: sum(c[t] for c in groups.values()) for t in kept}

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, usual = {s: shares(c) for s, c in groups.items()}, shares(whole)

        def price(a, b):
            return (a - b) * (a - b) // (a + b)
        for s in groups:
            pairs = [(sum(price(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(price(p[s][t], usual[t]), t) for t in kept if groups[s][t] and p[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


def check(spark, docs, least_docs):
    found = divergence.audit_sources(docs, run_folder(spark, "test_divergence"), least_docs)
    rows = [(r.lang, r.source, r.text) for r in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, least_docs)


def varied_documents(spark):
    pick, words = random.Random(7), ["River", "river", "été", "Été", "don't", "a1b", "\U0001d4b3", *(f"w{c}x{d}" for c in "abcdefgh" for d in "ijkl")]
    rows = []
    for i in range(200):
        lang, source = pick.choice(["en", "de", None, ""]), pick.choice(["s1", "s2", "s3", "S4", None, "é"])
        text = " ".join(pick.choices(words[:pick.randint(5, len(words))], k=pick.randint(0, 40)))
        rows.append((i, text, lang, source, 0, 7, 8, "r", "v", 0.5, False))
    rows += [(500, "alone here", "xx", "only", 0, 7, 8, "r", "v", 0.5, False), (501, None, "en", "silent", 0, 7, 8, "r", "v", 0.5, False)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("size", [(8192, 4_000_000, 64, 500_000), (64, 1, 2, 50)])
def test_matches_comparing_every_term(spark, monkeypatch, size):
    """Whole trees in one task, and small shards whose sources are dealt to several."""
    for name, value in zip(("SHARD", "CELLS", "COMPARED", "HELD"), size):
        monkeypatch.setattr(divergence, name, value)
    check(spark, varied_documents(spark).repartition(3), 3)


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    for least_docs in (1, 100):
        check(spark, docs, least_docs)
    assert divergence.audit_sources(docs.limit(0), run_folder(spark, "test_divergence")).count() == 0


def test_equal_counts_share_nodes():
    counts = np.array([[5, 0, 1, 0, 0, 0, 1, 0], [5, 0, 1, 0, 0, 0, 1, 0], [0, 0, 1, 0, 5, 0, 1, 0]])
    trees = divergence.Trees(counts)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert [len(left) for left, _ in trees.below] == [3, 2, 2]


def test_large_counts_stay_exact():
    values, totals = np.array([0, 3, 10**13]), np.array([10**13 + 3, 7])
    shares = divergence.shares_of(values, totals, 5)
    assert shares.tolist() == [[1 + 10**9 * (min(v, t) + 2) // (t + 10) for v in values.tolist()] for t in totals.tolist()]
