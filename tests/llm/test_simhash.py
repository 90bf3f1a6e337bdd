import random
from itertools import combinations

import xxhash

from pvfleet.llm import simhash
from tests.llm.rows import PROSE, documents, odd_texts


def plain_fingerprint(text, k):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in low.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, radius):
    """Smallest id that each row reaches, by comparing all pairs."""
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (rows[i][1] ^ rows[j][1]).bit_count() <= radius and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    return [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]


def test_fingerprint_matches_its_definition():
    for text in [None, "", "One", "One TWO", PROSE, PROSE.upper(), "É é ÀB c d", "a b c a b c a b c"]:
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


def test_masks_cover_every_choice_of_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in combinations(range(64), 2))
    masks, pick = simhash.covering_masks(3), random.Random(1)
    for _ in range(3000):
        bits = pick.sample(range(64), 3)
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def chained_prints(count):
    """Clusters of fingerprints that lie a few bits apart, copies included."""
    pick, rows = random.Random(7), []
    for i in range(count):
        if rows and pick.random() < 0.8:
            value = pick.choice(rows)[1]
            for b in pick.sample(range(64), pick.randint(0, 5)):
                value ^= 1 << b
        else:
            value = pick.getrandbits(64)
        rows.append((i * 3 + 1, value))
    return rows


def test_groups_match_all_pairs(spark):
    rows = chained_prints(300)
    expected = {r[0]: g for r, g in zip(rows, plain_groups(rows, 3))}
    prints = spark.createDataFrame([(i, simhash.signed(v)) for i, v in rows], "doc_id long, fp long")
    for limit in (simhash.BUCKET_LIMIT, 4):  # the second sends most buckets through shared neighbours
        got = {r.doc_id: r.component_id for r in simhash.near_duplicates(prints, 3, limit).collect()}
        assert got == expected


def test_one_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.keep_one_of_each(docs, 3, 3)
    assert kept.columns == docs.columns
    rows = kept.collect()
    prints = [plain_fingerprint(r.text, 3) for r in rows]
    assert all((a ^ b).bit_count() > 3 for a, b in combinations(prints, 2))
    assert {0, 3, 4} <= {r.doc_id for r in rows} and 5 not in {r.doc_id for r in rows}
    assert simhash.keep_one_of_each(docs.limit(0), 3, 3).count() == 0
