"""Remove passages that an earlier document has already.

A passage recurs if a window of 13 words starts in several documents.  Most
windows don't recur, and to compare them all would move more than the texts
themselves.  So each window is first known by an anchor, the five words in it
with the smallest hash: equal windows have equal anchors, and neighbours mostly share
theirs.  Only windows with recurring anchors are compared, by anchor and digest.

Texts are dealt into portions of bounded size.  A portion names each anchor and each
window once, however many of its texts have it, and learns the smallest id of those that
recur.  It compiles the anchors of these to Aho-Corasick automata, streams its texts through
them to locate every occurrence, and compares the windows there.
So no task ever holds all copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvfleet.llm.texts import portion_count, portion_of, read_table

WINDOW, GRAM = 13, 5
#: Odd multipliers, one for each word, and one that stirs the sum.
FACTORS = np.random.default_rng(13).integers(2**62, 2**63, WINDOW + 1, dtype=np.uint64) | np.uint64(1)
#: Characters of text in a portion, and phrases that one automaton is compiled from.
PORTION, SHARD = 4_000_000, 50_000
#: Letters that stand for a word in an automaton.  There are 16, as its nodes look through all that follow them.
LETTERS = 4
#: Stands for a missing id, so that such documents come last.
LAST = 2**63 - 1


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on."""
    total = sum(hashes[i:len(hashes) - length + 1 + i] * FACTORS[i] for i in range(length))
    return (total ^ (total >> np.uint64(31))) * FACTORS[WINDOW]


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(w) for w in words]), np.uint64)


def text_windows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and digest of the window that starts at each word; none if there are fewer than ``WINDOW`` words."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = run_hashes(hashes, GRAM)
    least = grams[:len(hashes) - WINDOW + 1].copy()
    for i in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[i:len(least) + i], out=least)
    return least.view(np.int64), run_hashes(hashes, WINDOW).view(np.int64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def split_texts(texts: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    """Id and words of each text."""
    for key, text in zip(texts["id"], texts["text"]):
        yield key.as_py(), (text.as_py() or "").encode().split()


def name_anchors(texts: pa.Table) -> pa.Table:
    """``portion, anchor, several``: each anchor of a portion, and whether several of its texts have it."""
    own = [np.unique(text_windows(word_hashes(words))[0]) for _, words in split_texts(texts)]
    anchors, counts = np.unique(np.concatenate(own), return_counts=True)
    return pa.table({"portion": np.full(len(anchors), texts["portion"][0].as_py(), np.int32), "anchor": anchors, "several": counts > 1})


def name_windows(texts: pa.Table, recurring: pa.Table) -> pa.Table:
    """``portion, anchor, digest, low, high``: each window with a recurring anchor, and the smallest and largest id with it.

    A null ``high`` equals ``low``.  Of the anchor, half is enough to tell windows with equal digests apart.
    """
    known = np.unique(recurring["anchor"].to_numpy())
    found = [np.zeros((3, 0), np.int64)]
    for key, words in split_texts(texts) if len(known) else ():
        anchors, digests = text_windows(word_hashes(words))
        keep = among(anchors, known)
        found.append(np.stack([anchors[keep], digests[keep], np.full(keep.sum(), key, np.int64)]))
    anchors, digests, ids = np.concatenate(found, 1)
    order = np.lexsort((ids, digests, anchors))
    anchors, digests, ids = anchors[order], digests[order], ids[order]
    new = np.ones(len(ids) + 1, bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (digests[1:] != digests[:-1])
    first, last = new[:-1] & (len(ids) > 0), new[1:]
    low, high = ids[first], ids[last[:len(ids)]]
    portion = texts["portion"][0].as_py() if len(texts) else 0
    return pa.table({"portion": np.full(first.sum(), portion, np.int32), "anchor": anchors[first].astype(np.int32), "digest": digests[first],
                     "low": low, "high": pa.array(high, mask=low == high)})


def letters(hashes: np.ndarray) -> str:
    """Words as automata read them: ``LETTERS`` hexadecimal digits of each hash."""
    return hashes.astype(np.uint16).tobytes().hex()


def anchor_phrases(texts: list[np.ndarray], anchors: np.ndarray) -> list[str]:
    """The words of all ``anchors`` (sorted halves of hashes), each taken from the first text that has it."""
    phrases: dict[int, str] = {}
    for hashes in texts if len(anchors) else ():
        grams = run_hashes(hashes, GRAM) if len(hashes) >= WINDOW else hashes[:0]
        at = np.flatnonzero(among(grams.astype(np.int32), anchors))
        which, first = np.unique(grams[at], return_index=True)
        for gram, place in zip(which.tolist(), at[first].tolist()):
            if gram not in phrases:
                phrases[gram] = letters(hashes[place:place + GRAM])
    return list(phrases.values())


def locate(texts: list[np.ndarray], phrases: list[str]) -> list[np.ndarray]:
    """At which words of each text a phrase starts."""
    found = [[] for _ in texts]
    for start in range(0, len(phrases), SHARD):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[start:start + SHARD]:
            automaton.add_word(phrase)
        automaton.make_automaton()
        for places, hashes in zip(found, texts):
            places += [end for end, _ in automaton.iter(letters(hashes))]
    ends = [np.array(places, np.int64) + 1 for places in found]
    return [e[e % LETTERS == 0] // LETTERS - GRAM for e in ends]  # others begin within a word


def remove_windows(texts: pa.Table, windows: pa.Table) -> pa.Table:
    """``doc_id, n_words, n_removed, kept`` of each text; ``windows`` are ``anchor, digest, first`` of those that recur.

    Automata locate the anchors of these windows in all texts; only around them are windows compared.
    """
    windows = windows.sort_by("digest")
    anchors, digests, firsts = (windows[c].to_numpy() for c in ("anchor", "digest", "first"))
    rows = [(key, words, word_hashes(words)) for key, words in split_texts(texts)]
    texts = [hashes for *_, hashes in rows]
    out = []
    for (key, words, hashes), places in zip(rows, locate(texts, anchor_phrases(texts, np.unique(anchors)))):
        gone = np.zeros(len(words) + 1, np.int64)  # +1 where a removed window starts, -1 behind its end
        if len(places) and len(words) >= WINDOW:
            near = np.zeros(len(words) - WINDOW + 1, bool)
            for back in range(WINDOW - GRAM + 1):
                at = places - back
                near[at[(at >= 0) & (at < len(near))]] = True
            at = np.flatnonzero(near)
            own, digest = (x[at] for x in text_windows(hashes))
            known = np.minimum(np.searchsorted(digests, digest), len(digests) - 1)
            at = at[(digests[known] == digest) & (anchors[known] == own.astype(np.int32)) & (firsts[known] < key)]
            gone[at] += 1
            gone[at + WINDOW] -= 1
        cut = np.cumsum(gone[:-1]) > 0
        kept = b" ".join([w for w, c in zip(words, cut.tolist()) if not c]) if cut.any() else b" ".join(words)
        out.append((None if key == LAST else key, len(words), int(cut.sum()), kept.decode()))
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds.values())], list(kinds))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text of ``docs`` without repeated passages, its words joined by blanks.

    A word is removed if a window of 13 words covers it that also starts in a
    document with a smaller ``doc_id``.  Missing ids are the largest; texts with one id don't count
    as earlier than each other.  Each row of ``docs`` has one in the result; null and empty texts have no words.
    """
    portion = portion_of(F.col("doc_id"), portion_count(docs, PORTION), F.col("text"))
    # All three steps deal the same columns out in the same way: Spark shuffles the texts once.
    texts = docs.select(portion.alias("portion"), F.coalesce("doc_id", F.lit(LAST)).alias("id"), "text").groupBy("portion")
    anchors = texts.applyInArrow(name_anchors, "portion int, anchor long, several boolean")
    recurring = (anchors.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
                 .where(F.col("several") | (F.col("n") > 1)).select("portion", "anchor"))
    windows = texts.cogroup(recurring.groupBy("portion")).applyInArrow(
        name_windows, "portion int, anchor int, digest long, low long, high long")
    earlier = (windows.withColumn("first", F.min("low").over(Window.partitionBy("anchor", "digest")))
               .where(F.col("first") < F.coalesce("high", "low")).select("portion", "anchor", "digest", "first"))
    return texts.cogroup(earlier.groupBy("portion")).applyInArrow(
        remove_windows, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one has already, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
