"""Audit how far the sources of each language are apart in the words that they use.

Terms that enough documents have are numbered, and the counts of a source become the leaves of
a segment tree over these numbers.  Trees are hash-consed: wherever the same counts stand in
the same order, in one tree or in several, there is one node.  Two sources are compared by
walking down both trees at once.  A pair of nodes that comes up again is not walked again; it only
counts for more, so that each pair of equal nodes is priced once.

The terms of a language are dealt into shards, whose trees are small subtrees of the whole.  What a
shard finds between two sources is added up in a last step.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table
from pvfleet.session import run_folder, write_table

#: Documents that a term must have, and terms that are shown for each source.
LEAST_DOCS, TERMS_SHOWN = 10, 10
#: Most terms of a shard, most counts in its trees, and most sources that a task compares with all others.
SHARD, CELLS, COMPARED = 8192, 4_000_000, 64
#: Counts that a task holds before it hands them on.
HELD = 500_000
#: Shares are whole numbers of billionths.
UNIT = 10**9
#: Letters A to Z become small, other ASCII characters blanks; bytes of other characters stay.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, summed within each task as far as memory allows.

    Each language and source also has a row without a term, so that none is lost.
    """
    def hand_on(held: dict) -> Iterator[pa.RecordBatch]:
        while held:
            group, (terms, docs) = held.popitem()
            names, n = [None, *terms], [0, *terms.values()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([name] * len(n), pa.string()) for name in group), pa.array(names, pa.binary()).cast(pa.string()),
                 pa.array(n, pa.int64()), pa.array([0, *map(docs.__getitem__, terms)], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                terms, docs = held[lang.as_py(), source.as_py()]
                words = text.as_py().translate(LETTERS).split()
                terms.update(words)
                docs.update(set(words))
            if sum(len(terms) for terms, _ in held.values()) > HELD:
                yield from hand_on(held)
        yield from hand_on(held)

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def keep_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """``lang, term, counts``: one row for each term with ``least_docs`` documents, with its count in each source.

    The row without a term stays and names all sources.
    """
    # Dealt out by term, the rows serve both steps.
    by_source = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
            .where(F.col("term").isNull() | (F.col("docs") >= least_docs)).select("lang", "term", "counts"))


class Trees:
    """Segment trees of several rows of counts; equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)  # places behind the last term
        padded[:, :counts.shape[1]] = counts
        self.values, nodes = np.unique(padded, return_inverse=True)
        self.leaves = nodes = nodes.reshape(padded.shape)
        #: For each level, from the leaves up, the two nodes below each node.
        self.below: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            size = nodes.max() + 1
            pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.below.append((pairs // size, pairs % size))
            nodes = above.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def compare(self, one: int, others: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The distance of row ``one`` from each of ``others``; ``shares`` has a row for each tree and a column for each value."""
        a, b = np.repeat(self.roots[one], len(others)), self.roots[others]
        pair, times = np.arange(len(others)), np.ones(len(others), np.int64)
        for left, right in reversed(self.below):
            a, b = np.concatenate([left[a], right[a]]), np.concatenate([left[b], right[b]])
            size = max(a.max(), b.max()) + 1
            met, same = np.unique((np.tile(pair, 2) * size + a) * size + b, return_inverse=True)
            times = np.bincount(same, np.tile(times, 2)).astype(np.int64)
            pair, a, b = met // size // size, met // size % size, met % size
        price = np.where(self.values[a] < 0, 0, distance(shares[one, a], shares[others[pair], b]))
        return np.bincount(pair, price * times, len(others)).astype(np.int64)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def shares_of(values: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """The share of each count, smoothed by 2, in each total: exact at any size."""
    kind = np.int64 if max(values.max(initial=0), totals.max(initial=0)) < 2**32 else object
    totals = totals.astype(kind)[:, None]
    # A count above a total belongs to another row.
    counts = np.minimum(values.astype(kind)[None, :], totals)
    return (1 + UNIT * (counts + 2) // np.maximum(totals + 2 * terms, 1)).astype(np.int64)


def compare_shard(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """``lang, source, part, item, value`` between the sources of one language, over one shard of its terms.

    A source is compared with those behind it, if its turn is this task's.
    """
    lang, part = key[0].as_py(), key[2].as_py()
    sources = groups.sort_by("source")
    names, totals = sources["source"].to_pylist(), sources["total"].to_numpy()
    number = {s: i for i, s in enumerate(names)}
    # Frequent terms first: behind them most counts are 0, and these subtrees are shared.
    rows = sorted(((t, c) for t, c in zip(terms["term"].to_pylist(), terms["counts"].to_pylist())),
                  key=lambda row: (-sum(c["n"] for c in row[1]), row[0]))
    counts = np.zeros((len(names) + 1, len(rows)), np.int64)
    for i, (_, own) in enumerate(rows):
        counts[[number[c["source"]] for c in own], i] = [c["n"] for c in own]
    counts[-1] = counts[:-1].sum(0)  # the language itself
    trees = Trees(counts)
    shares = shares_of(trees.values, np.append(totals, groups["lang_total"][0].as_py()), groups["terms"][0].as_py())
    order = np.argsort(np.argsort(np.array([t.encode() for t, _ in rows], object))) if rows else np.zeros(0, int)
    out = []
    for i in range(part * COMPARED, min((part + 1) * COMPARED, len(names))):
        others = np.arange(i + 1, len(names))
        if len(others):
            out += [(lang, names[i], "pair", names[j], v) for j, v in zip(others, trees.compare(i, others, shares).tolist())]
        own, usual = shares[i, trees.leaves[i, :len(rows)]], shares[-1, trees.leaves[-1, :len(rows)]]
        above = np.flatnonzero((counts[i] > 0) & (own > usual))
        value = distance(own[above], usual[above])
        first = np.lexsort((order[above], -value))[:TERMS_SHOWN]
        out += [(lang, names[i], "term", rows[k][0], v) for k, v in zip(above[first], value[first].tolist())]
    columns = zip(*out) if out else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.string()] * 4 + [pa.int64()])], ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, work: str, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and by which terms it stands out.

    Rows of part ``pair`` have the distance to each other source of the language, those of part ``term`` the
    terms that the source uses more than its language does.  Null texts, languages and
    sources count as empty ones; sources without a term are compared like any other.  ``work`` is a new folder.
    """
    terms = write_table(keep_terms(count_terms(docs), least_docs), f"{work}/terms")
    groups = (terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source"))
              .agg(F.sum("c.n").alias("total")))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count(F.lit(1)).alias("sources")).join(
        terms.groupBy("lang").agg(F.count("term").alias("terms")), "lang")
    groups = write_table(groups.join(langs, "lang"), f"{work}/sources")
    most = groups.agg(F.max("terms"), F.max("sources")).first()
    size = max(64, min(SHARD, CELLS // max(most[1] or 0, 1)))
    shards, parts = (most[0] or 0) // size + 1, ((most[1] or 1) - 1) // COMPARED + 1
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    dealt = terms.where("term IS NOT NULL").select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), every_part, "term", "counts")
    known = groups.select("*", every_part).select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "part",
        "source", "total", "lang_total", "terms")
    keys = ("lang", "shard", "part")
    found = dealt.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(
        compare_shard, "lang string, source string, part string, item string, value long")
    both = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
                  ).otherwise(F.array(F.struct("source", "item")))
    summed = (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
              .select("lang", "part", "value", F.explode(both).alias("x")).select("lang", "x.source", "part", "x.item", "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TERMS_SHOWN))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each one apart."""
    return audit_sources(read_table(spark, data_dir, "documents"), run_folder(spark, "source_divergence"))
