"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term.  A factorization machine also
gives each term a short vector and adds the products of all pairs, so an insult
next to a mention of a group can weigh more than both alone.  Terms are whole words
and how words begin, hashed to a fixed number of buckets.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table

BUCKETS = 2**22
BEGINNINGS = range(3, 10)
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-"
#: Most rated texts to learn from, and most terms that the model keeps.
TRAINING_TEXTS, TERMS, FACTORS = 12_000, 4096, 4
#: Standard deviations from chance at which a term counts as a sign for or against toxicity.
SURPRISE = 3.5
TOXIC = 0.7


@lru_cache(maxsize=100_000)
def word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a word without the marks around it, and of its beginnings."""
    word = word.strip(EDGES)
    terms = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)] if word else []
    return tuple({zlib.crc32(t.encode()) % BUCKETS for t in terms})


def text_terms(text: str | None) -> set[int]:
    return set().union(*map(word_terms, set((text or "").lower().split())))


@dataclass(frozen=True)
class TermModel:
    """A factorization machine: a base score, and for each bucket a weight and a vector.

    The base is the share of toxic texts among those learnt from.  It isn't fitted:
    a text without signs keeps that score, and a single strong sign can pass the limit.
    """
    base: float = -20.0
    places: dict[int, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 1 + FACTORS)))

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; that of a text without known terms if it is null or empty."""
        own = self.weights[sorted(self.places[t] for t in text_terms(text) & self.places.keys())]
        pairs = (own[:, 1:].sum(0) ** 2 - (own[:, 1:] ** 2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.base + own[:, 0].sum() + pairs, -30, 30))))


def fit_terms(rows: list[tuple[list[int], int]], terms: list[int], rounds: int = 300, rate: float = 0.05,
              decay: float = 5e-5) -> TermModel:
    """Fit the model to ``(buckets of a text, toxic 0 or 1)`` for the buckets ``terms``, by Adam on the log loss.

    With no rows nothing is toxic.
    """
    if not rows:
        return TermModel()
    places = {t: i for i, t in enumerate(terms)}
    at = np.array([places[t] for own, _ in rows for t in own], np.int64)
    row = np.repeat(np.arange(len(rows)), [len(own) for own, _ in rows])
    y = np.array([label for _, label in rows], float)
    rate_of_toxic = (y.sum() + 0.5) / (len(y) + 1)
    base = np.log(rate_of_toxic / (1 - rate_of_toxic))
    w = np.random.default_rng(0).normal(0, 0.01, (len(terms), 1 + FACTORS))
    w[:, 0] = 0

    def add(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(index, v, size) for v in values.T], 1)

    mean, square = np.zeros_like(w), np.zeros_like(w)
    for i in range(1, rounds + 1):
        own = w[at]
        sums = add(row, own, len(y))
        squares = np.bincount(row, (own[:, 1:] ** 2).sum(1), len(y))
        p = 1 / (1 + np.exp(-np.clip(base + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, -30, 30)))
        error = (p - y) / len(y)
        slope = np.concatenate([np.ones((len(at), 1)), sums[row, 1:] - own[:, 1:]], 1) * error[row, None]
        slope = add(at, slope, len(terms)) + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = rate * np.sqrt(1 - 0.99**i) / (1 - 0.9**i)
        w = w - step * mean / (np.sqrt(square) + 1e-8)
    return TermModel(float(base), places, w)


def learn_terms(docs: DataFrame, ratings: DataFrame, texts: int = TRAINING_TEXTS, terms: int = TERMS) -> TermModel:
    """Learn a model from ``docs`` (``doc_id, text``) and ``ratings`` (``doc_id, toxic`` 0 or 1).

    At most ``texts`` rated texts are used, chosen by a hash of the id.  Of their
    terms the ``terms`` that tell both kinds apart best are kept, and as many that do so only
    among texts with one of the first: Spark counts them, and the driver gets only these.
    """
    chosen = (ratings.where("toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(texts))

    def of_texts(rows: pa.Array) -> pa.Array:
        return pa.array([sorted(text_terms(t.as_py())) for t in rows], pa.list_(pa.int32()))

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    hashed = picked.select("doc_id", "toxic", F.arrow_udf(of_texts, "array<int>")("text").alias("terms")).persist()

    def signs(of: DataFrame) -> set[int]:
        n, toxic = of.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        # How far the toxic texts with a term are from what chance gives, in standard deviations.
        share = (toxic + 0.5) / (n + 1)
        surprise = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
        best = (of.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).where((F.col("n") >= 3) & (surprise >= SURPRISE))
                .orderBy(surprise.desc(), "term").limit(terms))
        return {r.term for r in best.collect()}

    alone = np.array(sorted(signs(hashed)), np.int32)

    def has_sign(rows: pa.Array) -> pa.Array:
        return pa.array([bool(np.isin(alone, r.values.to_numpy()).any()) for r in rows], pa.bool_())

    # A term that is harmless by itself may weigh much next to a sign.
    kept = sorted({*alone.tolist(), *signs(hashed.where(F.arrow_udf(has_sign, "boolean")("terms")))})
    known = np.array(kept, np.int32)

    def only_kept(rows: pa.Array) -> pa.Array:
        return pa.array([np.intersect1d(r.values.to_numpy(), known) for r in rows], pa.list_(pa.int32()))

    rows = hashed.select("doc_id", "toxic", F.arrow_udf(only_kept, "array<int>")("terms").alias("terms")).collect()
    hashed.unpersist()
    return fit_terms([(r.terms, r.toxic) for r in sorted(rows)], kept)


def toxicity(text: Column, model: TermModel) -> Column:
    """The score of each text, from 0 to 1; equal texts have equal scores."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())
    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a third of the ids were held out from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_terms(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
