"""Fingerprints of texts that add up: homomorphic hashes of their paragraphs.

A fingerprint is a wide vector, the sum of one vector for each paragraph, each
place modulo a power of two.  So the order of paragraphs doesn't matter, and a
paragraph is inserted or deleted by adding or subtracting its vector.

Two places sum hashes of whole paragraphs and tell texts apart.  One counts
neighbouring words, and the rest count how many pairs have each of 63 hash bits
set.  These counts are a random projection of the pairs: the angle between two
of them estimates how much two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table

#: Places are summed modulo 2^61, which leaves room for one addition in a long.
PLACE = 2**61 - 1
#: Three counters modulo 2^20 share a long, with a bit between them for the carry.
PACKED, BITS_EACH, COUNTER = 3, 21, 2**20 - 1
ONES = sum(1 << (BITS_EACH * i) for i in range(PACKED))
COUNTERS = COUNTER * ONES
#: Ids that one task puts in order.
CELL, ONE_TASK = 1000, 50_000


def paragraph_vectors(text: Column) -> Column:
    """The fingerprint of ``text`` (null counts as empty) as an array of 24 longs.

    Paragraphs end at line breaks; an empty text is one empty paragraph.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")

    def total(seed: int) -> Column:
        return F.aggregate(paragraphs, F.lit(0).cast("long"),
                           lambda a, p: (a + F.xxhash64(F.lit(seed), p).bitwiseAND(PLACE)).bitwiseAND(PLACE))

    def word_pairs(paragraph: Column) -> Column:
        words = F.split(paragraph, r"[\x20\x09-\x0D]+")
        # Where no blank parts two words, as in Chinese or in a list, neighbouring characters count instead.
        parts = F.when(F.size(words) > 1, words).otherwise(F.split(paragraph, ""))
        return F.zip_with(parts, F.slice(parts, 2, F.size(parts)), lambda a, b: F.xxhash64(a, b))

    pairs = F.flatten(F.transform(paragraphs, word_pairs))
    # The pairs are computed once and bound to a name by a transform over an array of one.
    counts = F.transform(F.array(pairs), lambda hashes: F.concat(
        F.array(F.size(hashes).cast("long")),
        F.transform(F.sequence(F.lit(0), F.lit(BITS_EACH - 1)), lambda bit: F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda a, h: (a + F.call_function("shiftrightunsigned", h, bit).bitwiseAND(ONES)).bitwiseAND(COUNTERS)))))
    return F.concat(F.array(total(1), total(2)), counts[0])


def add_vectors(a: Column, b: Column, sign: int = 1) -> Column:
    """Insert (``sign`` 1) or delete (-1) the paragraphs of ``b`` in the fingerprint ``a``."""
    def one(x: Column, y: Column, i: int) -> Column:
        mask = PLACE if i < 3 else COUNTERS
        guard = 0 if sign > 0 else (PLACE + 1 if i < 3 else (COUNTER + 1) * ONES)
        return (x + F.lit(guard) + F.lit(sign) * y).bitwiseAND(mask)
    return F.array(*[one(a[i], b[i], i) for i in range(3 + BITS_EACH)])


def vector_text(vector: Column) -> Column:
    """A fingerprint as 384 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share by their fingerprints, from 0 to 1; equal ones give 1.

    Counters are known modulo 2^20, so twice a counter less the number of pairs is taken as the
    remainder modulo 2^21 that is nearest to 0.  It is right while no bit is set in
    2^20 more pairs than not, or the reverse.
    """
    def nearest(x: Column) -> Column:
        return (x + COUNTER + 1).bitwiseAND(2 * COUNTER + 1) - COUNTER - 1

    def places(v: Column) -> Column:
        return F.flatten(F.transform(F.slice(v, 4, BITS_EACH), lambda x: F.array(*[
            nearest(2 * F.shiftright(x, BITS_EACH * i).bitwiseAND(COUNTER) - v[2]).cast("double") for i in range(PACKED)])))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    cosine = product(places(a), places(b)) / F.sqrt(product(places(a), places(a)) * product(places(b), places(b)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.nanvl(cosine, F.lit(0.0)), F.lit(0.0)))))


def next_lower(keys: DataFrame) -> DataFrame:
    """For each of the distinct longs ``key``, the next lower one as ``next_key``; null for the lowest.

    Keys are ordered within cells of ``CELL`` values, and the cells in the same
    way, so no task orders more than ``ONE_TASK`` rows, however keys are spread.
    """
    if keys.count() <= ONE_TASK:
        return keys.withColumn("next_key", F.lag("key").over(Window.orderBy("key")))
    celled = keys.withColumn("cell", F.floor(F.col("key") / CELL))
    tops = celled.groupBy("cell").agg(F.max("key").alias("top"))
    after = (next_lower(tops.select(F.col("cell").alias("key")))
             .join(tops.select(F.col("cell").alias("next_key"), "top"), "next_key")
             .select(F.col("key").alias("cell"), "top"))
    inside = F.lag("key").over(Window.partitionBy("cell").orderBy("key"))
    return (celled.withColumn("inside", inside).join(after, "cell", "left")
            .select("key", F.coalesce("inside", "top").alias("next_key")))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with their ``vector``, and ``next_text`` and ``next_vector`` of the next row.

    Rows go by descending ``doc_id``, null last, then by text; the first follows the last.
    """
    nowhere = F.lit(-(2**62))
    celled = docs.select("doc_id", "text", F.coalesce(F.floor(F.col("doc_id") / CELL), nowhere).alias("cell"))
    order = Window.partitionBy("cell").orderBy(F.col("doc_id").desc_nulls_last(), "text")
    # The first row of each cell is picked before its vector is computed: few rows get one twice.
    heads = (celled.withColumn("place", F.row_number().over(order)).where("place = 1")
             .select(F.col("cell").alias("next_key"), F.struct("text", paragraph_vectors(F.col("text")).alias("vector")).alias("head")))
    ordered = (celled.withColumn("vector", paragraph_vectors(F.col("text")))
               .withColumn("ahead", F.lead(F.struct("text", "vector")).over(order)))
    cells = docs.select(F.coalesce(F.floor(F.col("doc_id") / CELL), nowhere).alias("key")).distinct()
    highest = F.lit(cells.agg(F.max("key")).first()[0]).cast("long")
    follows = (next_lower(cells).select(F.col("key").alias("cell"), F.coalesce("next_key", highest).alias("next_key"))
               .join(heads, "next_key").select("cell", "head"))
    after = F.coalesce("ahead", "head")
    return ordered.join(follows, "cell").select("doc_id", "text", "vector", after["text"].alias("next_text"),
                                                after["vector"].alias("next_vector"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it moves when the last third of the text changes.

    The edited text has its last third replaced by the beginning of the next document.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs)
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "vector", "next_vector")
    rows = rows.withColumn("edited_vector", paragraph_vectors(F.col("edited")))
    # One pass computes the edited vector; an explode of one row keeps the columns below from repeating it.
    rows = rows.withColumn("edited_vector", F.explode(F.array("edited_vector")))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       vector_text(F.col("vector")).alias("fingerprint"),
                       vector_text(F.col("edited_vector")).alias("edited_fingerprint"),
                       likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
                       likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
