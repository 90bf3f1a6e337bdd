"""Near-duplicate groups by SimHash fingerprints and covering hash tables.

Similar texts have 64-bit fingerprints that differ in few bits.  To find all
pairs within a radius ``r``, every fingerprint goes into ``2^(r+1) - 1`` tables,
each under its bits in one mask.  The masks are built so that for any ``r`` bits
one of them holds none of these (Pagh, "CoveringLSH", 2016).  So each pair
within the radius meets in some table: no link is missed, at any size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.components import connected_components
from pvfleet.llm.texts import read_table, row_key, whole_row
from pvfleet.session import run_folder, write_table

BITS = 64
HASH_SEED = 42
#: Largest bucket that one task compares in memory. Larger ones go through shared neighbours.
BUCKET_LIMIT = 16_384


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the lower-cased word shingles of ``text``; 0 if it has no words.

    A bit is set if more than half of the shingles' XXH64 values have it.
    Repeated shingles count each time; a text shorter than a shingle is one.
    Only A-Z are lowered, and only ASCII white space parts words, as bytes methods do.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(s, HASH_SEED) for s in map(b" ".join, shingles)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(words: int):
    """A column function from texts to fingerprints, as signed longs."""
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())
    return of_texts


def covering_masks(radius: int) -> list[int]:
    """Masks of which, for any ``radius`` bit positions, one holds none of them.

    Position ``i`` gets a nonzero vector of ``radius + 1`` bits; mask ``v`` holds the
    positions whose vector has an odd overlap with ``v``.  ``radius`` vectors
    can't span that space, so some ``v`` has an even overlap with all of them.
    """
    size = 2 ** (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]


def signed(x: int) -> int:
    return x - 2**BITS if x >= 2 ** (BITS - 1) else x


def join_members(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all members whose chains of steps within ``radius`` meet.

    A search from member to member: each is linked once, when first reached,
    so there are fewer links than members, however close these lie.
    """
    rest, links = members.view(np.uint64), []  # bits of signed numbers aren't counted as they stand
    while len(rest):
        ahead, rest = [rest[0]], rest[1:]
        while ahead and len(rest):
            here = ahead.pop()
            near = np.bitwise_count(rest ^ here) <= radius
            if near.any():
                reached = rest[near]
                links += [(signed(int(here)), signed(int(x))) for x in reached]
                ahead.extend(reached)
                rest = rest[~near]
    return links


def bucket_links(radius: int):
    """A column function from the fingerprints of a bucket to links between them."""
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def of_buckets(buckets: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in join_members(x.values.to_numpy(), radius)] for x in buckets], kind)
    return of_buckets


def neighbour_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links among ``fp`` without comparing pairs, for buckets of any size.

    Two fingerprints within ``radius`` share a point that lies within
    ``radius // 2`` of one and the rest of the way from the other.  Everything
    that far from a point is linked to the smallest of its near ones.
    The work is a fixed number of points for each fingerprint.
    """
    near, far = radius // 2, radius - radius // 2

    def around(distance: int) -> list[int]:
        return [signed(sum(1 << i for i in c)) for n in range(distance + 1) for c in combinations(range(BITS), n)]

    def points(distance: int) -> DataFrame:
        steps = F.array(*[F.lit(x) for x in around(1)])
        out = crowded.select("fp", F.col("fp").alias("point"))
        for _ in range(distance):
            out = out.select("fp", F.explode(steps).alias("step"), "point").select(
                "fp", F.col("point").bitwiseXOR(F.col("step")).alias("point"))
        return out

    anchors = points(near).groupBy("point").agg(F.min("fp").alias("a"))
    return points(far).join(anchors, "point").select("a", F.col("fp").alias("b")).where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints ``fp`` as all pairs within ``radius`` do."""
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    rows = prints.select("fp", F.posexplode(masks).alias("tab", "mask")).select(
        "fp", "tab", F.col("fp").bitwiseAND(F.col("mask")).alias("part"))
    buckets = (rows.groupBy("tab", "part").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
               .where("n > 1"))
    buckets = write_table(buckets, run_folder(prints.sparkSession, "simhash_buckets"))
    twos = buckets.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b")
    several = (rows.join(buckets.where((F.col("n") > 2) & (F.col("n") <= bucket_limit)).select("tab", "part"), ["tab", "part"])
               .groupBy("tab", "part").agg(F.collect_list("fp").alias("members"))
               .select(F.explode(bucket_links(radius)("members")).alias("l")).select("l.a", "l.b"))
    links = twos.union(several)
    if not buckets.where(F.col("n") > bucket_limit).isEmpty():
        crowded = rows.join(buckets.where(F.col("n") > bucket_limit).select("tab", "part"), ["tab", "part"]).select("fp").distinct()
        links = links.union(neighbour_links(crowded, radius))
    return links.distinct()


def near_duplicates(printed: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Add ``component_id`` to ``doc_id, fp``: the smallest ``doc_id`` that links reach, its own included.

    Rows link if their fingerprints differ in at most ``radius`` bits; rows
    without words all have fingerprint 0 and link like any others.  Rows with one
    fingerprint are one node, so thousands of copies cost one.  A null
    ``doc_id`` is never the smallest unless a group has no other.  ``group_fp``, a
    fingerprint of the group, tells such groups apart.
    """
    nodes = write_table(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                        run_folder(printed.sparkSession, "simhash_nodes"))
    parts = connected_components(fingerprint_links(nodes.select("fp"), radius, bucket_limit))
    groups = nodes.join(parts, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group_fp"))
    groups = groups.join(groups.groupBy("group_fp").agg(F.min("first_id").alias("component_id")), "group_fp")
    return printed.join(groups.select("fp", "group_fp", "component_id"), "fp")


def keep_one_of_each(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the row with the smallest ``doc_id`` stays.

    Columns stay as they are.  Of repeated rows one stays; of a group without ids, one row.
    """
    prints = docs.select("doc_id", row_key(docs).alias("key"), fingerprints(words)("text").alias("fp"))
    prints = write_table(prints, run_folder(docs.sparkSession, "simhash_prints"))
    first = (near_duplicates(prints, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("group_fp").agg(F.min("key").alias("key")).select("key"))
    return docs.select(row_key(docs).alias("key"), whole_row(docs)).join(first, "key").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 3 differing bits at most."""
    docs = read_table(spark, data_dir, "documents")
    prints = write_table(docs.select("doc_id", fingerprints(3)("text").alias("fp")), run_folder(spark, "document_prints"))
    return near_duplicates(prints, radius=3).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
