"""Find secrets in texts, and tell live ones from widely copied examples.

Texts are searched for assignments to secret-sounding names, access key ids and
long hexadecimal runs.  Any other opaque token is a candidate too: alone, it
can't be told from a file hash or a sample key.  How the corpus owns it can:
a value that many repositories of many owners hold is a copied example, any
other looks live.  Only hashes of values are gathered.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table, row_key, whole_row
from pvfleet.session import run_folder, write_table

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Bits per character from which a token counts as random.
RANDOM_BITS = 3.5

FOUND = "array<struct<start:int,kind:int,end:int,value:binary>>"


def is_random(token: str) -> bool:
    """Digits and letters of either case, spread like random ones."""
    if not (re.search("[0-9]", token) and re.search("[a-z]", token) and re.search("[A-Z]", token)):
        return False
    counts = Counter(token).values()
    return -sum(n / len(token) * math.log2(n / len(token)) for n in counts) >= RANDOM_BITS


def join_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places in spans that don't overlap, sorted."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def replace_spans(text: str, spans: Iterable[tuple[int, int]], placeholder: str) -> str:
    parts, at = [], 0
    for a, b in join_spans(spans):
        parts += text[at:a], placeholder
        at = b
    return "".join([*parts, text[at:]])


def find_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` of all candidates, sorted; none for a null text.

    Matches of one kind don't overlap; a match that is too short is dropped, and
    the search goes on behind it.  Opaque tokens that overlap another kind are left out.
    """
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = join_spans((a, b) for a, _, b, _ in found)
    ends = [b for _, b in taken]
    for m in OPAQUE.finditer(text):
        if is_random(m[0]):
            after = bisect_right(ends, m.start())  # the first span that ends behind the token's start
            if after == len(taken) or taken[after][0] >= m.end():
                found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def candidate_arrays(texts: pa.Array) -> pa.Array:
    """Candidates of each text, each value as a 16-byte hash."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
    return pa.array([[{"start": a, "kind": k, "end": b, "value": hashlib.blake2b(v.encode(), digest_size=16).digest()}
                      for a, k, b, v in find_spans(t.as_py())] for t in texts], kind)


def candidates(text: Column) -> Column:
    return F.arrow_udf(candidate_arrays, FOUND)(text)


def value_ownership(scanned: DataFrame) -> DataFrame:
    """For each value hash, in how many repositories, and of how many owners, it occurs.

    ``scanned`` has ``repository, owner, found``.  Repeats are merged before each
    shuffle, so a value that a third of all documents hold costs no more than any other.
    """
    held = scanned.select("repository", "owner", F.explode(F.array_distinct(F.col("found.value"))).alias("value"))
    return (held.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def judge_secrets(scanned: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``row_id, repository, owner, found``: the spans that count, each live or not.

    ``secrets`` is an array of ``start, kind, end, live``, sorted.  A value is a copied
    example if at least two owners and two repositories hold it, and of either at least the square
    root of how many have candidates at all; any other value is live.  Opaque
    tokens count only if live; the other kinds always stay.  ``row_id`` must be
    unique.  A null owner counts as one owner.
    """
    some = scanned.where(F.size("found") > 0)
    spans = some.select("row_id", F.explode("found").alias("f")).select("row_id", "f.*")
    # A struct counts a null as one more.
    repositories, owners = some.agg(*[F.count_distinct(F.struct(c)) for c in ("repository", "owner")]).first()
    copied = (F.col("owners") >= max(2, math.sqrt(owners))) & (F.col("repositories") >= max(2, math.sqrt(repositories)))
    judged = (spans.join(value_ownership(some), "value").withColumn("live", ~copied)
              .where((F.col("kind") != KINDS.index("opaque")) | F.col("live"))
              .groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("secrets")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
    return scanned.join(judged, "row_id", "left").withColumn("secrets", F.coalesce("secrets", none))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, work: str, placeholder: str = "[secret]") -> DataFrame:
    """``docs`` with every live secret replaced by ``placeholder``; copied examples stay.

    A document is its own repository and its ``source`` the owner.  ``n_chars``,
    if there, is set to the new length.  All rows and columns stay; texts without
    live secrets are unchanged, null ones stay null.  ``work`` is a new folder for the scan.
    """
    key = row_key(docs)
    scanned = (docs.select(key.alias("row_id"), F.col("doc_id").alias("repository"), F.col("source").alias("owner"),
                           candidates(F.col("text")).alias("found")))
    scanned = write_table(scanned.where(F.size("found") > 0), work).dropDuplicates(["row_id"])
    live = (judge_secrets(scanned).select("row_id", F.filter("secrets", lambda s: s["live"]).alias("cuts"))
            .where(F.size("cuts") > 0))

    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([replace_spans(t.as_py(), [(s["start"], s["end"]) for s in c.as_py()], placeholder) if t.is_valid else None
                         for t, c in zip(texts, cuts)], pa.string())
    clean = F.arrow_udf(cut, "string")(F.when(F.col("cuts").isNotNull(), F.col("row.text")), F.col("cuts"))  # others stay in the JVM
    joined = (docs.select(key.alias("row_id"), whole_row(docs)).join(live, "row_id", "left")
              .withColumn("clean", F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(clean)))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("cuts").isNull(), F.col("row.n_chars"))
               .otherwise(F.length("clean").cast("long")) if "n_chars" in docs.columns else None}
    return joined.select(*[(changed[c] if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and spans, and how many look live or copied."""
    docs = read_table(spark, data_dir, "documents")
    scanned = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").alias("repository"),
                          F.col("source").alias("owner"), candidates(F.col("text")).alias("found"))
    judged = judge_secrets(write_table(scanned, run_folder(spark, "document_secrets")))
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("opaque"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return judged.select(
        F.col("repository").alias("doc_id"), *map(count, KINDS[:3]), F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"))
