"""Find exact copies while documents keep arriving.

A stream reads the documents and keeps, for every different text, a digest, the document
that stays, where that document lies, and how many had the text.  This state lives on disk
(RocksDB) and never expires, so a copy is found however long after the first it arrives.
Texts themselves aren't held: where a digest is met again, the text is read from its
place and compared byte by byte, and texts that only share a digest are told apart.

Texts are equal if they are identical after lower-casing A to Z.  A null text is an empty one.
"""

from __future__ import annotations

import hashlib
import string
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvfleet.session import run_folder, write_table

#: Bytes of input that one micro-batch takes.
BATCH = 256 * 2**30
#: The state is kept on disk, within a bounded share of an executor's memory, and takes only the disk that it fills.
STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
         "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
         "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
         "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Hold session settings while a query starts; it keeps those that it started with."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def text_digest(text: Column) -> Column:
    """SHA-256 of each text with A to Z in lower case."""
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256((t.as_py() or b"").lower()).digest() for t in texts], pa.binary())
    return F.arrow_udf(digest, "binary")(text.cast("binary"))


def located(rows: DataFrame, key_bytes: int) -> DataFrame:
    """``doc_id, text, digest, key, place`` of rows read from Parquet files; ``place`` is the file and the row in it."""
    return (rows.select("doc_id", "text", text_digest(F.col("text")).alias("digest"),
                        F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
            .withColumn("key", F.substring("digest", 1, key_bytes)))


def remember_texts(spark: SparkSession, path: str, store: str, batch: int = BATCH, key_bytes: int = 32) -> DataFrame:
    """Take in all documents at ``path`` that ``store`` hasn't seen, and return what it knows of each digest.

    The result is ``key, stays, size``: the place and id of the largest ``doc_id`` and the number of
    documents.  After a stop, or when files have been added, a further call goes on from there.
    """
    kinds = dict(spark.read.parquet(path).dtypes)
    # A stream takes a single file only where a pattern names it; this one fits the path itself, file or folder.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    arriving = (spark.readStream.schema(f"doc_id {kinds['doc_id']}, text string")
                .option("maxBytesPerTrigger", batch).parquet(pattern))
    # Copies are merged within each task, so a text that is everywhere costs one row a task.
    groups = located(arriving, key_bytes).groupBy("key").agg(
        F.max(F.struct("doc_id", "place")).alias("stays"), F.count(F.lit(1)).alias("size"))

    def keep(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/changes/batch={number}")

    with settings(spark, STATE):
        query = (groups.writeStream.outputMode("update").foreachBatch(keep)
                 .option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    # Both values only ever grow, so the largest is the latest.
    return spark.read.parquet(f"{store}/changes").groupBy("key").agg(F.max("stays").alias("stays"), F.max("size").alias("size"))


def mark_copies(spark: SparkSession, path: str, store: str, batch: int = BATCH, key_bytes: int = 32) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every document in the Parquet files at ``path``.

    Of equal texts the one with the largest ``doc_id`` is kept; of rows that share this id too, the last.
    A missing id is the smallest.  ``store`` is a folder that remembers what earlier calls took in.
    Digests are compared by their first ``key_bytes`` bytes; the result doesn't depend on how many.
    """
    work = run_folder(spark, "exact_copies")
    groups = write_table(remember_texts(spark, path, store, batch, key_bytes), f"{work}/groups")
    kinds = dict(spark.read.parquet(path).dtypes)
    docs = located(spark.read.schema(f"doc_id {kinds['doc_id']}, text string").parquet(path), key_bytes)
    met = docs.join(groups, "key").withColumn("kept", F.col("place") == F.col("stays.place"))
    met = write_table(met.select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("size").alias("group_size"), "kept", "digest", "key", "place",
        F.when(F.col("size") > 1, F.coalesce("text", F.lit(""))).alias("text")), f"{work}/met")

    def folded(text: str) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    copies = met.where("group_size > 1")
    first = copies.where("kept").select("key", F.col("text").alias("other"))
    differ = (F.col("text") != F.col("other")) & (folded("text") != folded("other"))
    mixed = write_table(copies.where("NOT kept").join(first, "key").where(differ).select("key"), f"{work}/mixed")
    # Different texts with one digest are grouped by the texts themselves.
    same = Window.partitionBy("folded")
    apart = (copies.join(mixed, "key", "left_semi").withColumn("folded", folded("text"))
             .withColumn("stays", F.max(F.struct("doc_id", "place")).over(same)).withColumn("group_size", F.count(F.lit(1)).over(same))
             .withColumn("keep_id", F.col("stays.doc_id")).withColumn("kept", F.col("place") == F.col("stays.place")))
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    return met.join(mixed, "key", "left_anti").select(columns).union(apart.select(columns))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, which one of each group stays, and a digest of the text."""
    marked = mark_copies(spark, f"{data_dir}/documents.parquet", run_folder(spark, "document_copies"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
