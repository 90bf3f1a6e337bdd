"""What every text operator shares: the word rule, and reading the tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand texts to Python in batches of ``rows``, which bounds what a Python process holds."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that added columns can't clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def row_key(docs: DataFrame) -> Column:
    """A digest of id and text: rows with one key are the same document."""
    return F.md5(F.concat(F.coalesce(docs["doc_id"].cast("string"), F.lit("-")), F.lit(" "), F.coalesce(docs["text"], F.lit(""))))


def portion_count(docs: DataFrame, chars: int) -> int:
    """In how many portions of about ``chars`` characters the texts of ``docs`` are dealt."""
    return int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // chars) + 1


def portion_of(doc_id: Column, count: int, otherwise: Column | None = None) -> Column:
    """The portion of a document, by its id; by a hash of ``otherwise`` if it has none."""
    own = F.xxhash64(doc_id.cast("long"))
    return F.pmod(own if otherwise is None else F.when(doc_id.isNull(), F.xxhash64(otherwise)).otherwise(own), F.lit(count)).cast("int")


class Memory(dict):
    """What ``find`` gave for the keys used of late: between ``room`` and twice as many.

    When the memory is full it becomes the older one, and keys that are used again move back.
    """

    def __init__(self, find: Callable, room: int):
        super().__init__()
        self.find, self.room, self.older = find, room, {}

    def __missing__(self, key):
        if len(self) >= self.room:
            self.older = dict(self)
            self.clear()
        self[key] = value = self.older[key] if key in self.older else self.find(key)
        return value
