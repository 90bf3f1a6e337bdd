"""Turn a table of documents into token ids for training a language model.

The stages run in order, and each works on all that the one before it kept:
low-quality texts go, then near-duplicates, live secrets are blanked out,
sources are mixed to their target weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm import bpe, line_labels, mixing, secrets, simhash
from pvfleet.llm.texts import read_table, send_small_batches
from pvfleet.session import run_folder, write_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or mostly boilerplate."""
    send_small_batches(spark)
    return line_labels.keep_content(docs, line_labels.learn_lines(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, words=3, radius=3)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets that look live."""
    return secrets.redact_secrets(docs, run_folder(spark, "redact_secrets"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out texts so that each source gets its share of the words."""
    return mixing.repeat_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    send_small_batches(spark)
    return docs.select("doc_id", "lang", "source", bpe.encode_texts(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", blank_out_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is kept as a table."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
