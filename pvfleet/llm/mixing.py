"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Its documents are put in a random order
in which better documents tend to come first (Efraimidis and Spirakis: sort by
an exponential variate divided by the document's weight).  The budget is spent
on complete passes over the source first; what is left buys a prefix of that
order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvfleet.llm.texts import read_table, whole_row, word_count
from pvfleet.session import run_folder, write_table

#: Order slices of a source. Each slice is ordered by one task, so no task holds a whole source.
SLICES = 4096


def text_quality(text: Column) -> Column:
    """Sampling weight of a text from 0.05 to 1: its share of letters and blanks, squared."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    share = letters / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Word budget of each source: ``source, source_size`` in, ``target`` added.

    Sources in code point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words among them.  A target stops at ``most`` times its
    source's size and the excess goes to the others by weight, until none is
    above.  That fixed point is ``min(most * size, level * weight)`` for one
    common level: with sources ranked by ``size / weight``, the first ones are
    full and the level is what they leave, over the weight of the rest.

    The table has one row per source, and only that is ordered as a whole.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    here_on = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.lit(float(share)) * F.sum("source_size").over(everything)
            - F.lit(float(most)) * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    ranked = (weighed.withColumn("level", left / F.sum("weight").over(here_on))
              .withColumn("place", F.row_number().over(filling)))
    # The level holds from the first source that it doesn't fill; if all are full, there is none.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"),
                              F.struct("place", "level"))).over(everything)
    return ranked.select(
        "source", "source_size",
        F.coalesce(F.least(most * F.col("source_size"), open_level["level"] * F.col("weight")),
                   most * F.col("source_size")).alias("target"))


def deal_slices(sized: DataFrame, seed: int, slices: int) -> DataFrame:
    """``row, doc_id, source, size`` with ``mix_key``, the random order of rows, and ``mix_slice``, an even part of that order.

    Keys are exponential, the faster the better the quality.  So how they spread over all rows follows
    from how many rows have which quality, and slices are even shares of that whatever the qualities are.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    grade = F.round(2 * F.log2("quality"))
    grades = sized.groupBy(grade.alias("grade")).agg(F.count(F.lit(1)).alias("n")).collect()
    rows = sum(g.n for g in grades)
    below = reduce(Column.__add__, [(1 - F.exp(-F.col("mix_key") * 2 ** (g.grade / 2))) * (g.n / rows) for g in grades], F.lit(0.0))
    return (sized.select(whole_row(sized), "doc_id", "source", "size", (-F.log(uniform) / F.col("quality")).alias("mix_key"))
             .withColumn("mix_slice", F.floor(below * slices).cast("int")))


def mix_sources(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17, slices: int = SLICES) -> DataFrame:
    """Decide how many words the mix takes of each row of ``sized``.

    ``sized`` has ``doc_id, source, size`` (words), ``quality`` (a weight above
    0) and any other columns, which stay, but for those with the name of an added one.  Added: ``source_size``, ``target``
    (of the row's source, a double) and ``taken`` (long): ``size`` once for each
    complete pass, and once more for rows in the last, partial pass.  Rows are
    taken whole; the row at the border is taken if more than half of it fits,
    so a source misses its target by half a document at most.

    A null source is a source.  Rows without words take nothing.  The order
    depends on ``doc_id``, the size and ``seed`` only, so reruns agree; repeated
    rows have equal keys and follow each other.  An empty table gives an empty one.
    """
    keyed = deal_slices(sized, seed, slices)
    totals = keyed.groupBy("source", "mix_slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most)
    earlier = Window.partitionBy("source").orderBy("mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    plan = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select(F.col("s.source").alias("plan_source"), F.col("mix_slice").alias("plan_slice"),
                    "slice_start", "source_size", "target"))
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))
                        & (F.col("mix_slice") == F.col("plan_slice")))
    within = (Window.partitionBy("source", "mix_slice").orderBy("mix_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("slice_start") + F.sum("size").over(within) - F.col("size") / 2
    taken = (F.col("size") * (passes + F.when(middle < rest, 1).otherwise(0))).cast("long").alias("taken")
    added = ("source_size", "target", "taken")
    return joined.select("row", "source_size", "target", taken).select(*[f"row.`{c}`" for c in sized.columns if c not in added], *added)


def repeat_by_mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: a row for each time that a document is taken.

    Columns stay as they are.  Documents without words aren't taken.
    """
    sized = docs.select(whole_row(docs), "doc_id", "source", word_count(F.col("text")).alias("size"),
                        text_quality(F.col("text")).alias("quality"))
    sized = write_table(sized, run_folder(docs.sparkSession, "repeat_by_mix"))  # texts are counted and judged once
    mixed = mix_sources(sized, **options).where("taken > 0")
    times = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.select("row", F.explode(times).alias("time")).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the training mix takes of every document: 5, 2, 1 by source, 1.5 times all words."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        text_quality(F.col("text")).alias("quality"))
    sized = write_table(sized, run_folder(spark, "document_mix"))  # texts are read and counted once
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
