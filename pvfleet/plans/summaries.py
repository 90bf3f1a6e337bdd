"""Profile vendor columns across all files from small stored summaries.

Each file leaves one row for each of its headers: counts, extremes, and sketches of the numbers and of
the different values.  Rows of any files can be merged, so a new file never needs the old ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.functions.parsing import is_missing, parse_number
from pvfleet.streaming.upsert import stored_table

#: Sizes of the sketches: ranks of numbers are right within 1 percent, counts of different values within about 5.
RANK_SIZE, DISTINCT_BITS = 800, 12


def summarise_columns(source_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One mergeable summary for each file and header text; cells that a short line lacks are missing."""
    heads = source_files.select("file_id", F.posexplode("headers").alias("i", "column_name"))
    cells = source_files.join(lines, "file_id").select("file_id", "cells", F.posexplode("headers").alias("i", "column_name"))
    cell = F.get("cells", F.col("i"))
    cells = cells.select("file_id", "column_name", F.when(~is_missing(cell), cell).alias("cell")).withColumn("number", parse_number(F.col("cell")))
    found = cells.groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("cell").isNull()).alias("missing"), F.count("number").alias("numbers"),
        F.min("number").alias("smallest"), F.max("number").alias("largest"),
        F.kll_sketch_agg_double("number", F.lit(RANK_SIZE)).alias("ranks"), F.hll_sketch_agg("cell", F.lit(DISTINCT_BITS)).alias("different"))
    # Headers of files without lines count too.
    return (heads.select("file_id", "column_name").distinct().join(found, ["file_id", "column_name"], "left")
            .withColumn("ranks", F.when(F.col("numbers") > 0, F.col("ranks"))))


def add_summaries(store: str, source_files: DataFrame, lines: DataFrame) -> None:
    """Store the summaries of all files that ``store`` doesn't hold yet."""
    held = stored_table(source_files.sparkSession, store)
    if held is not None:
        source_files = source_files.join(held.select("file_id").distinct(), "file_id", "left_anti")
    summarise_columns(source_files, lines).write.mode("append").parquet(store)


def profile_from_summaries(spark: SparkSession, store: str) -> DataFrame:
    """``column_name, files, cells, missing, numbers, smallest, median, largest, distinct_values`` over all stored files."""
    merged = spark.read.parquet(store).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cells", "missing", "numbers")],
        F.min("smallest").alias("smallest"), F.max("largest").alias("largest"),
        F.kll_merge_agg_double("ranks", F.lit(RANK_SIZE)).alias("ranks"), F.hll_union_agg("different").alias("different"))
    median = F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return merged.select("column_name", "files", "cells", "missing", "numbers", "smallest", median.alias("median"), "largest",
                         F.coalesce(F.hll_sketch_estimate("different"), F.lit(0)).alias("distinct_values"))
