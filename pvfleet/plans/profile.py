"""Column profiles of uploaded files, the material a mapping author works from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.functions.parsing import BOOLEAN_WORDS, INTEGER_PATTERN, NUMBER_PATTERN
from pvfleet.sources.uploads import column_cells

HEAD_LINES = 10
HEAD_SAMPLES = 2
SAMPLE_CHARS = 50
WHOLE_SAMPLES = 3


def _headers(source_files: DataFrame) -> DataFrame:
    return source_files.select("file_id", "file_name",
                               F.posexplode("headers").alias("column_position", "column_name"))


def profile_columns(source_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and column: the file's line count, a dtype guessed from lines 1
    to 10 and the first two non-missing cells there, cut to 50 characters.

    dtype: ``int64`` when no cell is missing and all are integers;
    ``float64`` when all present cells are numbers (or all are missing);
    ``bool`` when none is missing and all are boolean words; else ``object``.
    Only the head lines are exploded, so the scan reads little beyond the
    line count.
    """
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("row_count"))
    head = column_cells(lines.where(F.col("line_no").between(1, HEAD_LINES)))
    c = F.col("cell")
    stats = head.groupBy("file_id", "column_position").agg(
        F.bool_and(~F.col("missing")).alias("none_missing"),
        F.bool_and(F.col("missing") | c.rlike(INTEGER_PATTERN)).alias("ints"),
        F.bool_and(F.col("missing") | c.rlike(NUMBER_PATTERN)).alias("nums"),
        F.bool_and(F.col("missing") | c.isin(*BOOLEAN_WORDS)).alias("bools"),
        F.array_sort(F.collect_list(F.when(~F.col("missing"), F.struct("line_no", "cell")))).alias("present"))
    dtype = (F.when(F.col("none_missing") & F.col("ints"), "int64")
              .when(F.coalesce("nums", F.lit(True)), "float64")
              .when(F.col("none_missing") & F.col("bools"), "bool")
              .otherwise("object"))
    samples = F.transform(F.slice(F.coalesce("present", F.array()), 1, HEAD_SAMPLES),
                          lambda s: F.substring(s["cell"], 1, SAMPLE_CHARS))
    return (_headers(source_files)
            .join(counts, "file_id", "left")
            .join(stats, ["file_id", "column_position"], "left")
            .select("file_id", "file_name", F.coalesce("row_count", F.lit(0)).alias("row_count"),
                    F.col("column_position").cast("int").alias("column_position"), "column_name",
                    dtype.alias("dtype"), samples.cast("array<string>").alias("samples")))


def profile_samples_whole(source_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file and column: the first three non-missing cells over all lines, uncut.

    A rank filter keeps three rows per column; Spark applies it map-side
    before the shuffle, so a very large file sends only three candidates per
    column from each task.
    """
    present = column_cells(lines).where(~F.col("missing"))
    rank = F.row_number().over(Window.partitionBy("file_id", "column_position").orderBy("line_no"))
    first = present.select("file_id", "column_position", "line_no", "cell", rank.alias("rk")) \
                   .where(F.col("rk") <= WHOLE_SAMPLES)
    picked = first.groupBy("file_id", "column_position").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", "cell"))), lambda s: s["cell"]).alias("samples"))
    return (_headers(source_files).join(picked, ["file_id", "column_position"], "left")
            .select("file_id", F.col("column_position").cast("int").alias("column_position"), "column_name",
                    F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))
