import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pvfleet.jobs import telemetry
from pvfleet.operators.asof import PLACE, attach_nearest, nearest_asof
from pvfleet.operators.enrich import Feed
from pvfleet.operators.fleet import shared_slots
from pvfleet.operators.resample import align_to_grid, rollup_period
from pvfleet.pipeline import build_stages, merge_readings
from pvfleet.sources.sinks import EXACT_FORMAT, read_csv, write_csv
from pvfleet.sources.telemetry import logger_readings
from pvfleet.streaming.incremental import IncrementalRollup, current_daily
from pvfleet.streaming.upsert import merge_delivery, stored_daily
from tests.compare import assert_rows, rows_of_spark

LOG = ("source_id string, site_code string, timestamp timestamp_ntz, energy double, dc_voltage double, module_temp double, "
       "status string, received_at timestamp_ntz, batch_id long")
WEATHER = "seq long, timestamp timestamp_ntz, ambient_temp double, wind_speed double, humidity double"


def at(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


@pytest.fixture(scope="module")
def feeds(spark):
    rows = [("a", "x", at(1, 9), 1.123456789, 400.0, None, "ok", at(1, 10), 1), ("b", "x", at(1, 9), 2.0, None, 30.0, None, at(1, 10), 1),
            ("a", "x", at(1, 12), 4.0, 410.0, None, "ok", at(2, 10), 2), ("c", "y", at(2, 8), 8.0, None, None, "ok", at(2, 10), 2),
            ("a", "x", None, 16.0, None, None, "ok", at(2, 10), 2)]
    log = spark.createDataFrame(rows, LOG)
    weather = Feed(spark.createDataFrame([(1, at(1, 9, 10), 20.0, 1.0, 50.0), (2, at(2, 8), None, 2.0, 60.0)], WEATHER))
    return log, weather


def batch_result(log, weather):
    return rows_of_spark(build_stages(merge_readings([logger_readings(log)], [weather])).get("aggregated"))


def test_deliveries_merge_into_a_store_named_by_a_url(spark, feeds, tmp_path):
    log, weather = feeds
    store = f"file://{tmp_path}/store"
    merge_delivery(spark, store, log.where("batch_id = 1"), weather, None)
    assert_rows(rows_of_spark(stored_daily(spark, store)), batch_result(log.where("batch_id = 1"), weather))

    def files_of_b():
        own = spark.read.parquet(f"{store}/daily").where("source_id = 'b'").select("_metadata.file_path", "_metadata.file_modification_time")
        return own.collect()

    before = files_of_b()
    merge_delivery(spark, store, log.where("batch_id = 2"), weather, None)
    assert files_of_b() == before  # the second batch has nothing of this source
    for batch in (1, 2):
        merge_delivery(spark, store, log.where(F.col("batch_id") == batch), weather, None)
        assert_rows(rows_of_spark(stored_daily(spark, store)), batch_result(log, weather))


def test_other_sources_of_a_day_stay_as_they_are(spark, feeds, tmp_path, monkeypatch):
    """New weather changes only the sources that are delivered after it, even where all share a partition."""
    monkeypatch.setattr("pvfleet.streaming.upsert.BUCKETS", 1)
    log, weather = feeds
    warmer = Feed(weather.df.withColumn("ambient_temp", F.lit(35.0)))
    for source, feed in (("a", weather), ("b", warmer)):
        merge_delivery(spark, str(tmp_path), log.where(F.col("source_id") == source).withColumn("batch_id", F.lit(ord(source)).cast("long")), feed, None)
    stored = {(r.source_id, r.timestamp.day): r.ambient_temp for r in stored_daily(spark, str(tmp_path)).collect()}
    assert stored == {("a", 1): 20.0, ("b", 1): 35.0}


def test_a_delivery_is_read_once_and_rolled_up_once(spark, feeds, tmp_path):
    log, weather = feeds
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    merge_delivery(spark, str(tmp_path), log.mapInArrow(counted, log.schema), weather, None)
    assert read.value == log.count()
    for part in (log, log.where("batch_id = 2")):
        merge_delivery(spark, str(tmp_path), part, weather, None)
    assert len(list(tmp_path.glob("daily/version=*"))) == 1
    assert_rows(rows_of_spark(stored_daily(spark, str(tmp_path))), batch_result(log, weather))


def test_a_merge_that_was_stopped_is_mended_by_the_next(spark, feeds, tmp_path, monkeypatch):
    log, weather = feeds
    merge_delivery(spark, str(tmp_path), log.where("batch_id = 1"), weather, None)
    with monkeypatch.context() as stopped, pytest.raises(ZeroDivisionError):
        stopped.setattr("pvfleet.streaming.upsert.add_version", lambda *_: 1 / 0)
        merge_delivery(spark, str(tmp_path), log.where("batch_id = 2"), weather, None)
    merge_delivery(spark, str(tmp_path), log, weather, None)
    assert_rows(rows_of_spark(stored_daily(spark, str(tmp_path))), batch_result(log, weather))


def test_readings_without_a_batch_are_always_new(spark, feeds, tmp_path):
    log, weather = feeds
    unnamed = log.withColumn("batch_id", F.lit(None).cast("long"))
    for _ in range(2):
        merge_delivery(spark, str(tmp_path), unnamed, weather, None)
    assert_rows(rows_of_spark(stored_daily(spark, str(tmp_path))), batch_result(unnamed.union(unnamed), weather))


def test_a_replayed_batch_changes_nothing(spark, feeds, tmp_path):
    log, weather = feeds
    keep = IncrementalRollup(str(tmp_path), weather)
    for number, batch in ((0, 1), (1, 2), (1, 2)):
        keep(log.where(F.col("batch_id") == batch), number)
    assert_rows(rows_of_spark(current_daily(spark, str(tmp_path))), batch_result(log, weather))


def test_a_micro_batch_is_read_once_and_meets_only_weather_around_it(spark, feeds, tmp_path, monkeypatch):
    """Readings around midnight, without a time or without a source have the same days as in the batch job."""
    log, weather = feeds
    edges = [("a", "x", dt.datetime(2025, 3, 4, 23, 55), 1.0, None, None, "ok", at(5, 1), 3), (None, "x", at(20, 1), 1.0, None, None, "ok", at(20, 2), 3),
             ("a", "x", None, 1.0, None, None, "ok", at(5, 1), 3)]
    late = spark.createDataFrame([(3, at(5, 0, 5), 7.0, 1.0, 50.0), (4, at(9, 0), 8.0, 1.0, 50.0), (5, None, 9.0, 1.0, 50.0)], WEATHER)
    weather, batch = Feed(weather.df.union(late)), spark.createDataFrame(edges, LOG)
    read, met = spark.sparkContext.accumulator(0), []

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    def merge(tables, environment, *rest):
        met.extend(r.seq for r in environment[0].df.collect())
        return merge_readings(tables, environment, *rest)

    monkeypatch.setattr("pvfleet.streaming.incremental.merge_readings", merge)
    IncrementalRollup(str(tmp_path), weather)(batch.mapInArrow(counted, LOG), 0)
    assert (read.value, met) == (3, [3])
    assert_rows(rows_of_spark(current_daily(spark, str(tmp_path))), batch_result(batch, weather))


def test_both_ways_of_the_nearest_time_join_agree(spark, feeds):
    log, weather = feeds
    right = weather.deduplicated(["ambient_temp", "wind_speed"])
    near = [rows_of_spark(nearest_asof(log, right, broadcast=b)) for b in (True, False)]
    assert near[0] == near[1] and len(near[0]) == log.count()
    assert any(1.123456789 in r for r in near[0])  # readings keep all their digits


def test_text_survives_csv(spark, tmp_path):
    texts = ["", None, " a ", 'say "hi"', "two\nlines", "two\r\nlines", "back\\slash", "a,b", "é\U0001f600", '"', "\\", "\n"]
    df = spark.createDataFrame([(i, t, dt.datetime(2025, 1, 1, 0, 0, 0, i), 0.1 + i) for i, t in enumerate(texts)],
                               "n int, text string, at timestamp_ntz, x double")
    for _ in range(2):  # a second run replaces the first
        write_csv(df, str(tmp_path / "csv"), EXACT_FORMAT)
    back = read_csv(spark, str(tmp_path / "csv"), "n int, text string, at timestamp_ntz, x double", EXACT_FORMAT)
    assert sorted(back.collect()) == sorted(df.collect())


def test_stages_checked_through_csv_are_compressed(spark, sf0001):
    files = telemetry.stage_csv_roundtrip(spark, sf0001).inputFiles()
    assert files and all(f.endswith(".csv.snappy") for f in files)


def test_an_empty_inverter_log_fails(spark, sf0001, tmp_path):
    for name in ("weather_obs", "irradiance_obs"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.createDataFrame([], LOG).write.parquet(str(tmp_path / "inverter_log.parquet"))
    with pytest.raises(ValueError, match="no inverter data"):
        telemetry.daily_plant_rollup(spark, str(tmp_path))


def test_fiscal_periods_start_in_april(spark):
    days = [dt.datetime(2025, m, 15) for m in range(1, 13)]
    slots = spark.createDataFrame([("a", d, 1.0) for d in days], "source_id string, timestamp timestamp_ntz, energy double")
    years = {r.timestamp: r.energy for r in rollup_period(slots, "Y-MAR").collect()}
    assert years == {dt.datetime(2024, 4, 1): 3.0, dt.datetime(2025, 4, 1): 9.0}
    quarters = {r.timestamp.month for r in rollup_period(slots, "Q-JAN").collect()}
    assert quarters == {2, 5, 8, 11}


def test_slots_are_shared_between_origins_only(spark):
    rows = [("a", at(1, 9), 1.0, None), ("a", at(1, 9, 5), 2.0, 5), ("a", at(1, 9, 5), 2.0, 5), ("a", at(1, 10), 4.0, None),
            ("a", at(1, 10), 4.0, None), ("b", at(1, 9), None, 5), ("b", at(1, 9), 3.0, 6), (None, at(1, 9), 1.0, 6)]
    df = spark.createDataFrame(rows, "source_id string, timestamp timestamp_ntz, energy double, file_id long")
    assert sorted(map(tuple, shared_slots(df).collect())) == [
        ("a", dt.date(2025, 3, 1), 1, 2, 1.0, 4.0), ("b", dt.date(2025, 3, 1), 1, 2, 0.0, 3.0)]


def test_several_right_sides_take_one_shuffle_of_the_readings(spark):
    """Readings around the edge of a span, without a time or without a source match as in separate joins."""
    times = [at(1, 5, 59), at(1, 6), at(1, 6, 1), at(1, 12), at(2, 0), None]
    readings = spark.createDataFrame([(s, t, float(i)) for i, t in enumerate(times) for s in ("a", "b", None)],
                                     "source_id string, timestamp timestamp_ntz, energy double")
    warm = spark.createDataFrame([(at(1, 5, 50), 1.0), (at(1, 6, 8), None), (at(1, 12, 15), 3.0), (at(1, 23, 44), 4.0)], "timestamp timestamp_ntz, warm double")
    bright = spark.createDataFrame([(at(1, 6), 5.0), (at(2, 0, 10), 6.0)], "timestamp timestamp_ntz, bright double")
    both = attach_nearest(readings, [(warm, ["warm"]), (bright, ["bright"])])
    apart = nearest_asof(nearest_asof(readings, warm, broadcast=True), bright, broadcast=True)
    assert rows_of_spark(both.drop(*PLACE)) == rows_of_spark(apart)
    slots = align_to_grid(both)
    assert_rows(rows_of_spark(slots), rows_of_spark(align_to_grid(apart)))

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(align_to_grid(both)) == shuffles(both.select("*")) > 0  # the slots need no shuffle of their own


def test_keyed_right_sides_need_no_copies(spark):
    rows = [(k, s, t) for k in (1, 2, None) for s in ("a", "b", "c", None) for t in (at(1, 5, 59), at(1, 6, 1), None)]
    readings = spark.createDataFrame(rows, "run long, source_id string, timestamp timestamp_ntz")
    warm = spark.createDataFrame([(1, at(1, 6), 1.0), (2, at(1, 5, 50), 2.0), (None, at(1, 6), 3.0)], "run long, timestamp timestamp_ntz, warm double")
    one, several = (attach_nearest(readings, [(warm, ["warm"])], by=("run",), copies=n).drop(*PLACE) for n in (1, 8))
    assert rows_of_spark(one) == rows_of_spark(several)


def test_many_readings_are_dealt_to_more_tasks(spark, monkeypatch):
    """However few shuffle partitions the session has, no task sorts more readings than fit its memory."""
    times = [at(1, 0) + dt.timedelta(hours=i) for i in range(600)]
    readings = spark.createDataFrame([(s, t, 1.0) for t in times for s in ("a", "b")], "source_id string, timestamp timestamp_ntz, energy double")
    warm = spark.createDataFrame([(t, float(i)) for i, t in enumerate(times)], "timestamp timestamp_ntz, warm double")
    few = rows_of_spark(attach_nearest(readings, [(warm, ["warm"])]))
    monkeypatch.setattr("pvfleet.operators.asof.ROWS_PER_TASK", 30)
    many = attach_nearest(readings, [(warm, ["warm"])])
    assert rows_of_spark(many) == few
    held = [r["count"] for r in many.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) > 20 and max(held) < 300


def test_a_delivery_of_many_days_is_stored_in_few_files(spark, tmp_path):
    days = [dt.datetime(2025, 3, 1, 9) + dt.timedelta(days=i) for i in range(60)]
    log = spark.createDataFrame([("a", "x", d, 1.0, None, None, "ok", d, 1) for d in days], LOG)
    weather = Feed(spark.createDataFrame([(1, days[0], 20.0, 1.0, 50.0)], WEATHER))
    for _ in range(2):
        merge_delivery(spark, str(tmp_path), log, weather, None)
    assert_rows(rows_of_spark(stored_daily(spark, str(tmp_path))), batch_result(log, weather))
    assert len(list(tmp_path.rglob("part-*.parquet"))) < 20
