"""A plant small enough to work out by hand: two inverter files, a weather file and an irradiance file."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pvfleet.jobs import extras, incremental_files, uploads
from pvfleet.operators.enrich import enrich_unowned
from tests.compare import rows_of_spark

FILES = {
    "inv01_data.csv": """measured_on,ac_output_kwh,dc_voltage,status
01/03/2024 10:00,1.0,400,
01/03/2024 10:05,2.0,410,ok
01/03/2024 10:10,bad,420,warn
01/03/2024 10:25,4.0,430,ok
01/03/2024 10:26,0.5,450,ok
02/03/2024 12:00,,,
04/03/2024 09:00,-1.0,380,fault""",
    "inv02_data.csv": """measured_on,ac_output_kwh
01/03/2024 10:00,3.0
01/03/2024 10:00,3.0
03/03/2024 23:59,2.0""",
    "weather.csv": """measured_on,ambient_temp,wind_speed
01/03/2024 10:00,20,1
01/03/2024 10:00,99,9
01/03/2024 10:10,26,
04/03/2024 09:15,10,4""",
    "irradiance.csv": """measured_on,ghi,dni
01/03/2024 10:20,500,700""",
}
# Day, source, energy, ambient temperature, wind speed, irradiance, occupied slots. The first
# temperature is a mean of slot means: 22 at 10:00 and 26 at 10:15.
DAILY = [(1, "INV01", 7.5, 24.0, 1.0, 500.0, 2), (1, "INV02", 6.0, 20.0, 1.0, None, 1), (2, "INV01", 0.0, None, None, None, 1),
         (3, "INV02", 2.0, None, None, None, 1), (4, "INV01", -1.0, 10.0, 4.0, None, 1)]


def put(spark, folder, files, plan=None):
    rows, lines = [], []
    for i, (name, text) in enumerate(files.items(), 1):
        header, *data = [line.split(",") for line in text.split("\n")]
        rows.append((i, name, "csv", header if text else [], dt.datetime(2024, 5, 1)))
        lines += [(i, n, [c or None for c in cells]) for n, cells in enumerate(data, 1)]
    spark.createDataFrame(rows, "file_id long, file_name string, file_format string, headers array<string>, uploaded_at timestamp_ntz"
                          ).write.parquet(f"{folder}/source_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no long, cells array<string>").write.parquet(f"{folder}/meter_lines.parquet")
    replies = [(7, dt.datetime(2024, 5, 2), list(range(1, len(files) + 1)), plan or "no plan"), (8, dt.datetime(2024, 5, 2), [1], "{broken")]
    spark.createDataFrame(replies, "reply_id long, created_at timestamp_ntz, file_ids array<long>, text string"
                          ).write.parquet(f"{folder}/mapping_replies.parquet")
    return str(folder)


def daily(df):
    return sorted((r.timestamp.day, r.source_id, r.energy, r.ambient_temp, r.wind_speed, r.irradiance, r.observation_count)
                  for r in df.collect())


def test_files_roll_up_as_by_hand(spark, tmp_path):
    assert daily(uploads.files_to_rollup(spark, put(spark, tmp_path, FILES))) == DAILY


def test_an_owned_column_is_never_filled(spark, tmp_path):
    owned = FILES | {"inv02_data.csv": "measured_on,ac_output_kwh,ambient_temp\n01/03/2024 10:00,3.0,"}
    rows = daily(uploads.files_to_rollup(spark, put(spark, tmp_path, owned)))
    assert [r[3] for r in rows if r[1] == "INV02"] == [None] and rows[0] == DAILY[0]


def test_without_inverter_files_the_job_fails(spark, tmp_path):
    folder = put(spark, tmp_path, {k: v for k, v in FILES.items() if k.startswith("weather")})
    with pytest.raises(ValueError, match="no inverter data"):
        uploads.files_to_rollup(spark, folder)


def test_profiles_and_layouts(spark, tmp_path):
    folder = put(spark, tmp_path, FILES | {"copy_of_weather.csv": FILES["weather.csv"], "empty.csv": ""})
    profile = {(r.file_id, r.column_name): r for r in uploads.profile_columns(spark, folder).collect()}
    assert (profile[1, "ac_output_kwh"].dtype, profile[1, "ac_output_kwh"].samples) == ("object", ["1.0", "2.0"])
    assert (profile[3, "ambient_temp"].dtype, profile[3, "wind_speed"].dtype, profile[3, "wind_speed"].row_count) == ("int64", "float64", 4)
    whole = {(r.file_id, r.column_name): r.samples for r in uploads.profile_samples_whole(spark, folder).collect()}
    assert whole[1, "status"] == ["ok", "warn", "ok"]
    layouts = {tuple(r.headers): (r.file_count, r.line_count, r.file_type) for r in uploads.layout_inventory(spark, folder).collect()}
    assert layouts["measured_on", "ambient_temp", "wind_speed"] == (2, 8, "environment") and layouts[()] == (1, 0, "unknown")


def test_strict_loading_refuses_only_unreadable_files(spark, tmp_path):
    folder = put(spark, tmp_path, FILES | {"late.csv": "date,kwh\n01/03/2024,1\n,2\nsoon,3\nlater,4", "notes.txt": "date,kwh\n01/03/2024,1"})
    rows = {r.file_name: tuple(r)[2:] for r in uploads.strict_file_load(spark, folder).collect()}
    assert rows["late.csv"] == (False, "bad_timestamp", 2, 3, "soon")
    assert rows["notes.txt"] == (False, "unsupported_type", 0, None, None)
    assert all(rows[n] == (True, None, 0, None, None) for n in FILES)


def test_extra_columns_roll_up_too(spark, tmp_path):
    files = FILES | {"weather.csv": FILES["weather.csv"].replace("wind_speed", "wind_speed,Sky.state,status").replace(
        "10:10,26,", "10:10,26,,clear,x").replace("20,1", "20,1,,y")}
    out = extras.files_to_rollup_extras(spark, put(spark, tmp_path, files)).collect()
    rows = {(r.timestamp.day, r.source_id, r.column_name): r.text if r.number is None else r.number for r in out}
    assert rows[1, "INV01", "energy"] == 7.5 and rows[2, "INV01", "energy"] == 0.0
    assert (rows[1, "INV01", "dc_voltage"], rows[1, "INV01", "status"], rows[1, "INV01", "Sky.state"]) == (425.0, "ok", "clear")
    assert rows[1, "INV02", "status"] == "y" and (1, "INV02", "dc_voltage") not in rows  # lent by the weather file
    assert not any(name == "dni" for _, _, name in rows)
    assert {r.observation_count for r in out if r.source_id == "INV01" and r.timestamp.day == 1} == {2}


def test_extra_headers_may_differ_in_case_only(spark, tmp_path):
    files = {"inv09_data.csv": "date,kwh,Energy,Note,note\n01/03/2024 10:00,1,9,a,b"}
    out = extras.files_to_rollup_extras(spark, put(spark, tmp_path, files)).collect()
    assert {r.column_name: r.text if r.number is None else r.number for r in out} == {"energy": 1.0, "Energy": 9.0, "Note": "a", "note": "b"}
    assert extras.unique_names(["Note", "note", "NOTE", "energy"], ["Energy"]) == {"Note": "Note", "note": "note (2)", "NOTE": "NOTE (3)", "energy": "energy (2)"}


def test_weekly_deliveries_log_what_they_change(spark, tmp_path):
    """Late weather changes earlier days, and only those; the last state is that of one run over all files."""
    texts = {"a.csv": "date,kwh\n01/03/2024 10:00,1\n02/03/2024 10:00,2", "b.csv": "date,kwh,ambient_temp\n01/03/2024 10:00,4,7",
             "w.csv": "time,ambient_temp\n01/03/2024 10:05,20", "c.csv": "date,kwh\n01/03/2024 11:00,3", "a_data.csv": "date,kwh\n02/03/2024 12:00,5"}
    folder = put(spark, tmp_path, texts)
    files = spark.read.parquet(f"{folder}/source_files.parquet").drop("uploaded_at")
    weeks = {name: dt.datetime(2024, 3, 4) + dt.timedelta(days=7 * week, hours=5) for name, week in zip(texts, (0, 0, 1, 2, 2))}
    uploaded = spark.createDataFrame(list(weeks.items()), "file_name string, uploaded_at timestamp_ntz")
    log = incremental_files.roll_up_deliveries(files.join(uploaded, "file_name"), spark.read.parquet(f"{folder}/meter_lines.parquet"), str(tmp_path / "store"))
    rows = sorted(((r.delivery.day, r.source_id, r.timestamp.day), (r.change, r.changed_columns, r.energy_before, r.energy)) for r in log.collect())
    assert rows == [((4, "A", 1), ("new", None, None, 1.0)), ((4, "A", 2), ("new", None, None, 2.0)), ((4, "B", 1), ("new", None, None, 4.0)),
                    ((11, "A", 1), ("changed", ["ambient_temp"], 1.0, 1.0)),
                    ((18, "A", 2), ("changed", ["energy", "observation_count"], 2.0, 7.0)), ((18, "C", 1), ("new", None, None, 3.0))]
    columns = ["source_id", "timestamp", "energy", "ambient_temp", "observation_count"]
    stored = incremental_files.stored_rollup(spark, str(tmp_path / "store")).select(columns)
    assert rows_of_spark(stored) == rows_of_spark(uploads.files_to_rollup(spark, folder).select(columns))


def test_weeks_that_wait_are_rolled_up_together(spark, tmp_path, monkeypatch):
    """The second weather file gives way to the first, which comes later."""
    texts = {"a.csv": "date,kwh\n01/03/2024 10:00,1", "w1.csv": "time,ambient_temp\n01/03/2024 10:05,25",
             "w2.csv": "time,ambient_temp\n01/03/2024 10:05,20", "b.csv": "date,kwh,ambient_temp\n01/03/2024 10:00,2,7"}
    folder = put(spark, tmp_path, texts)
    week = F.element_at(F.array(*map(F.lit, (0, 2, 1, 3))), F.col("file_id").cast("int"))
    files = spark.read.parquet(f"{folder}/source_files.parquet").withColumn("uploaded_at", F.date_add(F.lit(dt.date(2024, 3, 6)), 7 * week))
    rollups = []
    monkeypatch.setattr(incremental_files, "enrich_unowned", lambda *a, **b: rollups.append(a) or enrich_unowned(*a, **b))
    log = incremental_files.roll_up_deliveries(files, spark.read.parquet(f"{folder}/meter_lines.parquet"), str(tmp_path / "store"))
    assert sorted((r.delivery.day, r.source_id, r.change, r.changed_columns, r.energy) for r in log.collect()) == [
        (4, "A", "new", None, 1.0), (11, "A", "changed", ["ambient_temp"], 1.0), (18, "A", "changed", ["ambient_temp"], 1.0), (25, "B", "new", None, 2.0)]
    assert len(rollups) == 1
