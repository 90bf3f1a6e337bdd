"""Mapping-plan parsing and repair on hand-built documents (made up for the test)."""

from pyspark.sql import functions as F

from pvfleet.plans.ingest import plan_daily, plan_suppliers
from pvfleet.plans.parse import plan_entries, plan_overview
from pvfleet.plans.resolve import resolve_entries

BODY = '''{"files": [
  {"filename": "a.xlsx", "source_id": "P1", "ignored_columns": ["Parameter"],
   "column_mapping": {"Timestamp": "timestamp", "Date": "timestamp",
                      "Meter reading": "energy", "Net Energy": "energy",
                      "t2": "ambient_temp", "t1": "ambient_temp"}},
  {"filename": "b.csv"}]}'''

DOCS = [(0, BODY), (1, "Here is the plan: " + BODY + " Thanks."), (2, "```\n" + BODY + "\n```"),
        (3, "Plan:\n```json\n" + BODY + "\n```\nDone."), (4, "no plan in this reply"),
        (5, '{"files": [{"filename": "x"},]}'), (6, '{"files": []}')]


def _docs(spark):
    return spark.createDataFrame(DOCS, "reply_id long, text string").withColumn(
        "file_ids", F.array(F.lit(10), F.lit(11)))


def test_all_wrappings_give_the_same_plan(spark):
    rows = resolve_entries(plan_entries(_docs(spark))).orderBy("reply_id", "entry_index").collect()
    assert sorted({r["reply_id"] for r in rows}) == [0, 1, 2, 3]
    for r in rows:
        if r["entry_index"] == 0:
            assert r["column_mapping"] == {"Date": "timestamp", "Net Energy": "energy", "t2": "ambient_temp"}
            assert r["ignored_columns"] == ["Parameter", "Timestamp", "Meter reading", "t1"]
            assert r["source_id"] == "P1"
        else:
            assert r["column_mapping"] == {} and r["source_id"] == "SOURCE_1"
            assert (r["file_type"], r["confidence"], r["filename"]) == ("unknown", "medium", "b.csv")


def test_failures_are_reported_not_raised(spark):
    rows = {r["reply_id"]: r for r in plan_entries(_docs(spark)).collect()}
    assert rows[4]["entry_index"] is None and rows[4]["error"]
    assert rows[5]["entry_index"] is None and rows[5]["error"]
    assert 6 not in rows


def test_overview(spark):
    rows = {r["reply_id"]: r for r in plan_overview(_docs(spark)).collect()}
    assert rows[0]["parsed"] and rows[0]["file_count"] == 2 and rows[0]["warnings"] == []
    assert not rows[4]["parsed"] and rows[4]["analysis_summary"] is None
    assert rows[6]["parsed"] and rows[6]["file_count"] == 0
    assert all(r["paired_files"] == 2 for r in rows.values())


def test_the_earlier_entry_of_a_plan_supplies_the_weather(spark):
    """Entries name files in another order than their ids."""
    files = spark.createDataFrame([(3, "inv", ["t", "e"]), (2, "first", ["t", "a"]), (1, "second", ["t", "a"])], "file_id long, file_name string, headers array<string>")
    lines = spark.createDataFrame([(3, 1, ["2025-03-01 10:00", "5"]), (2, 1, ["2025-03-01 10:00", "20"]), (1, 1, ["2025-03-01 10:00", "10"])],
                                  "file_id long, line_no long, cells array<string>")
    entries = [(7, i, f, "P", {"t": "timestamp", target: field}, role) for i, (f, target, field, role) in enumerate(
        [(3, "e", "energy", "inverter"), (2, "a", "ambient_temp", "environment"), (1, "a", "ambient_temp", "environment")])]
    paired = spark.createDataFrame(entries, "reply_id long, entry_index int, file_id long, source_id string, column_mapping map<string,string>, role string")
    (row,) = plan_daily(paired, files, lines).collect()
    assert (row.energy, row.ambient_temp) == (5.0, 20.0)


def test_lent_lines_are_found_without_a_join(spark):
    """Each measure comes from the first environment entry that has it; lines of other entries are never moved."""
    rows = [(7, 1, "2025-03-01 10:00", 20.0, 1.0, ["ambient_temp"]), (7, 1, "2025-03-01 10:00", 10.0, 2.0, ["wind_speed"]), (8, 1, None, 5.0, 3.0, [])]
    readings = spark.createDataFrame(rows, "reply_id long, line_no long, timestamp string, ambient_temp double, wind_speed double, lends array<string>")
    readings = readings.select("*", *[F.lit(None).cast("double").alias(c) for c in ("energy", "irradiance", "module_temp", "humidity")])
    lent = {s.columns[0]: s.df for s in plan_suppliers(readings)}
    assert {c: [r[c] for r in df.collect()] for c, df in lent.items() if not df.isEmpty()} == {"ambient_temp": [20.0], "wind_speed": [2.0]}
    assert not any(word in df._jdf.queryExecution().executedPlan().toString() for df in lent.values() for word in ("Join", "Exchange"))
