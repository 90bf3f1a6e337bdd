"""Uploaded-file operators against hand-built cases and brute-force Python versions."""

import datetime

import pytest
from pyspark.sql import functions as F

from pvfleet.fields import FIELDS
from pvfleet.functions.parsing import parse_number, parse_timestamp, source_from_filename
from pvfleet.jobs import uploads as uj
from pvfleet.sources.uploads import auto_map, file_catalog, role_of
from tests.compare import duck


def brute_auto_map(headers):
    """Straight loop over headers and fields, as the keyword rules read."""
    targets = [None] * len(headers)
    file_type = "unknown"
    for i, h in enumerate(headers):
        low = (h or "").lower()
        for f in FIELDS:
            if f.name in targets:
                continue
            if not any(k in low for k in f.keywords):
                continue
            if any(x in low for x in f.excludes) or (f.requires and f.requires not in low):
                continue
            targets[i] = f.name
            if f.file_type == "inverter":
                file_type = "inverter"
            elif f.file_type and file_type == "unknown":
                file_type = f.file_type
    return targets, file_type


HEADER_SETS = [
    ["Date", "Time of Day", "Meter ID", "Quantity", "Register", "Net Export (kWh)"],
    ["lifetime_energy", "date"],
    ["time", "grid_voltage", "kwh"],
    ["time", "pf_value", "voltage_value", "kwh"],
    ["time", "kvarh_value"],
    ["time", "humidity", "humidity_2"],
    ["time", "air_temp"],
    ["time", "ambient_temp", "ghi"],
    ["time", "ghi", "ambient_temp"],
    ["time", "dni_irradiance", "poa_irradiance"],
]

EXPECTED = [
    (["timestamp", None, "source_id", None, None, "energy"], "inverter", "inverter"),
    (["energy", "timestamp"], "inverter", "inverter"),
    (["timestamp", "source_id", "energy"], "inverter", "inverter"),
    (["timestamp", None, None, "energy"], "inverter", "inverter"),
    (["timestamp", "humidity"], "inverter", "inverter"),
    (["timestamp", "humidity", "source_id"], "unknown", "environment"),
    (["timestamp", None], "unknown", "environment"),
    (["timestamp", "ambient_temp", "irradiance"], "environment", "environment"),
    (["timestamp", "irradiance", "ambient_temp"], "irradiance", "irradiance"),
    (["timestamp", None, "irradiance"], "irradiance", "irradiance"),
]


def test_header_sets_map_as_traced(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(HEADER_SETS)], "i int, headers array<string>")
    m = auto_map(F.col("headers"))
    has_energy = F.array_contains(m["targets"], "energy")
    rows = df.select("i", m["targets"].alias("t"), m["file_type"].alias("ft"),
                     role_of(m["file_type"], F.coalesce(has_energy, F.lit(False))).alias("role")).orderBy("i").collect()
    for row, (targets, ftype, role) in zip(rows, EXPECTED):
        assert (list(row["t"]), row["ft"], row["role"]) == (targets, ftype, role)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_auto_map_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r["file_id"], r["column_position"]): (r["target"], r["file_type"])
           for r in uj.auto_map_columns(spark, data_dir).collect()}
    files = duck(data_dir).execute("SELECT file_id, headers FROM source_files").fetchall()
    for file_id, headers in files:
        targets, ftype = brute_auto_map(headers)
        for i, t in enumerate(targets):
            assert got[(file_id, i)] == (t, ftype)


def test_timestamp_and_number_cases(spark):
    cases = [("01/03/2024", datetime.datetime(2024, 3, 1)), ("01-03-2024", datetime.datetime(2024, 3, 1)),
             ("01.03.2024", datetime.datetime(2024, 3, 1)), ("1 Mar 2024", datetime.datetime(2024, 3, 1)),
             ("1/3/2024 9:05", datetime.datetime(2024, 3, 1, 9, 5)),
             ("01/03/2024 1:05 PM", datetime.datetime(2024, 3, 1, 13, 5)),
             ("03/13/2024 10:00:05", datetime.datetime(2024, 3, 13, 10, 0, 5)),
             ("2024-03-02 12:00:00", datetime.datetime(2024, 3, 2, 12)),
             ("10/03/2024 02:37", datetime.datetime(2024, 3, 10, 2, 37)),
             ("31/02/2024", None), ("junk", None), ("12:00", None), (None, None),
             ("12/06/2025 12:10 AM", datetime.datetime(2025, 6, 12, 0, 10))]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [want for _, want in cases]
    nums = [(" 1.5 ", 1.5), ("1e3", 1000.0), ("bad", None), ("1,234", None), ("1d", None), ("2f", None),
            ("NaN", None), ("", None), ("-.5", -0.5)]
    df = spark.createDataFrame([(s,) for s, _ in nums], "s string")
    assert [r[0] for r in df.select(parse_number(F.col("s"))).collect()] == [w for _, w in nums]


def test_source_from_filename_cases(spark):
    names = [("2105_inv01_data.csv", "2105_INV01"), ("my_database.csv", "MYBASE"), ("a.CSV", "A.CSV"),
             ("a b+c.csv", "A B+C")]
    df = spark.createDataFrame([(n,) for n, _ in names], "n string")
    assert [r[0] for r in df.select(source_from_filename(F.col("n"))).collect()] == [w for _, w in names]


def test_standardised_rows_keep_line_count(spark, sf001):
    std = uj.standardise_readings(spark, sf001)
    lines = duck(sf001).execute("SELECT count(*) FROM (SELECT DISTINCT file_id, line_no FROM meter_lines)").fetchone()[0]
    assert std.count() == lines


def test_union_sources_row_count(spark, sf001):
    con = duck(sf001)
    logger = con.execute("SELECT count(*) FROM inverter_log").fetchone()[0]
    roles = {r["file_id"]: r["role"] for r in file_catalog(spark.read.parquet(f"{sf001}/source_files.parquet")).collect()}
    inverter_ids = [f for f, role in roles.items() if role == "inverter"]
    files = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT file_id, line_no FROM meter_lines "
        f"WHERE file_id IN ({','.join(map(str, inverter_ids)) or 'NULL'}))").fetchone()[0]
    assert uj.union_sources(spark, sf001).count() == logger + files


def test_infer_types_brute_force(spark, sf001):
    import re
    markers = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    number = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    con = duck(sf001)
    got = {(r["file_id"], r["column_position"]): r["inferred_type"]
           for r in uj.infer_column_types(spark, sf001).collect()}
    for file_id, headers in con.execute("SELECT file_id, headers FROM source_files").fetchall():
        cells = con.execute(f"SELECT cells FROM meter_lines WHERE file_id = {file_id}").fetchall()
        for i in range(len(headers)):
            col = [c[0][i] if i < len(c[0]) else None for c in cells]
            present = [v for v in col if v is not None and v not in markers]
            if all(number.match(v) for v in present):
                want = "numeric"
            elif all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in present):
                want = "boolean"
            else:
                want = "string"
            assert got[(file_id, i)] == want
