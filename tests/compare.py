"""Compare a Spark DataFrame with rows from DuckDB, order-insensitively."""

import datetime
import math
import os

import duckdb

TABLES = ("inverter_log", "weather_obs", "irradiance_obs", "source_files", "meter_lines",
          "mapping_replies")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):  # a Spark row is a tuple
        return tuple(_plain(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _order(row):
    """Keys first: sums differ in their last digits when rows are added in another order."""
    floats = [round(v, 3) for v in row if isinstance(v, float)]
    return repr([v for v in row if not isinstance(v, float)]), repr(floats)


def rows_of_spark(df):
    return sorted((_plain(r) for r in df.collect()), key=_order)


def rows_of_duck(con, sql):
    return sorted((_plain(r) for r in con.execute(sql).fetchall()), key=_order)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def assert_rows(got, want):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_same(df, con, sql):
    assert_rows(rows_of_spark(df), rows_of_duck(con, sql))
