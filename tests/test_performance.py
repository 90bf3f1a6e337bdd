"""Performance reports against plain Python over a small fleet, which is made up for the test."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from pvfleet.operators import performance
from pvfleet.plans import compare, summaries

SLOT = dt.timedelta(minutes=15)


@pytest.fixture(scope="module")
def fleet(spark):
    """Rows of ``site, source, time, energy``: sources with gaps of minutes and of weeks, repeats, NaN and missing values."""
    pick, rows, start = random.Random(4), [], dt.datetime(2025, 3, 20)
    for n, (site, source) in enumerate([("x", "a"), ("x", "b"), ("x", "a "), ("y", "a")]):
        for day in range(45):
            if pick.random() < 0.1 or source == "b" and 12 <= day < 35:
                continue
            for slot in range(36, 48):
                if pick.random() < 0.8:
                    energy = pick.choice([None, math.nan, -1.0, 500.0]) if pick.random() < 0.08 else round(pick.uniform(1, 3) * (n + 1), 2)
                    rows += [(site, source, start + dt.timedelta(days=day) + slot * SLOT + dt.timedelta(minutes=pick.randint(0, 14)), energy)] * pick.choice([1, 1, 1, 2])
    rows.append(("x", "a", None, 9.0))
    return rows, spark.createDataFrame(rows, "site_code string, source_id string, timestamp timestamp_ntz, energy double")


def total(values):
    known = [v for v in values if v is not None and not math.isnan(v)]
    return sum(known) if known else None


def grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        if r[2] is not None:
            out[key(r)].append(r[3])
    return {k: total(v) for k, v in out.items()}


def same(a, b):
    return a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_peers(fleet):
    rows, readings = fleet
    daily = {k: v for k, v in grouped(rows, lambda r: (r[0], r[1], r[2].date())).items() if v is not None}
    own = {}
    for (site, source, day), energy in daily.items():
        usual = median(v for (s, o, d), v in daily.items() if (s, o) == (site, source) and abs((d - day).days) <= 15)
        own[site, source, day] = usual, energy / usual if usual > 0 else None
    found = {(r.site_code, r.source_id, r.day): r for r in performance.peer_performance(readings).collect()}
    assert found.keys() == daily.keys()
    for (site, source, day), r in found.items():
        peers = [i for (s, _, d), (_, i) in own.items() if (s, d) == (site, day) and i is not None]
        index = median(peers) if peers else None
        relative = own[site, source, day][1] / index if index and index > 0 and own[site, source, day][1] is not None else None
        want = (daily[site, source, day], *own[site, source, day], index, relative, len(peers))
        assert all(map(same, (r.energy, r.usual_energy, r.own_index, r.site_index, r.relative_index, r.sources), want))


def test_outages(fleet):
    rows, readings = fleet
    slots = grouped(rows, lambda r: (r[1], r[2] - dt.timedelta(minutes=r[2].minute % 15)))
    want = {}
    for source in {s for s, _ in slots}:
        times = sorted(t for s, t in slots if s == source)
        for a, b in zip(times, times[1:]):
            missing = [a + i * SLOT for i in range(1, (b - a) // SLOT)]
            if missing:
                near = [[v for d in range(-7, 8) if d and (v := slots.get((source, t + dt.timedelta(days=d)))) is not None] for t in missing]
                estimates = [median(v) for v in near if len(v) >= 3]
                want[source, a + SLOT] = (b, len(missing), len(estimates), sum(estimates) if estimates else None)
    found = {(r.source_id, r.gap_start): tuple(r)[2:] for r in performance.outage_energy_loss(readings).collect()}
    assert found.keys() == want.keys() and all(all(map(same, found[k], want[k])) for k in want)
    assert any(n > 1400 and e for _, n, e, _ in want.values())


def test_forecasts_use_only_the_week_before(fleet):
    rows, readings = fleet
    daily = {k: v or 0.0 for k, v in grouped(rows, lambda r: (r[1], r[2].date())).items()}
    days = {(s, d + dt.timedelta(days=n)) for s, d in daily for n in (0, 1)}
    before = {k: [daily.get((k[0], k[1] - dt.timedelta(days=n))) for n in range(1, 8)] for k in days}
    want = {k: (daily.get(k), (sum(v) / 7 + median(v)) / 2) for k, v in before.items() if None not in v}
    found = {(r.source_id, r.day): (r.energy, r.forecast) for r in performance.day_ahead_forecast(readings).collect()}
    assert found.keys() == want.keys() and all(all(map(same, found[k], want[k])) for k in want)


def test_one_origin_settles_a_day(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    log = spark.createDataFrame([("a", noon, 1.0, 7), ("a", noon, 1.0, 7), ("a", noon, 1.0, 8), ("b", noon, math.nan, 7)],
                                "source_id string, timestamp timestamp_ntz, energy double, batch_id long")
    files = spark.createDataFrame([("a", noon, 3.0, 5), ("a", noon, 3.0, 5), ("b", noon, 4.0, 9), ("b", noon, 5.0, 6), ("b", None, 6.0, 6), ("c", noon, None, 6)],
                                  "source_id string, timestamp timestamp_ntz, energy double, file_id long")
    found = {r.source_id: tuple(r)[2:] for r in performance.settled_daily_energy(log, files).collect()}
    assert found == {"a": (None, 2, 2.0, 7.0), "b": (6, 1, 5.0, 4.0), "c": (6, 0, 0.0, 0.0)}


def test_mappings_are_compared_header_by_header(spark, tmp_path):
    files = spark.createDataFrame([(1, "p_data.csv", "csv", ["date", "kwh", "kwh", "lifetime_value"])], "file_id long, file_name string, file_format string, headers array<string>")
    lines = spark.createDataFrame([(1, 1, ["2025-03-01", "1", "8", "50"]), (1, 2, ["2025-03-02", "x", "8", "60"]), (1, 3, [None, "4", "8", "70"])],
                                  "file_id long, line_no long, cells array<string>")
    plans = [{"date": "timestamp", "kwh": "energy"}, {"date": "timestamp", "lifetime_value": "energy", "kwh": "power", "KWH": "humidity"}, {}]
    paired = spark.createDataFrame([(i, 0, 1, p) for i, p in enumerate(plans)], "reply_id long, entry_index int, file_id long, column_mapping map<string,string>")
    found = {r.reply_id: tuple(r)[3:] for r in compare.compare_mappings(paired, files, lines, str(tmp_path / "work")).collect()}
    assert found == {0: ([], 2, 2, 1.0, 1.0), 1: (["kwh", "lifetime_value"], 2, 2, 110.0, 1.0), 2: (["date", "kwh"], 0, 2, 0.0, 1.0)}


def test_summaries_of_files_merge(spark, tmp_path):
    """Files that are added in two steps give what all cells give; large columns within the allowed error."""
    pick = random.Random(8)
    cells = {i: [[str(pick.randint(0, 5000)), pick.choice(["ok", " ok", "NaN", None])][:pick.choice([1, 2])] for _ in range(3000)] for i in (1, 2, 3)}
    files = spark.createDataFrame([(i, ["n", "s"]) for i in cells] + [(4, ["s", "s", "other"])], "file_id long, headers array<string>")
    lines = spark.createDataFrame([(i, k, c) for i, own in cells.items() for k, c in enumerate(own)] + [(4, 1, ["1", "7.5"])], "file_id long, line_no long, cells array<string>")
    store = str(tmp_path / "store")
    for known in ("file_id IN (2, 4)", "true", "true"):
        summaries.add_summaries(store, files.where(known), lines)
    found = {r.column_name: tuple(r)[1:] for r in summaries.profile_from_summaries(spark, store).collect()}
    numbers = sorted(float(c[0]) for own in cells.values() for c in own)
    assert found["n"][:5] == (3, 9000, 0, 9000, numbers[0]) and found["n"][6] == numbers[-1]
    assert numbers[int(4500 - 180)] <= found["n"][5] <= numbers[4500 + 180] and abs(found["n"][7] / len(set(numbers)) - 1) < 0.1
    missing = sum(len(c) < 2 or c[1] in ("NaN", None) for own in cells.values() for c in own)
    assert found["s"] == (4, 9002, missing, 2, 1.0, found["s"][5], 7.5, 4) and found["s"][5] in (1.0, 7.5)
    assert found["other"] == (1, 1, 1, 0, None, None, None, 0)
