import math

import pytest

from pvfleet.jobs import reports as rj
from pvfleet.jobs import reports_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (rj.energy_summary, sql.ENERGY_SUMMARY),
    (rj.alignment_summary, sql.ALIGNMENT_SUMMARY),
    (rj.production_series, sql.PRODUCTION_SERIES),
    (rj.monthly_pivot, sql.MONTHLY_PIVOT),
    (rj.source_share, sql.SOURCE_SHARE),
    (rj.weekday_profile, sql.WEEKDAY_PROFILE),
    (rj.energy_histogram, sql.ENERGY_HISTOGRAM),
    (rj.validate, sql.VALIDATE),
    (rj.missing_by_column, sql.MISSING_BY_COLUMN),
    (rj.coverage_by_source, sql.COVERAGE_BY_SOURCE),
    (rj.quarantine_invalid_readings, sql.QUARANTINE_INVALID_READINGS),
    (rj.repeated_rows_by_source, sql.REPEATED_ROWS_BY_SOURCE),
    (rj.late_row_report, sql.LATE_ROW_REPORT),
    (rj.site_daily_energy, sql.SITE_DAILY_ENERGY),
    (rj.grid_gaps, sql.GRID_GAPS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES[7:], ids=[c[0].__name__ for c in CASES[7:]])
def test_job_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), duck(odd_dir), query)


def test_report_bundle_counts_each_report(spark, sf001):
    got = {r["report"]: r["row_count"] for r in rj.report_bundle(spark, sf001).collect()}
    assert set(got) == set(rj.REPORTS)
    assert got["production_series"] == rj.production_series(spark, sf001).count()
    assert got["energy_histogram"] % 30 == 0


def test_distinct_sources_within_five_percent(spark, sf001):
    approx = rj.distinct_sources_per_day_approx(spark, sf001)
    exact = duck(sf001).execute(
        "SELECT CAST(timestamp AS DATE), count(DISTINCT source_id), count(*) FROM inverter_log "
        "WHERE timestamp IS NOT NULL GROUP BY 1").fetchall()
    got = {r["day"]: (r["approx_sources"], r["readings"]) for r in approx.collect()}
    assert len(got) == len(exact)
    for day, n, readings in exact:
        assert abs(got[day][0] - n) <= 0.05 * n
        assert got[day][1] == readings


def test_quantiles_rank_within_one_percent(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT source_id, list_sort(list(energy)) FROM inverter_log "
        "WHERE energy > 0 AND NOT isnan(energy) GROUP BY 1").fetchall()
    got = {r["source_id"]: r for r in rj.energy_quantiles_approx(spark, sf001).collect()}
    assert len(got) == len(rows)
    for source, values in rows:
        n = len(values)
        assert got[source]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = max(1, math.ceil(q * n))
            v = got[source][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{name} of {source} is not one of its values"
            slack = 0 if n < 100 else 0.01 * n
            assert min(abs(r - exact_rank) for r in ranks) <= slack
