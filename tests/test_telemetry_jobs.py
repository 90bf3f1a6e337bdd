import pytest

from pvfleet.jobs import telemetry as tj
from pvfleet.jobs import telemetry_sql as sql
from tests.compare import assert_same, duck

CASES = [
    (tj.dedupe_weather, sql.DEDUPE_WEATHER),
    (tj.nearest_weather, sql.NEAREST_WEATHER),
    (tj.irradiance_enrichment, sql.IRRADIANCE_ENRICHMENT),
    (tj.environment_enrichment, sql.ENVIRONMENT_ENRICHMENT),
    (tj.merged_stage, sql.MERGED_STAGE),
    (tj.aligned_stage, sql.ALIGN_TO_GRID),
    (tj.daily_plant_rollup, sql.DAILY_PLANT_ROLLUP),
    (tj.daily_energy_with_temperature, sql.DAILY_ENERGY_WITH_TEMPERATURE),
    (tj.rollup_hourly, sql.HOURLY_ROLLUP),
    (tj.rollup_six_hour, sql.SIX_HOUR_ROLLUP),
    (tj.rollup_weekly, sql.WEEKLY_ROLLUP),
    (tj.rollup_week_ending_wednesday, sql.WEEK_ENDING_WEDNESDAY_ROLLUP),
    (tj.rollup_monthly, sql.MONTHLY_ROLLUP),
    (tj.rollup_quarterly, sql.QUARTERLY_ROLLUP),
    (tj.rollup_yearly, sql.YEARLY_ROLLUP),
    (tj.stage_outputs, sql.STAGE_OUTPUTS),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, sf001, job, query):
    assert_same(job(spark, sf001), duck(sf001), query)


@pytest.mark.parametrize("job,query", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), duck(odd_dir), query)
