"""DuckDB SQL stating what the telemetry jobs return.

Each constant states what a job returns with a different algorithm: the
nearest-time join is a range join ranked by distance, grids come from
integer arithmetic.  Tests run them over the same tables and compare.
"""

# Shared steps: deduplicated feeds, nearest row per distinct reading time,
# the merged stage, 15-minute slots.
_FEEDS = """
wx AS (
  SELECT timestamp, ambient_temp, wind_speed, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY seq) AS rn
    FROM weather_obs WHERE timestamp IS NOT NULL) WHERE rn = 1),
irr AS (
  SELECT timestamp, ghi AS irradiance FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY seq) AS rn
    FROM irradiance_obs WHERE timestamp IS NOT NULL) WHERE rn = 1),
lt AS (SELECT DISTINCT timestamp FROM inverter_log WHERE timestamp IS NOT NULL),
wx_pick AS (
  SELECT t, ambient_temp, wind_speed, humidity FROM (
    SELECT lt.timestamp AS t, wx.ambient_temp, wx.wind_speed, wx.humidity,
           row_number() OVER (PARTITION BY lt.timestamp
             ORDER BY abs(epoch_us(wx.timestamp) - epoch_us(lt.timestamp)), wx.timestamp) AS rk
    FROM lt JOIN wx ON wx.timestamp BETWEEN lt.timestamp - INTERVAL 15 MINUTE
                                        AND lt.timestamp + INTERVAL 15 MINUTE)
  WHERE rk = 1),
irr_pick AS (
  SELECT t, irradiance FROM (
    SELECT lt.timestamp AS t, irr.irradiance,
           row_number() OVER (PARTITION BY lt.timestamp
             ORDER BY abs(epoch_us(irr.timestamp) - epoch_us(lt.timestamp)), irr.timestamp) AS rk
    FROM lt JOIN irr ON irr.timestamp BETWEEN lt.timestamp - INTERVAL 15 MINUTE
                                          AND lt.timestamp + INTERVAL 15 MINUTE)
  WHERE rk = 1)
"""

_MERGED = """
merged AS (
  SELECT i.source_id, i.timestamp,
         CASE WHEN isnan(i.energy) THEN NULL ELSE i.energy END AS energy,
         CASE WHEN isnan(i.dc_voltage) THEN NULL ELSE i.dc_voltage END AS dc_voltage,
         CASE WHEN isnan(i.module_temp) THEN NULL ELSE i.module_temp END AS module_temp,
         i.status,
         CASE WHEN isnan(w.ambient_temp) THEN NULL ELSE w.ambient_temp END AS ambient_temp,
         CASE WHEN isnan(w.wind_speed) THEN NULL ELSE w.wind_speed END AS wind_speed,
         CASE WHEN isnan(w.humidity) THEN NULL ELSE w.humidity END AS humidity,
         CASE WHEN isnan(r.irradiance) THEN NULL ELSE r.irradiance END AS irradiance,
         i.received_at
  FROM inverter_log i
  LEFT JOIN wx_pick w ON w.t = i.timestamp
  LEFT JOIN irr_pick r ON r.t = i.timestamp)
"""

_ALIGNED = """
aligned AS (
  SELECT source_id, slot AS timestamp,
         coalesce(sum(energy), 0) AS energy,
         avg(dc_voltage) AS dc_voltage, avg(module_temp) AS module_temp,
         arg_min(status, (timestamp, received_at, status)) FILTER (WHERE status IS NOT NULL) AS status,
         avg(ambient_temp) AS ambient_temp, avg(wind_speed) AS wind_speed,
         avg(humidity) AS humidity, avg(irradiance) AS irradiance
  FROM (SELECT *, make_timestamp(epoch_us(timestamp) - (epoch_us(timestamp) % 900000000)) AS slot
        FROM merged WHERE timestamp IS NOT NULL AND source_id IS NOT NULL)
  GROUP BY source_id, slot)
"""


def rollup_sql(period_expr: str) -> str:
    """Rollup of the aligned slots per source and the period given by ``period_expr``
    (an expression over the slot column ``timestamp``)."""
    return f"""
WITH {_FEEDS}, {_MERGED}, {_ALIGNED}
SELECT CAST(period AS TIMESTAMP) AS timestamp, source_id,
       sum(energy) AS energy,
       avg(dc_voltage) AS dc_voltage, avg(module_temp) AS module_temp,
       arg_min(status, timestamp) FILTER (WHERE status IS NOT NULL) AS status,
       avg(ambient_temp) AS ambient_temp, avg(wind_speed) AS wind_speed,
       avg(humidity) AS humidity, avg(irradiance) AS irradiance,
       CAST(count(*) AS BIGINT) AS observation_count
FROM (SELECT *, {period_expr} AS period FROM aligned)
GROUP BY source_id, period
"""


DAILY_PLANT_ROLLUP = rollup_sql("CAST(CAST(timestamp AS DATE) AS TIMESTAMP)")
HOURLY_ROLLUP = rollup_sql("date_trunc('hour', timestamp)")
SIX_HOUR_ROLLUP = rollup_sql("make_timestamp(epoch_us(timestamp) - (epoch_us(timestamp) % 21600000000))")
WEEKLY_ROLLUP = rollup_sql("date_trunc('week', timestamp)")
WEEK_ENDING_WEDNESDAY_ROLLUP = rollup_sql(
    "CAST(CAST(timestamp AS DATE) - CAST((isodow(timestamp) + 3) % 7 AS INTEGER) AS TIMESTAMP)")
MONTHLY_ROLLUP = rollup_sql("date_trunc('month', timestamp)")
QUARTERLY_ROLLUP = rollup_sql("date_trunc('quarter', timestamp)")
YEARLY_ROLLUP = rollup_sql("date_trunc('year', timestamp)")

DAILY_ENERGY_WITH_TEMPERATURE = f"""
WITH {_FEEDS}, {_MERGED}, {_ALIGNED}
SELECT CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS timestamp, source_id,
       sum(energy) AS energy, avg(ambient_temp) AS ambient_temp,
       CAST(count(*) AS BIGINT) AS observation_count
FROM aligned GROUP BY 1, 2
"""

MERGED_STAGE = f"""
WITH {_FEEDS}, {_MERGED}
SELECT source_id, timestamp, energy AS energy, dc_voltage AS dc_voltage,
       module_temp AS module_temp, status, ambient_temp AS ambient_temp,
       wind_speed AS wind_speed, humidity AS humidity,
       irradiance AS irradiance
FROM merged
"""

ALIGN_TO_GRID = f"""
WITH {_FEEDS}, {_MERGED}, {_ALIGNED}
SELECT source_id, timestamp, energy AS energy, dc_voltage AS dc_voltage,
       module_temp AS module_temp, status, ambient_temp AS ambient_temp,
       wind_speed AS wind_speed, humidity AS humidity,
       irradiance AS irradiance
FROM aligned
"""

DEDUPE_WEATHER = """
SELECT seq, station_id, timestamp, ambient_temp, wind_speed, humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY seq) AS rn
  FROM weather_obs WHERE timestamp IS NOT NULL) WHERE rn = 1
"""

NEAREST_WEATHER = f"""
WITH {_FEEDS}
SELECT i.*, w.ambient_temp AS ambient_temp, w.wind_speed AS wind_speed,
       w.humidity AS humidity
FROM inverter_log i LEFT JOIN wx_pick w ON w.t = i.timestamp
"""

IRRADIANCE_ENRICHMENT = f"""
WITH {_FEEDS}
SELECT i.source_id, i.timestamp, i.energy AS energy, i.dc_voltage AS dc_voltage,
       i.module_temp AS module_temp, i.status, r.irradiance AS irradiance
FROM inverter_log i LEFT JOIN irr_pick r ON r.t = i.timestamp
"""

ENVIRONMENT_ENRICHMENT = f"""
WITH {_FEEDS},
irr_env AS (
  SELECT timestamp, ghi, dni, poa_irradiance FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY seq) AS rn
    FROM irradiance_obs WHERE timestamp IS NOT NULL) WHERE rn = 1),
env_pick AS (
  SELECT t, ghi, dni, poa_irradiance FROM (
    SELECT lt.timestamp AS t, e.ghi, e.dni, e.poa_irradiance,
           row_number() OVER (PARTITION BY lt.timestamp
             ORDER BY abs(epoch_us(e.timestamp) - epoch_us(lt.timestamp)), e.timestamp) AS rk
    FROM lt JOIN irr_env e ON e.timestamp BETWEEN lt.timestamp - INTERVAL 15 MINUTE
                                            AND lt.timestamp + INTERVAL 15 MINUTE)
  WHERE rk = 1)
SELECT i.source_id, i.timestamp, i.energy AS energy, i.dc_voltage AS dc_voltage,
       i.module_temp AS module_temp, i.status,
       w.ambient_temp AS ambient_temp, w.wind_speed AS wind_speed,
       w.humidity AS humidity, e.ghi AS ghi, e.dni AS dni,
       e.poa_irradiance AS poa_irradiance
FROM inverter_log i
LEFT JOIN wx_pick w ON w.t = i.timestamp
LEFT JOIN env_pick e ON e.t = i.timestamp
"""

STAGE_OUTPUTS = f"""
WITH {_FEEDS}, {_MERGED}, {_ALIGNED},
daily AS (SELECT CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS d, source_id, sum(energy) AS energy
          FROM aligned GROUP BY 1, 2)
SELECT 'merged' AS stage, CAST(count(*) AS BIGINT) AS row_count, sum(energy) AS energy_total FROM merged
UNION ALL
SELECT 'aligned', CAST(count(*) AS BIGINT), sum(energy) FROM aligned
UNION ALL
SELECT 'aggregated', CAST(count(*) AS BIGINT), sum(energy) FROM daily
"""

_DAILY = """
daily AS (
  SELECT CAST(CAST(timestamp AS DATE) AS TIMESTAMP) AS timestamp, source_id,
         sum(energy) AS energy, avg(dc_voltage) AS dc_voltage, avg(module_temp) AS module_temp,
         arg_min(status, timestamp) FILTER (WHERE status IS NOT NULL) AS status,
         avg(ambient_temp) AS ambient_temp, avg(wind_speed) AS wind_speed,
         avg(humidity) AS humidity, avg(irradiance) AS irradiance,
         count(*) AS observation_count
  FROM aligned GROUP BY 2, 1)
"""

# Prefix defining the CTEs wx, irr, merged, aligned and daily.
WITH_DAILY = f"WITH {_FEEDS}, {_MERGED}, {_ALIGNED}, {_DAILY}"
