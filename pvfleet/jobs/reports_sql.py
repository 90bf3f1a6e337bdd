"""DuckDB SQL stating what the report and data-quality jobs return."""

from pvfleet.jobs.telemetry_sql import WITH_DAILY

ENERGY_SUMMARY = WITH_DAILY + """
SELECT source_id, false AS is_total, sum(energy) AS energy, min(timestamp) AS first_period,
       max(timestamp) AS last_period, CAST(count(*) AS BIGINT) AS rows
FROM daily GROUP BY source_id
UNION ALL
SELECT NULL, true, sum(energy), min(timestamp), max(timestamp), CAST(count(*) AS BIGINT)
FROM daily
"""

ALIGNMENT_SUMMARY = WITH_DAILY + """
SELECT CAST(count(*) AS BIGINT) AS row_count, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, sum(energy) AS total_energy
FROM aligned
"""

PRODUCTION_SERIES = WITH_DAILY + """
SELECT source_id, timestamp, energy AS energy,
       (SELECT sum(energy) FROM daily) AS total_energy
FROM daily WHERE energy > 0
"""

MONTHLY_PIVOT = WITH_DAILY + """,
m AS (SELECT DISTINCT CAST(date_trunc('month', timestamp) AS DATE) AS month FROM daily),
s AS (SELECT DISTINCT source_id FROM daily)
SELECT m.month, s.source_id, coalesce(sum(d.energy), 0) AS energy
FROM m CROSS JOIN s
LEFT JOIN daily d ON d.source_id = s.source_id AND CAST(date_trunc('month', d.timestamp) AS DATE) = m.month
GROUP BY m.month, s.source_id
"""

SOURCE_SHARE = WITH_DAILY + """
SELECT source_id, sum(energy) AS energy,
       CASE WHEN max(t.total) = 0 THEN NULL ELSE sum(energy) * 100.0 / max(t.total) END AS share_pct
FROM daily, (SELECT sum(energy) AS total FROM daily) t
GROUP BY source_id
"""

WEEKDAY_PROFILE = WITH_DAILY + """
SELECT source_id, CAST(isodow(timestamp) - 1 AS INTEGER) AS weekday, avg(energy) AS mean_energy
FROM daily WHERE energy > 0 GROUP BY 1, 2
"""

# Bin of a value = number of inner edges at or below it.
ENERGY_HISTOGRAM = WITH_DAILY + """,
pos AS (SELECT source_id, energy AS e FROM daily WHERE energy > 0),
st AS (SELECT source_id, avg(e) AS mean_energy,
              CASE WHEN min(e) = max(e) THEN min(e) - 0.5 ELSE min(e) END AS lo,
              CASE WHEN min(e) = max(e) THEN max(e) + 0.5 ELSE max(e) END AS hi
       FROM pos GROUP BY source_id),
binned AS (
  SELECT p.source_id,
         list_sum(list_transform(range(1, 30), lambda k: CAST(p.e >= k * ((st.hi - st.lo) / 30) + st.lo AS INTEGER))) AS bin
  FROM pos p JOIN st USING (source_id)),
cnt AS (SELECT source_id, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT st.*, CAST(b.range AS INTEGER) AS bin FROM st, range(0, 30) b)
SELECT g.source_id, g.bin, g.bin * ((g.hi - g.lo) / 30) + g.lo AS bin_start,
       CASE WHEN g.bin = 29 THEN g.hi ELSE (g.bin + 1) * ((g.hi - g.lo) / 30) + g.lo END AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count, g.mean_energy AS mean_energy
FROM grid g LEFT JOIN cnt c ON c.source_id = g.source_id AND c.bin = g.bin
"""

VALIDATE = """
WITH c AS (SELECT count_if(timestamp IS NULL) AS n, count_if(energy < 0) AS m FROM inverter_log),
f AS (SELECT 1 AS o, 'Found ' || n || ' null timestamps' AS finding FROM c WHERE n > 0
      UNION ALL SELECT 2, 'Found ' || m || ' negative energy values' FROM c WHERE m > 0)
SELECT CAST(row_number() OVER (ORDER BY o) - 1 AS INTEGER) AS position, finding FROM f
"""


def _missing(col: str, is_double: bool) -> str:
    test = f"{col} IS NULL" + (f" OR isnan({col})" if is_double else "")
    pct = f"100.0 * count_if({test}) / nullif(count(*), 0)"
    return (f"SELECT '{col}' AS column_name, {pct} AS missing_pct, "
            f"CASE WHEN {pct} < 10 THEN 'good' WHEN {pct} < 50 THEN 'warn' "
            f"WHEN {pct} IS NOT NULL THEN 'bad' END AS band FROM inverter_log")


MISSING_BY_COLUMN = "\nUNION ALL\n".join(
    _missing(c, c in ("energy", "dc_voltage", "module_temp"))
    for c in ("source_id", "site_code", "timestamp", "energy", "dc_voltage", "module_temp",
              "status", "received_at", "batch_id"))

COVERAGE_BY_SOURCE = """
SELECT source_id, min(timestamp) AS start, max(timestamp) AS "end", count(timestamp) AS total_rows,
       count_if(energy IS NOT NULL AND NOT isnan(energy)) AS valid_energy,
       100.0 * count_if(energy IS NOT NULL AND NOT isnan(energy)) / nullif(count(timestamp), 0)
         AS coverage_pct
FROM inverter_log GROUP BY source_id
"""

QUARANTINE_INVALID_READINGS = """
SELECT *, CASE WHEN timestamp IS NULL THEN 'null_timestamp' ELSE 'negative_energy' END AS reason
FROM inverter_log WHERE timestamp IS NULL OR energy < 0
"""

REPEATED_ROWS_BY_SOURCE = """
SELECT source_id, CAST(sum(k) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT source_id, site_code, timestamp, energy, dc_voltage, module_temp, status, received_at,
             batch_id, count(*) AS k
      FROM inverter_log GROUP BY ALL)
GROUP BY source_id
"""

LATE_ROW_REPORT = """
SELECT source_id, CAST(timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(epoch_us(received_at) - epoch_us(timestamp) > 86400000000) AS BIGINT) AS late_rows,
       max((epoch_us(received_at) - epoch_us(timestamp)) / 3600000000.0) AS max_delay_hours
FROM inverter_log WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

SITE_DAILY_ENERGY = """
SELECT site_code, CAST(timestamp AS DATE) AS day,
       coalesce(sum(CASE WHEN isnan(energy) THEN NULL ELSE energy END), 0) AS energy,
       CAST(count(DISTINCT source_id) AS BIGINT) AS reporting_sources, CAST(count(*) AS BIGINT) AS readings
FROM inverter_log WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

GRID_GAPS = """
WITH s AS (SELECT DISTINCT source_id, epoch_us(timestamp) // 900000000 AS slot
           FROM inverter_log WHERE timestamp IS NOT NULL),
l AS (SELECT source_id, slot, lag(slot) OVER (PARTITION BY source_id ORDER BY slot) AS prev FROM s)
SELECT source_id, make_timestamp((prev + 1) * 900000000) AS gap_start, make_timestamp(slot * 900000000) AS gap_end,
       CAST(slot - prev - 1 AS BIGINT) AS missing_slots
FROM l WHERE slot - prev > 1
"""
