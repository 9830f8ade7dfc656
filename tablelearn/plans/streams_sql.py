"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from tablelearn.plans.observations_sql import CURRENT_ROWS

STREAM_STATION_DAILY_COUNTS_SQL = "WITH" + CURRENT_ROWS + """
SELECT station_id, CAST(timezone('UTC', observed_at) AS DATE) AS obs_date, count(*) AS n_obs,
       count(*) FILTER (WHERE lower(trim(play)) = 'yes') AS n_yes,
       count(*) FILTER (WHERE lower(trim(play)) = 'no') AS n_no,
       count(*) FILTER (WHERE lower(trim(play)) IS NULL OR lower(trim(play)) NOT IN ('yes', 'no')) AS n_unlabelled
FROM cur WHERE observed_at IS NOT NULL GROUP BY ALL"""

STREAM_LABEL_SHARE_WEEKLY_SQL = "WITH" + CURRENT_ROWS + """,
l AS (
  SELECT CAST(date_trunc('week', CAST(timezone('UTC', observed_at) AS DATE)) AS DATE) AS week_start,
         lower(trim(play)) AS p
  FROM cur WHERE observed_at IS NOT NULL AND lower(trim(play)) IN ('yes', 'no')
)
SELECT week_start, count(*) AS n, count(*) FILTER (WHERE p = 'yes') AS n_yes,
       count(*) FILTER (WHERE p = 'yes') / count(*) AS share_yes
FROM l GROUP BY week_start"""

STATION_OUTAGE_MONITOR_SQL = "WITH" + CURRENT_ROWS + """,
t AS (SELECT DISTINCT station_id, observed_at FROM cur WHERE observed_at IS NOT NULL),
g AS (
  SELECT station_id, observed_at AS silent_from,
         lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS silent_until
  FROM t
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 3600000000.0 AS silent_hours
FROM g WHERE epoch_us(silent_until) - epoch_us(silent_from) > 43200000000"""
