"""Reference SQL (DuckDB dialect) for the observation jobs, used to test them.

Each constant computes the same rows as the job of the same name, over
views named after the tables. Timestamps are read as UTC.
"""

# Current rows: per obs_id the delivery with the latest ingested_at.
CURRENT_ROWS = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) AS rn FROM weather_obs
  ) WHERE rn = 1
)"""

VALID_FIVE = """
  lower(trim(temperature)) IN ('hot', 'mild', 'cool') AND lower(trim(outlook)) IN ('sunny', 'overcast', 'rain')
  AND lower(trim(humidity)) IN ('high', 'normal') AND lower(trim(windy)) IN ('false', 'true')
  AND lower(trim(play)) IN ('yes', 'no')"""

# Model rows: current rows with five valid values, in clean form, with the keyed split.
MODEL_ROWS = "WITH" + CURRENT_ROWS + """,
m AS (
  SELECT obs_id, station_id, observed_at, ingested_at,
         lower(trim(temperature)) AS temperature, lower(trim(outlook)) AS outlook,
         lower(trim(humidity)) AS humidity, lower(trim(windy)) AS windy, lower(trim(play)) AS play,
         CAST((('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT % 10000) AS INTEGER) AS bucket
  FROM cur WHERE""" + VALID_FIVE + """
)"""

PARQUET_SCAN_SQL = "SELECT * FROM weather_obs"

PREVIEW_SQL = "SELECT * FROM weather_obs ORDER BY obs_id, ingested_at LIMIT 20"

PROJECT_SQL = "SELECT obs_id, station_id, lower(trim(play)) AS play_clean FROM weather_obs"

CATEGORY_PROFILE_SQL = """
WITH s AS (
  SELECT 'temperature' AS "column", temperature AS value FROM weather_obs
  UNION ALL SELECT 'outlook', outlook FROM weather_obs
  UNION ALL SELECT 'humidity', humidity FROM weather_obs
  UNION ALL SELECT 'windy', windy FROM weather_obs
  UNION ALL SELECT 'play', play FROM weather_obs
)
SELECT "column", value, lower(trim(value)) AS clean,
       COALESCE(CASE "column"
         WHEN 'temperature' THEN lower(trim(value)) IN ('hot', 'mild', 'cool')
         WHEN 'outlook' THEN lower(trim(value)) IN ('sunny', 'overcast', 'rain')
         WHEN 'humidity' THEN lower(trim(value)) IN ('high', 'normal')
         WHEN 'windy' THEN lower(trim(value)) IN ('false', 'true')
         ELSE lower(trim(value)) IN ('yes', 'no') END, false) AS valid,
       count(*) AS n
FROM s GROUP BY ALL"""

INDEX_CATEGORIES_SQL = MODEL_ROWS + """,
s AS (
  SELECT 'temperature' AS "column", temperature AS value FROM m
  UNION ALL SELECT 'outlook', outlook FROM m
  UNION ALL SELECT 'humidity', humidity FROM m
  UNION ALL SELECT 'windy', windy FROM m
), c AS (SELECT "column", value, count(*) AS n FROM s GROUP BY ALL)
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
FROM c"""

INDEX_LABEL_SQL = MODEL_ROWS + """,
c AS (SELECT play AS value, count(*) AS n FROM m GROUP BY ALL)
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS code FROM c"""

# Vocabulary codes of the five columns over the model rows.
CODES = MODEL_ROWS + """,
s AS (
  SELECT 'temperature' AS col, temperature AS value FROM m
  UNION ALL SELECT 'outlook', outlook FROM m
  UNION ALL SELECT 'humidity', humidity FROM m
  UNION ALL SELECT 'windy', windy FROM m
  UNION ALL SELECT 'play', play FROM m
), cnt AS (SELECT col, value, count(*) AS n FROM s GROUP BY ALL),
v AS (SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS DOUBLE) AS code FROM cnt),
coded AS (
  SELECT m.*, t.code AS c_temperature, o.code AS c_outlook, h.code AS c_humidity, w.code AS c_windy, p.code AS c_play
  FROM m
  JOIN v t ON t.col = 'temperature' AND t.value = m.temperature
  JOIN v o ON o.col = 'outlook' AND o.value = m.outlook
  JOIN v h ON h.col = 'humidity' AND h.value = m.humidity
  JOIN v w ON w.col = 'windy' AND w.value = m.windy
  JOIN v p ON p.col = 'play' AND p.value = m.play
)"""

ASSEMBLE_FEATURES_SQL = CODES + """
SELECT obs_id, [c_temperature, c_outlook, c_humidity, c_windy] AS features, c_play AS label FROM coded"""

DECODE_LABELS_SQL = CODES + """
SELECT obs_id, c_play AS label_code, CASE WHEN outlook = 'sunny' THEN 1.0 ELSE 0.0 END AS prediction_code,
       play AS label_text,
       (SELECT value FROM v WHERE col = 'play' AND code = CASE WHEN coded.outlook = 'sunny' THEN 1.0 ELSE 0.0 END) AS prediction_text
FROM coded"""

TRAIN_TEST_SPLIT_SQL = MODEL_ROWS + """
SELECT obs_id, bucket, CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS side FROM m"""

CLASS_BALANCE_SQL = MODEL_ROWS + """,
c AS (SELECT CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS side, play, count(*) AS n FROM m GROUP BY ALL)
SELECT side, play, n, n / sum(n) OVER (PARTITION BY side) AS share FROM c"""

MAJORITY_BASELINE_SQL = MODEL_ROWS + """,
maj AS (SELECT play FROM m WHERE bucket < 7000 GROUP BY play ORDER BY count(*) DESC, play LIMIT 1)
SELECT (SELECT play FROM maj) AS majority, count(*) AS n_test,
       avg(CASE WHEN play = (SELECT play FROM maj) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM m WHERE bucket >= 7000"""

ACCURACY_SQL = MODEL_ROWS + """
SELECT count(*) AS n,
       avg(CASE WHEN play = CASE WHEN (outlook = 'sunny' AND humidity = 'high') OR (outlook = 'rain' AND windy = 'true')
                                 THEN 'no' ELSE 'yes' END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM m WHERE bucket >= 7000"""

LOG_LOSS_SQL = MODEL_ROWS + """,
t AS (
  SELECT play, CASE WHEN outlook = 'overcast' THEN 0.9
                    WHEN outlook = 'sunny' AND humidity = 'high' THEN 0.2
                    WHEN outlook = 'rain' AND windy = 'true' THEN 0.25 ELSE 0.7 END AS p_yes
  FROM m WHERE bucket >= 7000
)
SELECT count(*) AS n,
       avg(-ln(least(greatest(CASE WHEN play = 'yes' THEN p_yes ELSE 1 - p_yes END, 1e-15), 1 - 1e-15))) AS log_loss
FROM t"""

UNSEEN_CATEGORY_REPORT_SQL = "WITH" + CURRENT_ROWS + """,
c AS (SELECT *, ('0x' || substr(md5('42:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS bucket FROM cur),
s AS (
  SELECT 'temperature' AS "column", lower(trim(temperature)) AS value, bucket FROM c
  UNION ALL SELECT 'outlook', lower(trim(outlook)), bucket FROM c
  UNION ALL SELECT 'humidity', lower(trim(humidity)), bucket FROM c
  UNION ALL SELECT 'windy', lower(trim(windy)), bucket FROM c
)
SELECT "column", value, count(*) FILTER (WHERE bucket >= 7000) AS n_test
FROM s GROUP BY ALL
HAVING count(*) FILTER (WHERE bucket < 7000) = 0 AND count(*) FILTER (WHERE bucket >= 7000) > 0"""

INVALID_FEATURE_QUARANTINE_SQL = "WITH" + CURRENT_ROWS + """,
r AS (
  SELECT obs_id, ingested_at, CASE
    WHEN temperature IS NULL THEN 'temperature_null'
    WHEN lower(trim(temperature)) NOT IN ('hot', 'mild', 'cool') THEN 'temperature_invalid'
    WHEN outlook IS NULL THEN 'outlook_null'
    WHEN lower(trim(outlook)) NOT IN ('sunny', 'overcast', 'rain') THEN 'outlook_invalid'
    WHEN humidity IS NULL THEN 'humidity_null'
    WHEN lower(trim(humidity)) NOT IN ('high', 'normal') THEN 'humidity_invalid'
    WHEN windy IS NULL THEN 'windy_null'
    WHEN lower(trim(windy)) NOT IN ('false', 'true') THEN 'windy_invalid'
    WHEN play IS NULL THEN 'play_null'
    WHEN lower(trim(play)) NOT IN ('yes', 'no') THEN 'play_invalid'
  END AS reason FROM cur
)
SELECT * FROM r WHERE reason IS NOT NULL"""

REDELIVERY_REPORT_SQL = """
WITH pairs AS (
  SELECT obs_id, ingested_at, station_id, count(*) AS c,
         ingested_at > min(ingested_at) OVER (PARTITION BY obs_id) AS later
  FROM weather_obs GROUP BY obs_id, ingested_at, station_id
)
SELECT station_id, sum(c)::BIGINT AS n_rows, count(DISTINCT obs_id) AS n_obs,
       sum(c - 1)::BIGINT AS n_redelivered, count(*) FILTER (WHERE later) AS n_corrections
FROM pairs GROUP BY station_id"""

LATE_OBSERVATION_REPORT_SQL = "WITH" + CURRENT_ROWS + """
SELECT station_id, count(*) AS n_obs, count(*) FILTER (WHERE observed_at IS NULL) AS n_no_time,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 86400000000) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS max_delay_hours
FROM cur GROUP BY station_id"""

VOCABULARY_DRIFT_BY_MONTH_SQL = MODEL_ROWS + """,
mm AS (SELECT *, date_trunc('month', CAST(timezone('UTC', observed_at) AS DATE)) AS month FROM m WHERE observed_at IS NOT NULL),
s AS (
  SELECT month, 'temperature' AS "column", temperature AS value FROM mm
  UNION ALL SELECT month, 'outlook', outlook FROM mm
  UNION ALL SELECT month, 'humidity', humidity FROM mm
  UNION ALL SELECT month, 'windy', windy FROM mm
  UNION ALL SELECT month, 'play', play FROM mm
), c AS (SELECT month, "column", value, count(*) AS n FROM s GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, "column", value, n, n / sum(n) OVER (PARTITION BY month, "column") AS share,
       CAST(row_number() OVER (PARTITION BY month, "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS code
FROM c"""

OBSERVATION_CLEAN_WRITE_SQL = MODEL_ROWS + """
SELECT obs_id, station_id, observed_at, CAST(date_trunc('month', CAST(timezone('UTC', observed_at) AS DATE)) AS DATE) AS month,
       temperature, outlook, humidity, windy, play
FROM m WHERE observed_at IS NOT NULL"""

OBSERVATION_UPSERT_SQL = "WITH" + CURRENT_ROWS + " SELECT * FROM cur"

OBSERVATION_STREAM_INGEST_SQL = "SELECT DISTINCT ON (obs_id, ingested_at) * FROM weather_obs"
