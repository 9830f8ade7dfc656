"""Reference SQL (DuckDB dialect) for the play models whose output SQL can state.

Naive Bayes with smoothing 1 is closed-form: class priors and per-class
feature sums over the training rows give every test row's scores.
"""

from tablelearn.plans.observations_sql import CODES

NAIVE_BAYES_CLASS_STATS_SQL = CODES + """
SELECT play, count(*) AS n, sum(c_temperature) AS s_temperature, sum(c_outlook) AS s_outlook,
       sum(c_humidity) AS s_humidity, sum(c_windy) AS s_windy
FROM coded WHERE bucket < 7000 GROUP BY play"""

NAIVE_BAYES_SQL = CODES + """,
tr AS (SELECT * FROM coded WHERE bucket < 7000),
stats AS (
  SELECT c_play AS cls, count(*) AS n_c, sum(c_temperature) AS s1, sum(c_outlook) AS s2,
         sum(c_humidity) AS s3, sum(c_windy) AS s4
  FROM tr GROUP BY c_play
),
params AS (
  SELECT cls, ln((n_c + 1) / ((SELECT count(*) FROM tr) + 2)) AS prior,
         ln((s1 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t1, ln((s2 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t2,
         ln((s3 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t3, ln((s4 + 1) / (s1 + s2 + s3 + s4 + 4)) AS t4
  FROM stats
),
scores AS (
  SELECT t.obs_id, t.play, p.cls,
         p.prior + t.c_temperature * p.t1 + t.c_outlook * p.t2 + t.c_humidity * p.t3 + t.c_windy * p.t4 AS score
  FROM coded t, params p WHERE t.bucket >= 7000
),
best AS (
  SELECT obs_id, play, arg_max(cls, score - cls * 1e-12) AS pred_code,
         sum(CASE WHEN cls = (SELECT code FROM v WHERE col = 'play' AND value = 'yes') THEN exp(score) END)
           / sum(exp(score)) AS p_yes
  FROM scores GROUP BY obs_id, play
)
SELECT obs_id, play, (SELECT value FROM v WHERE col = 'play' AND code = pred_code) AS prediction, p_yes FROM best"""

NAIVE_BAYES_PARAMETERS_SQL = CODES + """,
tr AS (SELECT * FROM coded WHERE bucket < 7000),
stats AS (
  SELECT play, count(*) AS n_c, sum(c_temperature) AS s1, sum(c_outlook) AS s2, sum(c_humidity) AS s3, sum(c_windy) AS s4
  FROM tr GROUP BY play
),
p AS (SELECT *, ln((n_c + 1) / ((SELECT count(*) FROM tr) + 2)) AS log_prior, s1 + s2 + s3 + s4 + 4 AS total FROM stats)
SELECT play, 'temperature' AS feature, log_prior, ln((s1 + 1) / total) AS log_theta FROM p
UNION ALL SELECT play, 'outlook', log_prior, ln((s2 + 1) / total) FROM p
UNION ALL SELECT play, 'humidity', log_prior, ln((s3 + 1) / total) FROM p
UNION ALL SELECT play, 'windy', log_prior, ln((s4 + 1) / total) FROM p"""
