"""Reference SQL (DuckDB dialect) for the applicant jobs, used to test them."""

USABLE = """
  salary IS NOT NULL AND NOT isnan(salary) AND age IS NOT NULL AND NOT isnan(age)
  AND label IS NOT NULL AND NOT isnan(label)"""

BUCKET = "('0x' || substr(md5('42:' || CAST(applicant_id AS VARCHAR)), 1, 8))::BIGINT % 10000"

LABELED_VECTORS_SQL = "SELECT applicant_id, label, [salary, age] AS features FROM applicants WHERE" + USABLE

APPLICANT_INVALID_QUARANTINE_SQL = """
SELECT applicant_id, CASE
  WHEN salary IS NULL THEN 'salary_null' WHEN isnan(salary) THEN 'salary_nan'
  WHEN age IS NULL THEN 'age_null' WHEN isnan(age) THEN 'age_nan'
  WHEN label IS NULL THEN 'label_null' WHEN isnan(label) THEN 'label_nan' END AS reason
FROM applicants
WHERE NOT (""" + USABLE + ")"

REGRESSION_ERROR_SQL = """
WITH m AS (SELECT *, """ + BUCKET + """ AS bucket FROM applicants WHERE""" + USABLE + """),
te AS (SELECT label, (SELECT avg(label) FROM m WHERE bucket < 7000) AS p FROM m WHERE bucket >= 7000)
SELECT count(*) AS n, sqrt(avg((label - p) * (label - p))) AS rmse, avg(abs(label - p)) AS mae,
       1 - sum((label - p) * (label - p)) / sum((label - (SELECT avg(label) FROM te)) * (label - (SELECT avg(label) FROM te))) AS r2
FROM te"""

CORRELATION_MATRIX_SQL = """
WITH m AS (SELECT applicant_id, salary, age, label FROM applicants WHERE""" + USABLE + """),
long AS (
  SELECT applicant_id, 'salary' AS name, salary AS x FROM m
  UNION ALL SELECT applicant_id, 'age', age FROM m
  UNION ALL SELECT applicant_id, 'label', label FROM m
)
SELECT a.name AS col_a, b.name AS col_b,
       CASE WHEN a.name = b.name THEN 1.0
            WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x)
            ELSE 'NaN'::DOUBLE END AS corr
FROM long a JOIN long b USING (applicant_id) GROUP BY a.name, b.name"""

LINEAR_COEFFICIENTS_SQL = """
WITH t AS (SELECT salary AS x, label AS y FROM applicants WHERE""" + USABLE + " AND " + BUCKET + """ < 7000),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) AS c FROM t),
w AS (SELECT *, sign(c) * greatest(abs(c) / sx - 0.24, 0) / (sx * (1 + 0.06 / sy)) AS coefficient FROM s)
SELECT n AS n_train, coefficient, my - coefficient * mx AS intercept FROM w"""

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan({c})) AS n_nan,
       count(*) FILTER (WHERE NOT isnan({c})) AS n,
       avg({c}) FILTER (WHERE NOT isnan({c})) AS mean,
       stddev_samp({c}) FILTER (WHERE NOT isnan({c})) AS stddev,
       min({c}) FILTER (WHERE NOT isnan({c})) AS min,
       max({c}) FILTER (WHERE NOT isnan({c})) AS max,
       count(*) FILTER (WHERE NOT isnan({c}) AND {c} <= 0) AS n_nonpositive
FROM applicants"""
    for c in ("salary", "age", "label")
)
