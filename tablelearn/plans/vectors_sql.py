"""Reference SQL (DuckDB dialect) for the vector jobs, used to test them."""

REASON = """
WITH r AS (
  SELECT *, CASE
    WHEN dense IS NULL AND idx IS NULL AND vals IS NULL THEN 'no_form'
    WHEN dim <> 6 THEN 'dim'
    WHEN dense IS NOT NULL AND (idx IS NOT NULL OR vals IS NOT NULL) THEN 'both_forms'
    WHEN dense IS NOT NULL AND len(dense) <> 6 THEN 'length'
    WHEN dense IS NOT NULL AND len(list_filter(dense, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'bad_value'
    WHEN dense IS NOT NULL THEN NULL
    WHEN idx IS NULL OR vals IS NULL OR len(idx) <> len(vals) THEN 'length'
    WHEN len(list_filter(idx, lambda p: p IS NULL OR p < 0 OR p > 5)) > 0 OR len(list_distinct(idx)) <> len(idx) THEN 'position'
    WHEN len(list_filter(vals, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'bad_value'
  END AS reason
  FROM feature_vectors
),
ok AS (
  SELECT vec_id, CASE WHEN dense IS NOT NULL THEN dense ELSE
    list_transform(range(6), lambda p: coalesce(vals[list_position(idx, CAST(p AS INTEGER))], 0.0)) END AS features
  FROM r WHERE reason IS NULL
)"""

VECTOR_COLUMNS_SQL = REASON + " SELECT vec_id, features FROM ok"

VECTOR_INVALID_REPORT_SQL = REASON + " SELECT reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY reason"

VECTOR_CORRELATION_APP_SQL = REASON + """,
long AS (SELECT vec_id, p AS pos, features[p + 1] AS x FROM ok, range(6) t(p))
SELECT CAST(a.pos AS INTEGER) AS col_a, CAST(b.pos AS INTEGER) AS col_b,
       CASE WHEN a.pos = b.pos THEN 1.0
            WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x)
            ELSE 'NaN'::DOUBLE END AS corr
FROM long a JOIN long b USING (vec_id) GROUP BY a.pos, b.pos"""
