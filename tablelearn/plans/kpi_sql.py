"""Reference SQL (DuckDB dialect) for the KPI line jobs, used to test them."""

# Non-blank lines (a trailing carriage return removed) split on tabs.
FIELDS = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM kpi_lines),
f AS (SELECT file_name, line_no, string_split(t, chr(9)) AS f FROM l WHERE t <> '')"""


def _typed(i: int, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN TRY_CAST(f[{i}] AS {sql_type}) END"


DELIMITED_SCAN_UNTYPED_SQL = FIELDS + """
SELECT file_name, line_no, nullif(f[1], '') AS _c0, nullif(f[2], '') AS _c1, nullif(f[3], '') AS _c2 FROM f"""

DELIMITED_SCAN_TYPED_SQL = FIELDS + f"""
SELECT file_name, line_no, {_typed(1, 'BIGINT')} AS _c0, {_typed(2, 'INTEGER')} AS _c1, {_typed(3, 'INTEGER')} AS _c2 FROM f"""

KPI_FILE_LOAD_SQL = FIELDS + f"""
SELECT file_name, line_no, {_typed(1, 'BIGINT')} AS ad_id, {_typed(2, 'INTEGER')} AS kpi_class,
       {_typed(3, 'INTEGER')} AS kpi_value FROM f"""

KPI_LINE_QUARANTINE_SQL = FIELDS + f"""
SELECT file_name, line_no, CASE WHEN len(f) <> 3 THEN 'field_count' ELSE 'not_integer' END AS reason FROM f
WHERE len(f) <> 3 OR {_typed(1, 'BIGINT')} IS NULL OR {_typed(2, 'INTEGER')} IS NULL OR {_typed(3, 'INTEGER')} IS NULL"""

KPI_CLASS_SUMMARY_SQL = FIELDS + f""",
t AS (SELECT {_typed(2, 'INTEGER')} AS kpi_class, {_typed(3, 'INTEGER')} AS kpi_value FROM f)
SELECT kpi_class, count(*) AS n, count(*) FILTER (WHERE kpi_value IS NULL) AS n_no_value,
       avg(kpi_value) AS mean_value, min(kpi_value) AS min_value, max(kpi_value) AS max_value
FROM t GROUP BY kpi_class"""
