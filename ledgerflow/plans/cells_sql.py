"""Reference SQL (DuckDB dialect) for the cell table queries, used by the tests."""

LATEST_CTE = """
latest AS (
    SELECT row_key, family, qualifier, value, tags, cell_ts FROM cell_store
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC) = 1
)"""

MUTATIONS_CTE = LATEST_CTE + """,
muts AS (SELECT DISTINCT mut_id, op, row_key, family, qualifier, value, mut_ts FROM cell_mutations),
declared AS (SELECT DISTINCT family FROM cell_families WHERE table_name = 'demo:people'),
classified AS (
    SELECT m.*, CASE
        WHEN op NOT IN ('put', 'delete_column', 'delete_row') THEN 'unknown op'
        WHEN op = 'put' AND (family IS NULL OR qualifier IS NULL OR value IS NULL) THEN 'incomplete put'
        WHEN op = 'put' AND family NOT IN (SELECT family FROM declared) THEN 'family not declared'
        WHEN op = 'delete_column' AND (family IS NULL OR qualifier IS NULL) THEN 'incomplete delete_column'
    END AS reason
    FROM muts m
),
valid AS (SELECT * FROM classified WHERE reason IS NULL)"""

CELL_COLS = "row_key, family, qualifier, value, tags, cell_ts"

CELL_TABLE_SCAN_SQL = "WITH " + LATEST_CTE + f"""
SELECT {CELL_COLS} FROM latest
WHERE family = 'people' AND qualifier IN ('name', 'sex', 'age', 'height')"""

CELL_QUALIFIER_FILTER_SQL = "WITH " + LATEST_CTE + f"""
SELECT {CELL_COLS} FROM latest WHERE qualifier IN ('age', 'height')"""

CELL_ROW_PAGE_SQL = "WITH " + LATEST_CTE + f""",
page AS (SELECT DISTINCT row_key FROM latest ORDER BY row_key LIMIT 5 OFFSET 2)
SELECT {CELL_COLS} FROM latest WHERE row_key IN (SELECT row_key FROM page)"""

ROWS_TO_CELLS_SQL = "WITH " + LATEST_CTE + """
SELECT row_key, family, qualifier, value FROM latest"""

CELL_GET_ROWS_SQL = "WITH " + LATEST_CTE + f"""
SELECT {CELL_COLS} FROM latest WHERE row_key IN ('1', '10', '2', '9', '88888888888')"""

CELL_TABLE_EXTEND_SQL = """
SELECT table_name, family, max_versions FROM cell_families
UNION
SELECT t, f, 1 FROM (VALUES ('demo:people', 'people'), ('demo:people', 'acct'), ('demo:people', 'legacy')) v(t, f)
WHERE NOT EXISTS (SELECT 1 FROM cell_families c WHERE c.table_name = v.t AND c.family = v.f)"""

CELL_MUTATION_QUARANTINE_SQL = "WITH " + MUTATIONS_CTE + """
SELECT mut_id, op, row_key, family, qualifier, value, mut_ts, reason FROM classified WHERE reason IS NOT NULL"""

CELL_UPSERT_SQL = "WITH " + MUTATIONS_CTE + f""",
last_put AS (
    SELECT row_key, family, qualifier, value, CAST(NULL AS VARCHAR) AS tags, mut_ts AS cell_ts FROM valid
    WHERE op = 'put'
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY mut_ts DESC, mut_id DESC) = 1
)
SELECT {CELL_COLS} FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM last_put p WHERE p.row_key = l.row_key AND p.family = l.family
                  AND p.qualifier = l.qualifier)
UNION ALL
SELECT {CELL_COLS} FROM last_put"""

CELL_DELETE_ROWS_SQL = "WITH " + MUTATIONS_CTE + f"""
SELECT {CELL_COLS} FROM latest
WHERE row_key NOT IN (SELECT row_key FROM valid WHERE op = 'delete_row')"""

CELL_DELETE_COLUMNS_SQL = "WITH " + MUTATIONS_CTE + f"""
SELECT {CELL_COLS} FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.op = 'delete_column' AND v.row_key = l.row_key
                  AND v.family = l.family AND v.qualifier = l.qualifier)"""

CELL_MUTATION_APPLY_JOB_SQL = "WITH " + MUTATIONS_CTE + """,
keys AS (
    SELECT row_key, family, qualifier FROM latest
    UNION SELECT row_key, family, qualifier FROM valid WHERE op IN ('put', 'delete_column')
),
events AS (
    SELECT k.row_key, k.family, k.qualifier, v.op, v.value, v.mut_ts, v.mut_id
    FROM keys k JOIN valid v ON v.row_key = k.row_key
     AND (v.op = 'delete_row' OR (v.family = k.family AND v.qualifier = k.qualifier))
),
last AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY mut_ts DESC, mut_id DESC) = 1
)
SELECT k.row_key, k.family, k.qualifier,
       CASE WHEN e.op IS NULL THEN s.value ELSE e.value END AS value,
       CASE WHEN e.op IS NULL THEN s.tags END AS tags,
       CASE WHEN e.op IS NULL THEN s.cell_ts ELSE e.mut_ts END AS cell_ts
FROM keys k
LEFT JOIN last e ON e.row_key = k.row_key AND e.family = k.family AND e.qualifier = k.qualifier
LEFT JOIN latest s ON s.row_key = k.row_key AND s.family = k.family AND s.qualifier = k.qualifier
WHERE (e.op IS NULL AND s.row_key IS NOT NULL) OR e.op = 'put'"""

CELL_HISTORY_SQL = "WITH " + MUTATIONS_CTE + """,
keys AS (
    SELECT row_key, family, qualifier FROM latest
    UNION SELECT row_key, family, qualifier FROM valid WHERE op = 'put'
),
events AS (
    SELECT v.mut_id, v.mut_ts, k.row_key, k.family, k.qualifier, v.op, CASE WHEN v.op = 'put' THEN v.value END AS value
    FROM keys k JOIN valid v ON v.row_key = k.row_key
     AND (v.op = 'delete_row' OR (v.family = k.family AND v.qualifier = k.qualifier))
    UNION ALL SELECT NULL, NULL, row_key, family, qualifier, 'stored', value FROM latest
),
changes AS (
    SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY mut_ts NULLS FIRST, mut_id) AS old_value
    FROM events
)
SELECT mut_id, mut_ts, row_key, family, qualifier, old_value, value AS new_value
FROM changes WHERE op = 'put' OR (op <> 'stored' AND old_value IS NOT NULL)"""

CELL_TOTALS_JOB_SQL = "WITH " + LATEST_CTE + """
SELECT '1' AS row_key, 'people' AS family, 'total_' || qualifier AS qualifier,
       CAST(sum(CAST(trim(value) AS BIGINT)) AS VARCHAR) AS value
FROM latest WHERE family = 'people' AND qualifier IN ('age', 'height')
GROUP BY qualifier"""

CELL_TOTALS_ROW_SQL = "WITH " + LATEST_CTE + """
SELECT '1' AS row_key,
       CAST(sum(CAST(trim(value) AS BIGINT)) FILTER (WHERE qualifier = 'age') AS VARCHAR) AS total_age,
       CAST(sum(CAST(trim(value) AS BIGINT)) FILTER (WHERE qualifier = 'height') AS VARCHAR) AS total_height
FROM latest WHERE family = 'people' AND qualifier IN ('age', 'height')"""

CELL_COMPACTION_SQL = f"""
SELECT {CELL_COLS} FROM cell_store
LEFT JOIN (SELECT family, max_versions FROM cell_families WHERE table_name = 'demo:people') USING (family)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC) <= greatest(max_versions, 1)
     OR max_versions IS NULL"""
