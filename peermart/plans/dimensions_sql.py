"""DuckDB reference queries for the dimension lookup and merge jobs."""

from peermart.plans.shared_sql import STAGED_ROWS_CTE, normalize_name_sql, lower_sql

EXTEND_MONTH_DIMENSION = f"""
WITH {STAGED_ROWS_CTE},
delivered AS (
    SELECT period, count(*) AS staged_rows, min(arrival) AS arrival FROM well_formed GROUP BY ALL
)
SELECT period, year(period)::INT AS year, month(period)::INT AS month, m.month_id IS NULL AS is_new,
    coalesce(staged_rows, 0) AS staged_rows,
    coalesce(
        m.month_id,
        (SELECT coalesce(max(month_id), 0) FROM dim_month)
            + row_number() OVER (PARTITION BY m.month_id ORDER BY arrival)
    ) AS month_id
FROM dim_month m FULL JOIN delivered USING (period)
"""

EXTEND_GROUP_DIMENSION = f"""
WITH {STAGED_ROWS_CTE},
created AS (
    SELECT (SELECT coalesce(max(group_id), 0) FROM dim_group)
            + row_number() OVER (ORDER BY min(arrival)) AS group_id,
        arg_min(group_name, arrival) AS group_name
    FROM well_formed
    WHERE group_key NOT IN (SELECT {lower_sql("group_name")} FROM dim_group)
    GROUP BY group_key
),
members AS (SELECT *, 'found' AS origin FROM dim_group UNION ALL SELECT *, 'created' FROM created)
SELECT s.group_name,
    CASE WHEN count(*) = 1 THEN min(origin) ELSE 'ambiguous' END AS status,
    CASE WHEN count(*) = 1 THEN min(m.group_name) END AS member_name,
    CASE WHEN status = 'found' THEN min(m.group_id) END AS stored_id,
    CASE WHEN count(*) = 1 THEN min(m.group_id) END AS group_id
FROM (SELECT DISTINCT group_name FROM well_formed) s
JOIN members m ON {lower_sql("m.group_name")} = {lower_sql("s.group_name")}
GROUP BY s.group_name
"""

RESOLVE_SERVICE_CONTAINS = f"""
SELECT batch_id, c.service, count(s.service_id) AS matches,
    CASE matches WHEN 0 THEN 'new' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    CASE WHEN matches = 1 THEN min(s.service_id) END AS service_id,
    CASE WHEN matches = 1 THEN min(s.service) END AS stored_name,
    staged_rows
FROM (
    SELECT batch_id, service, count(DISTINCT row_id) AS staged_rows
    FROM staged_metrics WHERE service IS NOT NULL GROUP BY ALL
) c
LEFT JOIN dim_service s ON contains({lower_sql("s.service")}, {lower_sql("c.service")})
GROUP BY batch_id, c.service, staged_rows
"""

RESOLVE_GROUP_PATTERN = rf"""
WITH patterns AS (
    SELECT DISTINCT group_name,
        CASE WHEN (length(group_name) - length(rtrim(group_name, '\'))) % 2 = 0
            THEN {lower_sql("group_name")} END AS pattern
    FROM staged_metrics
    WHERE group_name IS NOT NULL
)
SELECT p.group_name, count(g.group_id) AS matches,
    CASE matches WHEN 0 THEN 'new' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS status,
    CASE WHEN matches = 1 THEN min(g.group_id) END AS group_id,
    CASE WHEN matches = 1 THEN min(g.group_name) END AS stored_name
FROM patterns p LEFT JOIN dim_group g ON {lower_sql("g.group_name")} LIKE pattern ESCAPE '\'
GROUP BY p.group_name
"""

MERGE_DUPLICATE_GROUPS = f"""
WITH members AS (
    SELECT *, (SELECT count(*) FROM fact_performance WHERE group_id = g.group_id) AS facts
    FROM dim_group g
)
SELECT group_id, min(group_id) OVER duplicates AS survivor_id,
    arg_min(group_name, group_id) OVER duplicates AS survivor_name,
    facts AS facts_before,
    (CASE WHEN group_id = survivor_id THEN sum(facts) OVER duplicates ELSE 0 END)::BIGINT
        AS facts_after
FROM members
WINDOW duplicates AS (PARTITION BY {normalize_name_sql("group_name")})
"""
