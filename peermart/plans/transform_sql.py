"""DuckDB SQL equivalents of the sheet reshaping and audit jobs."""

from peermart.model import METRIC_NAMES
from peermart.plans.shared_sql import (
    NUMBER_PATTERN,
    SHEET_CELLS_CTE,
    normalize_name_sql,
)

_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (metric = '{name}') AS {name}" for name in METRIC_NAMES
)

TIDY_SHEETS = f"""
WITH {SHEET_CELLS_CTE}
SELECT sheet_id, service, area_id, year(period)::INT AS year, month(period)::INT AS month,
    group_name, {_PIVOT_COLUMNS}
FROM figures
GROUP BY ALL
HAVING bool_or(metric = 'performance_index')
"""

UNPIVOT_SHEET_CELLS = f"""
WITH {SHEET_CELLS_CTE}
SELECT sheet_id, source_row, source_col, group_name, label, header, cell, value FROM sheet_cells
"""

CLASSIFY_SHEET_HEADERS = f"""
WITH {SHEET_CELLS_CTE},
counted AS (SELECT sheet_id, source_col, count(value) AS numbers FROM sheet_cells GROUP BY ALL)
SELECT sheet_id, source_col, header, coalesce(header LIKE '20%', false) AS starts_with_20, period,
    year(period)::INT AS year, month(period)::INT AS month,
    period IS NOT NULL AND source_col > min(source_col) OVER (PARTITION BY sheet_id, period)
        AS repeats_month,
    coalesce(numbers, 0) AS numbers
FROM sheet_columns LEFT JOIN counted USING (sheet_id, source_col)
"""

TIDY_STAGE_COUNTS = f"""
WITH {SHEET_CELLS_CTE}
SELECT service, count(*) AS sheet_count,
    (SELECT count(*) FROM listed_rows WHERE service = s.service) AS rows_read,
    (SELECT count(*) FROM sheet_cells WHERE service = s.service) AS all_cells,
    (SELECT count(period) FROM sheet_cells WHERE service = s.service) AS month_cells,
    (
        SELECT count(period) FROM sheet_cells
        WHERE service = s.service AND group_name IS NOT NULL AND label IS NOT NULL
    ) AS keyed_cells,
    (SELECT count(*) FROM numbers WHERE service = s.service) AS metric_values,
    (
        SELECT count(DISTINCT (sheet_id, period, group_name)) FROM numbers WHERE service = s.service
    ) AS pivot_rows,
    (
        SELECT count(*) FROM figures WHERE service = s.service AND metric = 'performance_index'
    ) AS tidy_rows
FROM sheets s
GROUP BY service
"""

SHEET_REVISION_DIFF = f"""
WITH {SHEET_CELLS_CTE},
editions AS (
    SELECT sheet_id AS later,
        lag(sheet_id) OVER (PARTITION BY service, area_id ORDER BY landed_at, sheet_id) AS earlier
    FROM sheets
),
compared AS (
    SELECT later AS sheet_id, earlier AS previous_sheet_id, period, group_name, metric,
        max(value) FILTER (f.sheet_id = earlier) AS old_value,
        max(value) FILTER (f.sheet_id = later) AS new_value
    FROM (SELECT *, unnest([earlier, later]) AS side FROM editions)
    JOIN figures f ON f.sheet_id = side
    GROUP BY later, earlier, period, group_name, metric
)
SELECT *,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'changed' END AS kind
FROM compared
WINDOW same_month AS (PARTITION BY sheet_id, period)
QUALIFY count(old_value) OVER same_month > 0 AND count(new_value) OVER same_month > 0
    AND old_value IS DISTINCT FROM new_value
"""

UNPARSED_CELL_PROFILE = f"""
WITH {SHEET_CELLS_CTE}
SELECT service, metric, regexp_replace(cell, '[0-9]+', '9', 'g') AS shape, count(*) AS cell_count,
    count(DISTINCT sheet_id) AS sheet_count, min(cell) AS example
FROM sheet_cells JOIN metric_labels USING (label)
WHERE period IS NOT NULL AND cell IS NOT NULL AND value IS NULL
GROUP BY ALL
"""

RECOVER_LOCAL_NUMBERS = rf"""
WITH {SHEET_CELLS_CTE},
unparsed AS (
    SELECT sheet_id, source_row, source_col, cell,
        regexp_replace(trim(cell, ' '), ' *%$', '') AS bare
    FROM sheet_cells
    WHERE period IS NOT NULL AND value IS NULL
)
SELECT * EXCLUDE (bare),
    try_cast(CASE
        WHEN regexp_full_match(bare, {NUMBER_PATTERN}) THEN bare
        WHEN regexp_full_match(bare, '[+-]?([0-9]+|[0-9]{{1,3}}(\.[0-9]{{3}})+)(,[0-9]+)?')
            THEN replace(replace(bare, '.', ''), ',', '.')
    END AS DOUBLE) AS value
FROM unparsed
WHERE isfinite(value)
"""

UNKNOWN_LABEL_REPORT = f"""
WITH {SHEET_CELLS_CTE}
SELECT r.label, count(*) AS row_count, count(DISTINCT sheet_id) AS sheet_count,
    min(landed_at) AS first_landed_at, min(metric) AS suggested_metric
FROM listed_rows r
LEFT JOIN metric_labels m ON {normalize_name_sql("r.label")} = {normalize_name_sql("m.label")}
WHERE r.label NOT IN (SELECT label FROM metric_labels)
GROUP BY r.label
"""

CONFLICTING_CELLS = f"""
WITH {SHEET_CELLS_CTE}
SELECT sheet_id, period, group_name, metric, count(*) AS value_count,
    first(value ORDER BY source_col, source_row) AS kept_value,
    min(source_col) AS kept_col,
    first(source_row ORDER BY source_col, source_row) AS kept_row,
    min(value) AS min_value, max(value) AS max_value
FROM numbers
GROUP BY ALL
HAVING count(DISTINCT value) > 1
"""

ROWS_DROPPED_WITHOUT_INDEX = f"""
WITH {SHEET_CELLS_CTE}
SELECT sheet_id, period, group_name, service, area_id, count(*)::INT AS metrics_lost,
    max(value) FILTER (metric = 'answered_5d_rate') AS answered_5d_rate
FROM figures
GROUP BY ALL
HAVING NOT bool_or(metric = 'performance_index')
"""
