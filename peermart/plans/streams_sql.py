"""DuckDB SQL for the final output of streaming jobs that have no batch equivalent."""

from peermart.model import METRIC_NAMES
from peermart.plans.shared_sql import STAGED_ROWS_CTE, finite_sql

LATEST_METRICS = f"""
WITH {STAGED_ROWS_CTE}
SELECT service_key, group_key, area_id, period, row_id, staged_at,
    {", ".join(f"{finite_sql(name)} AS {name}" for name in METRIC_NAMES)}
FROM well_formed
QUALIFY row_number() OVER (
    PARTITION BY service_key, group_key, area_id, period ORDER BY staged_at DESC, row_id DESC
) = 1
"""

DELIVERY_COUNTS = f"""
WITH {STAGED_ROWS_CTE}
SELECT staged_at::DATE AS staged_day, coalesce(service_key, '') AS service_key,
    sum(copies)::BIGINT AS deliveries, count(*) AS staged_rows,
    count(*) FILTER (NOT is_well_formed) AS malformed_rows,
    count(*) FILTER (is_well_formed AND staged_at::DATE - last_day(period) > 120) AS late_rows
FROM staged JOIN (SELECT row_id, count(*) AS copies FROM staged_metrics GROUP BY ALL) USING (row_id)
GROUP BY 1, 2
"""
