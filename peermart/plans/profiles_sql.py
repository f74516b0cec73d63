"""DuckDB SQL equivalents of the profiling jobs that produce exact results."""

from peermart.model import METRIC_NAMES
from peermart.plans.shared_sql import CURRENT_FACTS_CTE, NAMED_FACTS_CTE

PROFILE_METRICS = f"""
SELECT service, period, metric, count(*) AS facts, count(*) - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, median(value) AS median_value, stddev_samp(value) AS stddev_value
FROM (
    SELECT service, period, unnest({list(METRIC_NAMES)}) AS metric,
        unnest([{", ".join(f"{name}::DOUBLE" for name in METRIC_NAMES)}]) AS value
    FROM fact_performance JOIN dim_month USING (month_id) JOIN dim_service USING (service_id)
)
GROUP BY ALL
"""

REPORTING_GAPS = """
SELECT service_id, group_id, area_id, (previous + INTERVAL 1 MONTH)::DATE AS gap_start,
    (period - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_diff('month', previous, period) - 1)::INT AS months_missing
FROM (
    SELECT *,
        lag(period) OVER (PARTITION BY service_id, group_id, area_id ORDER BY period) AS previous
    FROM fact_performance JOIN dim_month USING (month_id)
    WHERE service_id IS NOT NULL AND group_id IS NOT NULL AND answered_5d_rate IS NOT NULL
)
WHERE months_missing > 0
"""

ROLLING_ANSWER_RATE = f"""
WITH {NAMED_FACTS_CTE},
counted AS (FROM named WHERE answered IS NOT NULL AND answered_5d IS NOT NULL)
SELECT group_name, area_id, m.period, count(DISTINCT f.period)::INT AS months_observed,
    sum(f.answered) AS answered, sum(f.answered_5d) AS answered_5d,
    CASE WHEN sum(f.answered) > 0 THEN 100 * sum(f.answered_5d)::DOUBLE / sum(f.answered) END
        AS rolling_rate
FROM (SELECT DISTINCT group_name, area_id, period FROM counted) m
JOIN counted f USING (group_name, area_id)
WHERE date_diff('month', f.period, m.period) BETWEEN 0 AND 11
GROUP BY group_name, area_id, m.period
"""

COMPLAINT_ROLLUP = f"""
WITH {NAMED_FACTS_CTE},
labelled AS (
    SELECT *, strftime(period, '%Y-%m') AS in_month, strftime(period, '%Y') AS in_year,
        in_year || '-Q' || quarter(period) AS in_quarter,
        complaints IS NOT NULL AND active_lines > 0 AS rated
    FROM named JOIN dim_service USING (service_id)
)
SELECT coalesce('service:' || service, 'all') AS scope,
    coalesce(in_month, in_quarter, in_year, 'all') AS span, count(*) AS facts,
    count(DISTINCT group_id) AS group_count, sum(complaints) AS complaints,
    sum(reopened) AS reopened,
    1000 * (sum(complaints) FILTER (rated))::DOUBLE / sum(active_lines) FILTER (rated)
        AS per_1000_lines
FROM labelled
GROUP BY ROLLUP (service), GROUPING SETS (in_month, in_quarter, in_year, ())
HAVING count(*) > 0
"""

MARKET_CONCENTRATION = f"""
WITH {CURRENT_FACTS_CTE},
shares AS (
    SELECT *,
        100 * active_lines::DOUBLE / sum(active_lines) OVER (PARTITION BY service, area_id, period)
            AS share
    FROM current_facts
    WHERE active_lines > 0
)
SELECT service, area_id, period, count(*) AS group_count, sum(active_lines) AS total_lines,
    first(group_id ORDER BY active_lines DESC, group_id) AS leader_id, max(share) AS leader_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
"""
