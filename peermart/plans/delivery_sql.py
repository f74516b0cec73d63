"""DuckDB reference queries for the jobs that export the mart to a database."""

from peermart.plans.shared_sql import (
    CANDIDATE_FACTS_CTE,
    NAMED_FACTS_CTE,
    PEER_COLUMNS,
    changes_sql,
)

EXPORT_MART_TO_DATABASE = f"""
WITH {NAMED_FACTS_CTE}
SELECT service_id, group_id, service, group_name, count(*) AS facts, max(period) AS last_period,
    sum(answered_5d_rate) AS rate_sum
FROM named JOIN dim_service USING (service_id)
GROUP BY ALL
"""

PUBLISH_REPORT_IN_DATABASE = f"""
WITH {NAMED_FACTS_CTE},
means AS (
    SELECT period, group_name, sum(answered_5d_rate)::DOUBLE / count(*) AS mean_rate
    FROM named SEMI JOIN dim_service USING (service_id)
    WHERE answered_5d_rate IS NOT NULL
    GROUP BY ALL
),
{changes_sql()}
SELECT period, {PEER_COLUMNS} FROM changes GROUP BY period ORDER BY period
"""

APPEND_LOAD_TO_DATABASE = f"""
WITH {CANDIDATE_FACTS_CTE}, {NAMED_FACTS_CTE}
SELECT period, service, group_name, count(*) AS facts, count(row_id) AS new_facts,
    sum(answered_5d_rate) AS rate_sum, sum(complaints) AS complaints
FROM (FROM named JOIN dim_service USING (service_id) UNION ALL BY NAME FROM candidates)
GROUP BY ALL
"""
