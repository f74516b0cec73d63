"""DuckDB SQL equivalents of the jobs that validate and load staged rows."""

from peermart.model import METRIC_NAMES, METRICS
from peermart.plans.shared_sql import (
    CANDIDATE_FACTS_CTE,
    CURRENT_FACTS_CTE,
    VALIDATED_ROWS_CTE,
    METRIC_LIST,
    NAMED_FACTS_CTE,
    STAGED_ROWS_CTE,
    finite_sql,
)

CAST_STAGED_METRICS = (
    f"WITH {VALIDATED_ROWS_CTE} SELECT row_id, {METRIC_LIST}, overflowed FROM judged"
)

ASSIGN_FACT_KEYS = f"""
WITH {STAGED_ROWS_CTE}
SELECT row_id, batch_id,
    arrival + (SELECT coalesce(max(fact_id), 0) FROM fact_performance) AS fact_id
FROM well_formed
"""

QUARANTINE_STAGED_ROWS = f"""
WITH {VALIDATED_ROWS_CTE}
SELECT row_id, batch_id, reject_reason IS NULL AS accepted, reject_reason FROM judged
"""

ISOLATE_FAILED_BATCHES = f"""
WITH {VALIDATED_ROWS_CTE},
counted AS (
    SELECT batch_id, count(*) AS rows_staged, count(reject_reason) AS rows_skipped,
        count(overflowed) FILTER (reject_reason IS NULL) AS rows_overflowing
    FROM judged
    GROUP BY batch_id
)
SELECT batch_id,
    CASE WHEN rows_overflowing > 0 THEN 'failed' WHEN rows_skipped = rows_staged THEN 'empty'
        ELSE 'loaded' END AS status,
    rows_staged, rows_skipped, rows_overflowing,
    CASE WHEN status = 'loaded' THEN rows_staged - rows_skipped ELSE 0 END AS rows_loaded
FROM counted
"""

LOAD_STAR = f"""
WITH {CANDIDATE_FACTS_CTE}
SELECT period, service, group_name, area_id, {METRIC_LIST} FROM candidates
"""

_CORRECTED_COLUMNS = ", ".join(
    f"if(list_contains(metrics, '{name}'), figures[list_position(metrics, '{name}')], s.{name})"
    f" AS {name}"
    for name in METRIC_NAMES
)
_CORRECTED_CASTS = {
    m.name: f"try_cast(corrected.{m.name}::VARCHAR AS {m.sql_type})" for m in METRICS
}
_STILL_OVERFLOWS = " OR ".join(
    f"(NOT isnan(corrected.{name}) AND {cast_expr} IS NULL)"
    for name, cast_expr in _CORRECTED_CASTS.items()
)

RELOAD_CORRECTED_BATCHES = f"""
WITH {CANDIDATE_FACTS_CTE},
last_corrections AS (
    SELECT row_id, list(metric ORDER BY metric) AS metrics, list(value ORDER BY metric) AS figures
    FROM (
        FROM staged_corrections
        QUALIFY row_number() OVER (
            PARTITION BY row_id, metric ORDER BY corrected_at DESC, correction_id DESC
        ) = 1
    )
    GROUP BY row_id
),
corrected AS (
    SELECT r.batch_id, r.period, r.service, r.group_name, r.area_id, {_CORRECTED_COLUMNS}
    FROM resolved r JOIN staged s USING (row_id) LEFT JOIN last_corrections USING (row_id)
    WHERE is_held
)
SELECT 1 AS attempt, period, service, group_name, area_id, {METRIC_LIST} FROM candidates
UNION ALL
SELECT 2, period, service, group_name, area_id, {", ".join(_CORRECTED_CASTS.values())}
FROM corrected
QUALIFY count(*) FILTER ({_STILL_OVERFLOWS}) OVER (PARTITION BY batch_id) = 0
"""

APPEND_NEW_GRAINS_ONLY = f"""
WITH {CANDIDATE_FACTS_CTE}
SELECT period, service, group_name, area_id, {METRIC_LIST}
FROM candidates ANTI JOIN fact_performance USING (month_id, service_id, group_id, area_id)
QUALIFY arrival = min(arrival) OVER (PARTITION BY period, service, group_name, area_id)
"""

UPSERT_RESTATED_FACTS = f"""
WITH {CANDIDATE_FACTS_CTE},
oldest AS (
    SELECT month_id, service_id, group_id, area_id, min(fact_id) AS fact_id
    FROM fact_performance GROUP BY ALL
)
SELECT CASE WHEN fact_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    fact_id AS stored_fact_id, period, service, group_name, area_id, {METRIC_LIST}
FROM latest_candidates LEFT JOIN oldest USING (month_id, service_id, group_id, area_id)
UNION ALL
SELECT 'kept', fact_id, period, service, group_name, area_id, {METRIC_LIST}
FROM fact_performance
ANTI JOIN latest_candidates USING (month_id, service_id, group_id, area_id)
LEFT JOIN dim_month USING (month_id)
LEFT JOIN dim_service USING (service_id)
LEFT JOIN dim_group USING (group_id)
"""

REPLACE_REDELIVERED_MONTHS = f"""
WITH {CANDIDATE_FACTS_CTE},
delivered AS (
    SELECT period, service, area_id, batch_id, count(*) AS facts, sum(complaints) AS complaints
    FROM candidates
    GROUP BY period, service, area_id, batch_id
    QUALIFY row_number() OVER (
        PARTITION BY period, service, area_id ORDER BY max(staged_at) DESC, batch_id DESC
    ) = 1
),
held AS (
    SELECT period, service, area_id, count(*) AS facts, sum(complaints) AS complaints
    FROM fact_performance JOIN dim_month USING (month_id) JOIN dim_service USING (service_id)
    GROUP BY ALL
)
SELECT period, service, area_id, batch_id, coalesce(h.facts, 0) AS facts_before,
    coalesce(d.facts, h.facts) AS facts_after,
    CASE WHEN batch_id IS NULL THEN h.complaints ELSE d.complaints END AS complaints_after
FROM held h FULL JOIN delivered d USING (period, service, area_id)
"""

_CHANGED_METRIC_COUNT = " + ".join(
    f"(c.{name} IS DISTINCT FROM f.{name})::INT" for name in METRIC_NAMES
)

RECONCILE_STAGED_WITH_MART = f"""
WITH {CANDIDATE_FACTS_CTE}, {CURRENT_FACTS_CTE}
SELECT period, service, coalesce(c.group_name, f.group_name) AS group_name, area_id, row_id,
    fact_id,
    CASE WHEN fact_id IS NULL THEN 'only_staged' WHEN row_id IS NULL THEN 'only_stored'
        WHEN {_CHANGED_METRIC_COUNT} = 0 THEN 'same' ELSE 'differs' END AS status,
    CASE WHEN status IN ('same', 'differs') THEN {_CHANGED_METRIC_COUNT} END AS metrics_differing
FROM latest_candidates c FULL JOIN current_facts f USING (period, service, area_id, group_id)
WINDOW slice AS (PARTITION BY period, service, area_id)
QUALIFY count(row_id) OVER slice > 0 AND count(fact_id) OVER slice > 0
"""

REFRESH_MONTHLY_MEANS = f"""
WITH {CANDIDATE_FACTS_CTE}, {NAMED_FACTS_CTE}
SELECT period, group_name, count(*) AS facts, count(row_id) AS new_facts,
    sum(answered_5d_rate)::DOUBLE / count(*) AS mean_rate
FROM (FROM named UNION ALL BY NAME FROM candidates)
WHERE answered_5d_rate IS NOT NULL
GROUP BY ALL
"""

RESTATEMENT_HISTORY = f"""
WITH {STAGED_ROWS_CTE},
deliveries AS (
    SELECT service_key, group_key, area_id, period, row_id, staged_at,
        struct_pack({", ".join(f"{name} := {finite_sql(name)}" for name in METRIC_NAMES)}) AS m
    FROM well_formed
    QUALIFY row_id
        = max(row_id) OVER (PARTITION BY service_key, group_key, area_id, period, staged_at)
),
openers AS (
    FROM deliveries
    QUALIFY m IS DISTINCT FROM
        lag(m) OVER (PARTITION BY service_key, group_key, area_id, period ORDER BY staged_at)
)
SELECT service_key, group_key, area_id, period, (row_number() OVER figure)::INT AS version, row_id,
    m.performance_index, m.answered_5d_rate, staged_at AS valid_from,
    lead(staged_at) OVER figure AS valid_to
FROM openers
WINDOW figure AS (PARTITION BY service_key, group_key, area_id, period ORDER BY staged_at)
"""
