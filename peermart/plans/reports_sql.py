"""DuckDB SQL equivalents of the peer comparison jobs."""

from peermart.model import METRIC_NAMES, PEERS
from peermart.plans.shared_sql import (
    NAMED_FACTS_CTE,
    PEER_COLUMNS,
    STAGED_ROWS_CTE,
    changes_sql,
    normalize_name_sql,
    rate_changes_sql,
)

_GAPS_CTE = f"""
{rate_changes_sql()},
gaps AS (
    SELECT period, group_name, change_pct, avg(change_pct) OVER market AS mean_change,
        count(change_pct) OVER market AS groups_compared, mean_change - change_pct AS gap
    FROM changes
    WINDOW market AS (PARTITION BY period)
)"""

PEER_CHANGE_REPORT = f"""
WITH {rate_changes_sql()}
SELECT period, {PEER_COLUMNS} FROM changes GROUP BY period ORDER BY period
"""

GROUP_MONTHLY_CHANGE = f"WITH {rate_changes_sql()} SELECT * FROM changes"

PEER_GAP_ALL_GROUPS = f"WITH {_GAPS_CTE} SELECT * FROM gaps"

_METRIC_MEANS = " UNION ALL ".join(f"""
    SELECT '{name}' AS metric, period, group_name, sum({name})::DOUBLE / count(*) AS mean_rate
    FROM named WHERE {name} IS NOT NULL GROUP BY period, group_name
    """ for name in METRIC_NAMES)

PEER_REPORT_ALL_METRICS = f"""
WITH {NAMED_FACTS_CTE}, means AS ({_METRIC_MEANS}), {changes_sql(by="metric,")}
SELECT metric, period, {PEER_COLUMNS} FROM changes GROUP BY metric, period
"""

PEER_REPORT_BY_SERVICE = f"""
WITH {rate_changes_sql("service_id,")}
SELECT service, period, {PEER_COLUMNS}
FROM changes JOIN dim_service USING (service_id)
GROUP BY service, period
"""

PEER_GAP_WITHIN_AREA = f"""
WITH {rate_changes_sql("area_id,")}
SELECT area_id, period, group_name, change_pct, count(*) OVER others AS rivals,
    avg(change_pct) OVER others AS rival_change, rival_change - change_pct AS gap
FROM changes
WHERE change_pct IS NOT NULL
WINDOW others AS (
    PARTITION BY area_id, period
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""

PEER_GAP_LARGEST_GROUPS = f"""
WITH {_GAPS_CTE},
ranked AS (
    SELECT year, group_name,
        row_number() OVER (PARTITION BY year ORDER BY sum(active_lines) DESC, group_name) AS place
    FROM named
    WHERE active_lines IS NOT NULL
    GROUP BY year, group_name
)
SELECT period, group_name, place::INT AS size_rank, mean_change, gap
FROM gaps JOIN ranked USING (group_name)
WHERE year = year(period) AND place <= 8
"""

_WEIGHTED_MEANS_CTE = f"""
{NAMED_FACTS_CTE},
means AS (
    SELECT period, group_name, sum(active_lines) AS total_lines,
        sum(answered_5d_rate::DECIMAL(20, 4) * active_lines)::DOUBLE / total_lines AS mean_rate
    FROM named
    WHERE answered_5d_rate IS NOT NULL AND active_lines > 0
    GROUP BY period, group_name
)"""

WEIGHTED_PEER_GAP = f"""
WITH {_WEIGHTED_MEANS_CTE}, {changes_sql()}
SELECT period, group_name, total_lines, mean_rate, change_pct,
    sum(change_pct * total_lines) OVER market
        / sum(total_lines) FILTER (change_pct IS NOT NULL) OVER market AS market_change,
    market_change - change_pct AS gap
FROM changes
WINDOW market AS (PARTITION BY period)
"""

MARKET_CHANGE_BREAKDOWN = f"""
WITH {_WEIGHTED_MEANS_CTE},
later AS (SELECT *, total_lines / sum(total_lines) OVER (PARTITION BY period) AS share FROM means),
earlier AS (SELECT * REPLACE ((period + INTERVAL 1 MONTH)::DATE AS period) FROM later),
turns AS (
    SELECT period, e.share AS s0, l.share AS s1, e.mean_rate AS r0, l.mean_rate AS r1,
        (sum(e.share * e.mean_rate) OVER market + sum(l.share * l.mean_rate) OVER market) / 2 AS mid
    FROM earlier e FULL JOIN later l USING (period, group_name)
    WINDOW market AS (PARTITION BY period)
)
SELECT period, sum(s0 * r0) AS previous_rate, sum(s1 * r1) AS market_rate,
    coalesce(sum((s0 + s1) * (r1 - r0)) / 2, 0) AS own_change,
    coalesce(sum((s1 - s0) * ((r0 + r1) / 2 - mid)), 0) AS line_shift,
    coalesce(sum(s1 * (r1 - mid)) FILTER (s0 IS NULL), 0) AS entries,
    market_rate - previous_rate - own_change - line_shift - entries AS exits
FROM turns
WHERE mid IS NOT NULL
GROUP BY period
"""

PEER_NAME_COVERAGE = f"""
WITH {NAMED_FACTS_CTE}, peers AS (SELECT unnest({list(PEERS)}) AS peer)
SELECT peer, g.group_name, g.group_name = peer AS in_report, count(fact_id) AS facts,
    min(period) AS first_period, max(period) AS last_period
FROM peers
JOIN dim_group g ON {normalize_name_sql("g.group_name")} = {normalize_name_sql("peer")}
LEFT JOIN named f ON f.group_id = g.group_id AND answered_5d_rate IS NOT NULL
GROUP BY peer, g.group_name
"""

RESTATEMENT_EFFECT_ON_MARKET = f"""
WITH {STAGED_ROWS_CTE},
versions AS (
    SELECT *, lag(row_id) OVER figure IS NULL AS is_first,
        lead(row_id) OVER figure IS NULL AS is_latest
    FROM well_formed
    WINDOW figure AS (
        PARTITION BY service_key, group_key, area_id, period ORDER BY staged_at, row_id
    )
),
means AS (
    SELECT edition, period, group_key AS group_name, avg(answered_5d_rate) AS mean_rate
    FROM (
        SELECT 'first' AS edition, * FROM versions WHERE is_first
        UNION ALL
        SELECT 'latest', * FROM versions WHERE is_latest
    )
    WHERE isfinite(answered_5d_rate)
    GROUP BY edition, period, group_key
),
{changes_sql(by="edition,")}
SELECT period,
    avg(change_pct) FILTER (edition = 'first') AS first_change,
    avg(change_pct) FILTER (edition = 'latest') AS latest_change,
    count(change_pct) FILTER (edition = 'first') AS first_groups,
    count(change_pct) FILTER (edition = 'latest') AS latest_groups
FROM (SELECT DISTINCT period FROM well_formed) LEFT JOIN changes USING (period)
GROUP BY period
"""

TOP_MOVERS_PER_MONTH = f"""
WITH {rate_changes_sql()}
SELECT period, CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction,
    (row_number() OVER (
        PARTITION BY period, change_pct > 0 ORDER BY abs(round(change_pct, 6)) DESC, group_name
    ))::INT AS place,
    group_name, mean_rate, change_pct
FROM changes
WHERE round(change_pct, 6) <> 0
QUALIFY place <= 5
"""

BELOW_MARKET_STREAKS = f"""
WITH {_GAPS_CTE},
behind AS (
    SELECT *,
        lag(period) OVER (PARTITION BY group_name ORDER BY period)
            IS DISTINCT FROM period - INTERVAL 1 MONTH AS opens
    FROM gaps
    WHERE gap > 0.000001
)
SELECT group_name, min(period) AS first_period, max(period) AS last_period,
    count(*)::INT AS months, avg(gap) AS mean_gap
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY group_name ORDER BY period) AS run FROM behind)
GROUP BY group_name, run
HAVING count(*) >= 3
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH {rate_changes_sql()}
SELECT *, avg(change_pct) OVER (PARTITION BY period) - change_pct AS gap
FROM (
    SELECT m.period, m.group_name, m.mean_rate, y.mean_rate AS year_ago_rate,
        100 * (m.mean_rate - y.mean_rate) / nullif(y.mean_rate, 0) AS change_pct
    FROM means m
    LEFT JOIN means y ON y.group_name = m.group_name AND y.period + INTERVAL 1 YEAR = m.period
)
"""

CHANGE_OUTLIERS = f"""
WITH {rate_changes_sql()},
centred AS (
    SELECT period, group_name, change_pct,
        median(change_pct) OVER (PARTITION BY period) AS median_change
    FROM changes
)
SELECT *, median(abs(change_pct - median_change)) OVER (PARTITION BY period) AS spread,
    (change_pct - median_change) / spread AS score
FROM centred
QUALIFY spread >= 0.000001 AND abs(round(score, 6)) > 5
"""
