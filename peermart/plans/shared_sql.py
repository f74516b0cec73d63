"""Common table expressions and SQL helpers shared by the DuckDB queries."""

from peermart.model import METRIC_NAMES, METRICS, PEERS

METRIC_LIST = ", ".join(METRIC_NAMES)

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def finite_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def lower_sql(expr: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB mishandles dotted capital I and final sigma."""
    dotted_i_expr = f"replace({expr}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def normalize_name_sql(expr: str) -> str:
    folded_expr = lower_sql(f"strip_accents({expr})")
    return rf"trim(regexp_replace({folded_expr}, '[ \x{{A0}}]+', ' ', 'g'), ' ')"


def changes_sql(means_table: str = "means", by: str = "") -> str:
    """Build the ``changes`` CTE from ``means_table``. A non-empty ``by`` must end with a comma."""
    return f"""
changes AS (
    SELECT *,
        lag(period) OVER series AS previous_period,
        lag(mean_rate, 1, 0) OVER series AS previous_mean,
        100 * (mean_rate - previous_mean) / nullif(previous_mean, 0) AS change_pct
    FROM {means_table}
    WINDOW series AS (PARTITION BY {by} group_name ORDER BY period)
)"""


def rate_changes_sql(by: str = "") -> str:
    """Build the ``named``, ``means`` and ``changes`` CTEs for the five-day answer rate."""
    return f"""
{NAMED_FACTS_CTE},
means AS (
    SELECT {by} period, group_name, count(*) AS facts,
        sum(answered_5d_rate)::DOUBLE / count(*) AS mean_rate
    FROM named
    WHERE answered_5d_rate IS NOT NULL
    GROUP BY ALL
),
{changes_sql(by=by)}"""


NAMED_FACTS_CTE = """
named AS (FROM fact_performance JOIN dim_month USING (month_id) JOIN dim_group USING (group_id))"""

CURRENT_FACTS_CTE = f"""
{NAMED_FACTS_CTE},
current_facts AS (
    FROM named JOIN dim_service USING (service_id)
    QUALIFY fact_id = max(fact_id) OVER (PARTITION BY month_id, service_id, group_id, area_id)
)"""

PEER_COLUMNS = "avg(change_pct) AS mean_change, " + ", ".join(
    f"avg(change_pct) - max(CASE WHEN group_name = '{peer}' THEN change_pct END) AS {peer.lower()}"
    for peer in PEERS
)

SHEET_CELLS_CTE = f"""
sheet_columns AS (
    SELECT sheet_id, source_col::INT AS source_col, header,
        CASE WHEN regexp_full_match(header, '[0-9]{{4}}-[0-9]{{1,2}}') AND header NOT LIKE '0000%'
            THEN try_cast(header || '-01' AS DATE) END AS period
    FROM (
        SELECT sheet_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS source_col
        FROM sheets
    )
),
listed_rows AS (FROM (SELECT DISTINCT * FROM sheet_rows) JOIN sheets USING (sheet_id)),
sheet_cells AS (
    SELECT * EXCLUDE (cells, headers), cells[source_col] AS cell,
        CASE WHEN regexp_full_match(cell, {NUMBER_PATTERN})
            THEN {finite_sql("try_cast(cell AS DOUBLE)")} END AS value
    FROM listed_rows JOIN sheet_columns USING (sheet_id)
),
numbers AS (
    FROM sheet_cells JOIN metric_labels USING (label)
    WHERE period IS NOT NULL AND group_name IS NOT NULL AND value IS NOT NULL
),
figures AS (
    FROM numbers
    QUALIFY row_number() OVER (
        PARTITION BY sheet_id, period, group_name, metric ORDER BY source_col, source_row
    ) = 1
)"""

STAGED_ROWS_CTE = f"""
staged AS (
    SELECT DISTINCT *,
        CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
            THEN make_date(year, month, 1) END AS period,
        {lower_sql("service")} AS service_key,
        {lower_sql("group_name")} AS group_key,
        coalesce(period IS NOT NULL AND length(service) <= 50 AND length(group_name) <= 100, false)
            AS is_well_formed
    FROM staged_metrics
),
well_formed AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, year, month, group_name, row_id) AS arrival
    FROM staged
    WHERE is_well_formed
)"""

MEMBERS_CTE = f"""
stored_services AS (SELECT *, {lower_sql("service")} AS name_key FROM dim_service),
stored_groups AS (SELECT *, {lower_sql("group_name")} AS name_key FROM dim_group)"""

_METRIC_CASTS = {
    m.name: f"try_cast(staged.{m.name}::VARCHAR AS {m.sql_type})" for m in METRICS
}
_TYPED_COLUMNS = ", ".join(
    f"{cast_expr} AS {name}" for name, cast_expr in _METRIC_CASTS.items()
)
_OVERFLOW_CHECKS = ", ".join(
    f"CASE WHEN NOT isnan(staged.{name}) AND {cast_expr} IS NULL THEN '{name}' END"
    for name, cast_expr in _METRIC_CASTS.items()
)

VALIDATED_ROWS_CTE = f"""
{STAGED_ROWS_CTE}, {MEMBERS_CTE},
judged AS (
    SELECT * REPLACE ({_TYPED_COLUMNS}),
        nullif(concat_ws(',', {_OVERFLOW_CHECKS}), '') AS overflowed,
        CASE
            WHEN service IS NULL OR length(service) > 50 THEN 'bad_service'
            WHEN (SELECT count(*) FROM stored_services WHERE contains(name_key, service_key)) > 1
                THEN 'ambiguous_service'
            WHEN period IS NULL THEN 'bad_period'
            WHEN group_name IS NULL THEN 'no_group'
            WHEN length(group_name) > 100 THEN 'long_group'
            WHEN (SELECT count(*) FROM stored_groups WHERE name_key = group_key) > 1
                THEN 'ambiguous_group'
        END AS reject_reason
    FROM staged
)"""

# Facts that a load would append. Dimension members not yet inserted have a name but a null ID.
CANDIDATE_FACTS_CTE = f"""
{VALIDATED_ROWS_CTE},
accepted AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, year, month, group_name, row_id) AS arrival
    FROM judged
    WHERE reject_reason IS NULL
),
resolved AS (
    SELECT row_id, batch_id, staged_at, arrival, month_id, service_id, group_id, a.period,
        coalesce(s.service, arg_min(a.service, arrival) OVER (PARTITION BY service_key))
            AS service,
        coalesce(g.group_name, arg_min(a.group_name, arrival) OVER (PARTITION BY group_key))
            AS group_name,
        area_id, {METRIC_LIST}, overflowed,
        count(overflowed) OVER (PARTITION BY batch_id) > 0 AS is_held
    FROM accepted a
    LEFT JOIN dim_month m ON m.period = a.period
    LEFT JOIN stored_services s ON contains(s.name_key, service_key)
    LEFT JOIN stored_groups g ON g.name_key = group_key
),
candidates AS (SELECT * EXCLUDE (overflowed, is_held) FROM resolved WHERE NOT is_held),
latest_candidates AS (
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY period, service, group_name, area_id ORDER BY staged_at DESC, row_id DESC
    ) = 1
)"""
