"""DuckDB SQL equivalents of the jobs that create, validate, repair and export the mart."""

from peermart.model import DIMENSIONS, MART_TABLES, METRIC_NAMES, RATE_RULES
from peermart.plans.shared_sql import CURRENT_FACTS_CTE, METRIC_LIST, NAMED_FACTS_CTE

CREATE_MART = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{sql_type}' AS data_type,
        count(*) AS table_rows, count({column}) AS filled_rows
    FROM {table.name}
    """ for table in MART_TABLES for column, sql_type in table.types.items())

CHECK_MART_CONSTRAINTS = """
SELECT 'unique' AS rule, 'dim_group' AS table_name, 'group_name' AS column_name,
    group_id AS record_id
FROM dim_group QUALIFY count(*) OVER (PARTITION BY group_name) > 1
UNION ALL
SELECT 'length', 'dim_group', 'group_name', group_id FROM dim_group WHERE length(group_name) > 100
""" + "".join(
    f"""
    UNION ALL
    SELECT CASE WHEN {table.id_column} IS NULL THEN 'not_null' ELSE 'foreign_key' END,
        'fact_performance', '{table.id_column}', fact_id
    FROM fact_performance ANTI JOIN {table.name} USING ({table.id_column})
    """ for table in DIMENSIONS
)

UNUSED_DIMENSION_MEMBERS = """
SELECT 'dim_month' AS table_name, month_id AS member_id, strftime(period, '%Y-%m') AS member_name
FROM dim_month ANTI JOIN fact_performance USING (month_id)
UNION ALL
SELECT 'dim_service', service_id, service
FROM dim_service ANTI JOIN fact_performance USING (service_id)
UNION ALL
SELECT 'dim_group', group_id, group_name
FROM dim_group ANTI JOIN fact_performance USING (group_id)
"""

CHECK_RATES_AGAINST_COUNTS = " UNION ALL ".join(f"""
    SELECT fact_id, '{rule.rate}' AS metric,
        CASE
            WHEN rate NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            WHEN whole > 0 AND abs(rate * whole - 100 * part) * 100 > whole THEN 'mismatch'
        END AS problem,
        rate::DECIMAL(10, 4) AS published,
        CASE WHEN whole > 0 THEN 100 * part::DOUBLE / whole END AS expected
    FROM (
        SELECT fact_id, {rule.rate}::DECIMAL(20, 4) AS rate, {rule.numerator} AS part,
            {rule.denominator} AS whole
        FROM fact_performance
    )
    WHERE problem IS NOT NULL
    """ for rule in RATE_RULES)

DEDUPLICATE_FACTS = """
SELECT *, count(*) OVER grain AS copies
FROM fact_performance
WINDOW grain AS (
    PARTITION BY month_id, service_id, group_id, area_id,
        CASE WHEN month_id IS NULL OR service_id IS NULL OR group_id IS NULL THEN fact_id END
)
QUALIFY fact_id = max(fact_id) OVER grain
"""

EXPORT_FLAT_FACTS = f"""
WITH {NAMED_FACTS_CTE}
SELECT fact_id, period, year, month, service, group_name, area_id, {METRIC_LIST}
FROM named LEFT JOIN dim_service USING (service_id)
"""

_MONTH_CELLS = ", ".join(
    f"max(cell) FILTER (month = {month}) AS m{month:02d}" for month in range(1, 13)
)
_METRIC_TEXT_CASES = " ".join(
    f"WHEN '{name}' THEN {name}::VARCHAR" for name in METRIC_NAMES
)

EXPORT_WIDE_SHEETS = f"""
WITH {CURRENT_FACTS_CTE},
cells AS (
    SELECT *, CASE metric {_METRIC_TEXT_CASES} END AS cell
    FROM (SELECT *, unnest({list(METRIC_NAMES)}) AS metric FROM current_facts)
)
SELECT service_id, year, area_id, group_id, nullif(group_name, '') AS group_name, label,
    {_MONTH_CELLS}
FROM cells JOIN metric_labels USING (metric)
WHERE cell IS NOT NULL
GROUP BY ALL
"""
