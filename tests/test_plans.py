"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from peermart.plans import profiles, reports, transform, upkeep

LAZY_JOBS = [
    transform.tidy_sheets,
    transform.unpivot_sheet_cells,
    transform.tidy_stage_counts,
    reports.peer_change_report,
    reports.peer_gap_all_groups,
    reports.peer_report_all_metrics,
    reports.below_market_streaks,
    reports.top_movers_per_month,
    profiles.complaint_rollup,
    profiles.market_concentration,
    profiles.rolling_answer_rate,
    upkeep.check_mart_constraints,
]


@pytest.fixture
def plan_of(spark, given_tables, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(job):
        job(spark, str(given_tables / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_python_udf_nested_loop_join_or_single_partition(
    plan_of, as_if_large, job
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(job)
    )


@pytest.mark.parametrize(
    "job", [reports.peer_change_report, reports.group_monthly_change]
)
def test_reports_prune_fact_columns_and_push_down_filter(plan_of, job):
    (scan,) = re.findall(r"FileScan.*fact_performance.*", plan_of(job))
    assert "IsNotNull(answered_5d_rate)" in scan
    assert scan.endswith(
        "struct<month_id:bigint,group_id:bigint,answered_5d_rate:decimal(10,4)>"
    )


def test_unbounded_tables_are_not_broadcast_above_threshold(plan_of, as_if_large):
    assert not re.search(
        r"BroadcastHashJoin \[group_id", plan_of(reports.peer_gap_all_groups)
    )
    assert not re.search(
        r"BroadcastHashJoin \[sheet_id", plan_of(transform.tidy_sheets)
    )


def test_salting_preserves_column_pruning(plan_of, as_if_large):
    plan = plan_of(profiles.rolling_answer_rate)
    assert "_salt" in plan and "complaints" not in plan


def test_pivot_uses_single_hash_aggregation(plan_of):
    plan = plan_of(transform.tidy_sheets)
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_top_movers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", plan_of(reports.top_movers_per_month)
    )
