"""Test the DataFrame and view versions of the peer report against hand-verified results."""

from datetime import date

import pytest

from peermart.model import FACTS
from peermart.operators import trends
from peermart.plans import reports
from peermart.sources.mart import REPORT_VIEW, Mart
from peermart.sources.tables import read_star
from tests import samples
from tests.support import assert_same_rows, collect_rows

PEERS = ("TWO SERVICES", "SKIPS A MONTH", "D'ZERO", "other")

# January to March rates keyed by (group_id, service_id); "" marks a month with no fact row.
RATES = {
    (1, 1): (80, 99, 49.5),
    (1, 2): (100, None, ""),
    (2, 1): (50, "", 60),
    (3, 1): (0, 40, 50),
    (4, 1): (50, 65, 0),
}

# February's changes are 10 and 30; March's are -50, 20, 25 and -100. The last group is included in
# the mean, but its column is null because the stored name differs in case from the peer name.
EXPECTED_REPORT = [
    (date(2019, 1, 1), None, None, None, None, None),
    (date(2019, 2, 1), 20.0, 10.0, None, None, None),
    (date(2019, 3, 1), -26.25, 23.75, -46.25, -51.25, None),
]


def write_market(folder, metric="answered_5d_rate", months=3):
    facts = [
        {
            "group_id": group_id,
            "service_id": service_id,
            "month_id": month_id,
            metric: rate,
        }
        for (group_id, service_id), rates in RATES.items()
        for month_id, rate in enumerate(rates[:months], 1)
        if rate != ""
    ]
    return samples.write_tables(
        folder,
        dim_month=samples.month_rows((2019, 1), (2019, 2), (2019, 3)),
        dim_group=samples.group_rows(*map(str.upper, PEERS)),
        fact_performance=samples.fact_rows(*facts),
    )


def test_operators_produce_expected_report(spark, tmp_path):
    changes_df = trends.with_changes(
        trends.group_means(read_star(spark, write_market(tmp_path)))
    )
    assert_same_rows(trends.peer_report(changes_df, PEERS), EXPECTED_REPORT)
    gap_sums_df = (
        trends.with_market_gap(changes_df).groupBy("period").sum("gap").dropna()
    )
    assert [row[1] for row in gap_sums_df.collect()] == [pytest.approx(0)] * 2


def test_view_uses_requested_metric_and_reflects_source_updates(spark, tmp_path):
    data_dir = write_market(tmp_path, "reopen_rate", months=2)
    assert (
        collect_rows(reports.peer_change_report(spark, data_dir, "reopen_rate", PEERS))
        == EXPECTED_REPORT[:2]
    )
    write_market(tmp_path, "reopen_rate")
    assert collect_rows(spark.table(REPORT_VIEW)) == EXPECTED_REPORT


def test_duplicating_all_facts_does_not_change_report(spark, tmp_path):
    star = read_star(spark, write_market(tmp_path))
    mart = Mart.copy_of(star).declare(peers=PEERS)
    mart.append(FACTS, star.facts)
    assert mart.read(FACTS).count() == 2 * star.facts.count()
    assert collect_rows(mart.report()) == EXPECTED_REPORT


def test_rejects_unknown_metric(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown metric"):
        reports.peer_change_report(spark, write_market(tmp_path), "profit")
