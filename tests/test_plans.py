"""Plan shape and invariance checks over the smallest tables."""

import pytest

from tests.oracle import rows_of
from wayfare.operators.cleaning import clean_trips
from wayfare.plans import cotravel, network, passengers, reports
from wayfare.sources.tables import read_tickets

JOBS = [
    reports.clean_trips, reports.route_counts, reports.station_traffic, reports.province_trips,
    reports.province_flows, reports.ticket_file_intake_report, reports.top_stations,
    passengers.passenger_features, passengers.roster_reconciliation,
    cotravel.departure_loads, cotravel.cotravel_pairs, cotravel.cotravel_pairs_as_recorded,
    network.cotravel_components, network.given_graph_summary, network.component_stats,
]

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_nodes(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in BANNED:
        assert node not in plan, node


def test_trip_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.route_counts(spark, sf0001))
    assert "seat" not in plan.split("ReadSchema:")[-1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(dpdate)" in plan


def test_no_unpartitioned_window_over_trips(spark, sf0001):
    # The only single-partition step allowed is the offsets over one row per partition.
    for job in (reports.top_stations, cotravel.departure_codes, reports.clean_trips):
        lines = _plan(job(spark, sf0001)).split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "keys=[_part" in lines[i + 1], job.__name__


def test_cleaning_ignores_partitioning_and_is_idempotent(spark, sf0001):
    tickets = read_tickets(spark, sf0001)
    once = clean_trips(tickets)
    shuffled = clean_trips(tickets.repartition(7))
    assert sorted(rows_of(once), key=repr) == sorted(rows_of(shuffled), key=repr)
    kept = tickets.join(once.select("source_file", "line_no"), ["source_file", "line_no"], "left_semi").dropDuplicates(
        ["source_file", "line_no"]
    )
    assert sorted(rows_of(clean_trips(kept)), key=repr) == sorted(rows_of(once), key=repr)
