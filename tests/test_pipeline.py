import os

from wayfare.plans import cotravel, network, passengers, reports
from wayfare.plans.pipeline import RUN_OUTPUTS, travel_analysis_run

EXPECTED = {
    "clean_trips": reports.clean_trips,
    "ticket_file_intake_report": reports.ticket_file_intake_report,
    "quarantined_tickets": reports.quarantined_tickets,
    "province_trips": reports.province_trips,
    "route_counts": reports.route_counts,
    "station_traffic": reports.station_traffic,
    "top_stations": reports.top_stations,
    "first_record_passengers": passengers.first_record_passengers,
    "passengers_by_age_group": passengers.passengers_by_age_group,
    "passengers_by_sex": passengers.passengers_by_sex,
    "passenger_travel_frequency": passengers.passenger_travel_frequency,
    "passenger_features": passengers.passenger_features,
    "coded_trips": cotravel.coded_trips,
    "cotravel_pairs": cotravel.cotravel_pairs,
    "cotravel_edges": cotravel.cotravel_edges,
    "cotravel_components": network.cotravel_components,
    "largest_component_trips": network.largest_component_trips,
}


def test_run_writes_every_output_and_reruns_replace(spark, sf0001, scratch):
    out = os.path.join(scratch, "run")
    first = {r["output"]: r["rows"] for r in travel_analysis_run(spark, sf0001, out).collect()}
    assert list(first) == list(RUN_OUTPUTS)
    for name, job in EXPECTED.items():
        assert first[name] == job(spark, sf0001).count(), name
        assert os.path.isdir(os.path.join(out, name))
    members = spark.read.option("header", True).csv(os.path.join(out, "largest_component_members"))
    assert members.count() == network.largest_component_members(spark, sf0001).count()
    again = {r["output"]: r["rows"] for r in travel_analysis_run(spark, sf0001, out).collect()}
    assert again == first


def test_jobs_write_their_tables_when_given_a_folder(spark, sf0001, scratch):
    from wayfare.plans import network as net
    from wayfare.plans import segments as seg

    members = net.largest_component_members(spark, sf0001, os.path.join(scratch, "members"))
    assert spark.read.option("header", True).csv(os.path.join(scratch, "members")).count() == members.count()
    edges = net.given_graph_edges(spark, sf0001, out_dir=os.path.join(scratch, "given"))
    assert spark.read.option("header", True).csv(os.path.join(scratch, "given", "edges")).count() == edges.count()
    assert os.path.isdir(os.path.join(scratch, "given", "vertices"))
    table = seg.passenger_segments(spark, sf0001, os.path.join(scratch, "seg"))
    assert spark.read.option("header", True).csv(os.path.join(scratch, "seg", "segments")).count() == table.count()
    assert os.path.isdir(os.path.join(scratch, "seg", "model"))
    seg.standardized_features(spark, sf0001, os.path.join(scratch, "std"))
    dropped = spark.read.option("header", True).csv(os.path.join(scratch, "std", "dropped_rows")).first()
    assert int(dropped["dropped_rows"]) >= 0
    assert os.path.isdir(os.path.join(scratch, "std", "scaler"))


def test_run_starts_from_delivered_csv_files(spark, sf0001, scratch):
    tickets = spark.read.parquet(os.path.join(sf0001, "tickets.parquet")).orderBy("source_file", "line_no").toPandas()
    inbox = os.path.join(scratch, "delivered")
    os.mkdir(inbox)
    for name, rows in tickets.groupby("source_file"):
        rows = rows.drop(columns=["source_file", "line_no"]).astype({c: "Int64" for c in ("dpdate", "dptime", "id", "age")})
        rows.to_csv(os.path.join(inbox, name), header=False, index=False)
    found = {r["output"]: r["rows"] for r in travel_analysis_run(spark, sf0001, os.path.join(scratch, "run"), inbox).collect()}
    for name in ("clean_trips", "route_counts", "cotravel_components"):
        assert found[name] == EXPECTED[name](spark, sf0001).count(), name
