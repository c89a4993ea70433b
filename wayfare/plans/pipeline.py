"""The whole analysis as one job: delivered tickets to written tables and reports.

Tickets are classified once (kept, incomplete or repeated, with calendar
fields) into a Parquet work table in the shared checkpoint folder; every
output then reads that table or another written intermediate, so no step
recomputes the cleaning and lineage stays short. Each output is written under
``out_dir/<name>``; a rerun replaces what the previous run wrote there.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import cleaning, cotravel, graph, passengers, routes
from wayfare.operators.cleaning import TICKET_COLUMNS, TRIP_COLUMNS
from wayfare.runtime import work_path, written
from wayfare.sources.sinks import write_csv, write_report_csv, write_table
from wayfare.sources.delivery import read_ticket_files
from wayfare.sources.tables import read_stations, read_tickets

RUN_OUTPUTS = (
    "clean_trips",
    "ticket_file_intake_report",
    "quarantined_tickets",
    "province_trips",
    "route_counts",
    "station_traffic",
    "top_stations",
    "first_record_passengers",
    "passengers_by_age_group",
    "passengers_by_sex",
    "passenger_travel_frequency",
    "passenger_features",
    "coded_trips",
    "cotravel_pairs",
    "cotravel_edges",
    "cotravel_components",
    "largest_component_trips",
)


class _Run:
    def __init__(self, spark: SparkSession, out_dir: str, work_dir: str):
        self.spark, self.out, self.work = spark, out_dir, work_dir
        self.counts: dict[str, Observation] = {}

    def out_path(self, name: str) -> str:
        return posixpath.join(self.out, name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate as Parquet and continue from the written copy."""
        path = posixpath.join(self.work, name)
        write_table(df, path)
        return self.spark.read.parquet(path)

    def _count(self, name: str) -> Observation:
        self.counts[name] = Observation(name)
        return self.counts[name]

    def csv(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        write_csv(df, self.out_path(name), partition_by=partition_by, rows=self._count(name))

    def report(self, name: str, df: DataFrame) -> None:
        """A result bounded by definition, as one file."""
        write_report_csv(df, self.out_path(name), mode="overwrite", rows=self._count(name))

    def table(self, name: str, df: DataFrame) -> None:
        write_table(df, self.out_path(name), rows=self._count(name))


def travel_analysis_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ticket_files: str | None = None
) -> DataFrame:
    """Run every step with default parameters; one manifest row per output.

    Tickets come from the table in ``data_dir``, or from the delivered CSV
    files in the folder ``ticket_files`` if it is given.
    """
    tickets = read_ticket_files(spark, ticket_files) if ticket_files else read_tickets(spark, data_dir)
    run = _Run(spark, out_dir or work_path(spark, "travel_analysis_run"), work_path(spark, "travel_analysis_work"))

    lines = run.stage(cleaning.add_calendar(cleaning.classify_lines(tickets)), "lines")
    trips = lines.filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)
    run.csv("clean_trips", trips, partition_by="source_file")
    run.csv("ticket_file_intake_report", cleaning.intake_report(lines))
    run.csv("quarantined_tickets", lines.filter(F.col("reason").isNotNull()).select(*TICKET_COLUMNS, "reason"))

    run.table("province_trips", routes.province_trips(trips, read_stations(spark, data_dir)))
    run.csv("route_counts", routes.route_counts(trips))
    run.csv("station_traffic", routes.station_traffic(trips))
    run.csv("top_stations", routes.top_stations(trips))

    first = run.stage(passengers.first_record_passengers(trips), "first_record_passengers")
    run.csv("first_record_passengers", first)
    run.report("passengers_by_age_group", passengers.passengers_by_age_group(first))
    run.report("passengers_by_sex", passengers.passengers_by_sex(first))
    run.csv(
        "passenger_travel_frequency",
        passengers.travel_frequency(passengers.passenger_travel_days(trips)).select("id", "counts", "maxd", "mind", "freq"),
    )
    run.csv("passenger_features", passengers.passenger_features(trips))

    run.table("coded_trips", cotravel.coded_trips(trips))
    pairs = run.stage(cotravel.cotravel_pairs(trips, 2), "pairs")
    run.csv("cotravel_pairs", pairs)
    # Pairs sharing three departures are the pairs above with num >= 3.
    edges = pairs.filter(F.col("num") >= 3).withColumnsRenamed({"id1": "src", "id2": "dst"})
    run.csv("cotravel_edges", edges)
    write_csv(graph.graph_vertices(edges), run.out_path("cotravel_vertices"))
    components = run.stage(graph.connected_components(graph.undirected_edges(edges)), "components")
    run.csv("cotravel_components", components)
    members = run.stage(graph.largest_component_members(components), "members")
    write_csv(members, run.out_path("largest_component_members"))
    run.csv("largest_component_trips", routes.member_trips(trips, members).select(*TRIP_COLUMNS))

    manifest = [(name, int(run.counts[name].get["rows"])) for name in RUN_OUTPUTS]
    return spark.createDataFrame(manifest, "output string, rows bigint")


def trips_from_ticket_files(spark: SparkSession, ticket_files: str, out_dir: str | None = None) -> DataFrame:
    """Clean trips of the delivered CSV files in the folder ``ticket_files``.

    Also writes them to ``out_dir`` (by default in the shared work folder): the
    trips as CSV with a header, in a folder for each delivery file, and the
    number of trips of each file.
    """
    out = out_dir or work_path(spark, "trips_from_ticket_files")
    trips = written(cleaning.clean_trips(read_ticket_files(spark, ticket_files)), "trips")
    write_csv(trips, posixpath.join(out, "clean_trips"), partition_by="source_file")
    write_csv(cleaning.source_row_counts(trips), posixpath.join(out, "source_row_counts"))
    return trips.drop("line_no")
