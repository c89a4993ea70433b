import os

from tests.oracle import rows_of
from wayfare.operators.cleaning import clean_trips
from wayfare.sources.sinks import write_csv
from wayfare.sources.tables import read_tickets

# Made-up ticket lines for the test; no real passenger or station.
LINES_A = [
    "20200105,83000,1,11,甲站,12,乙站,3,男,30",
    "20200105,83000,1,11,甲站,12,乙站,4,男,30",
    "20200300,500,2,11,甲站,13,丙 站,5,女,",
    ",83000,3,11,甲站,12,乙站,6,男,41",
]
LINES_B = ["20200105,83000,1,11,甲站,12,乙站,9,男,30"]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_clean_trips_round_trip_through_partitioned_csv(spark, sf0001, scratch):
    trips = clean_trips(read_tickets(spark, sf0001))
    path = os.path.join(scratch, "trips")
    write_csv(trips, path, partition_by="source_file")
    back = spark.read.schema(trips.schema).option("header", True).csv(path).select(*trips.columns)
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(trips), key=repr)
    names = sorted(os.listdir(path))
    assert all(n.startswith(("source_file=", "_", ".")) for n in names)
    assert any(n.startswith("source_file=") for n in names)
