"""From delivered ticket lines to clean trips.

Cleaning drops lines missing a key field, keeps one line per
``(dpdate, dptime, id)`` within each delivery file (the one with the smallest
line number), and derives the province of the delivery, the departure hour
and the repaired calendar fields. Nothing else is dropped: odd dates, ages and
station names stay, flagged by their derived fields, so the reports can count
them.

The keep-first rule is a ``row_number`` over the key; Spark pushes the
``rank = 1`` limit below the shuffle (a partial window group limit), so only
the first line of each key per task is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions import calendar as cal
from wayfare.functions.names import file_period, names_valid, province_of_file

# Fields a trip cannot do without.
REQUIRED_FIELDS = ("dpdate", "dptime", "id", "dpstation", "rcstation")

# The key a delivery file may repeat; the first line of each key is the trip.
TRIP_KEY = ("dpdate", "dptime", "id")

TICKET_COLUMNS = (
    "dpdate", "dptime", "id", "dpid", "dpstation", "rcid", "rcstation",
    "seat", "sex", "age", "source_file", "line_no",
)

TRIP_COLUMNS = (
    "dpdate", "dptime", "id", "dpid", "dpstation", "rcid", "rcstation",
    "sex", "age", "source_file", "line_no", "province", "hour", "month", "day",
    "trip_date", "weekday",
)


def is_complete() -> F.Column:
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(tickets: DataFrame) -> DataFrame:
    """Drop lines with a null date, time, passenger or station name."""
    return tickets.filter(is_complete())


def _first_in_file(*implied: str) -> F.Column:
    # The passenger leads the sort key: most comparisons end at it, where those of file names never would.
    w = Window.partitionBy("id", "dptime", "dpdate", "source_file", *implied).orderBy("line_no")
    return F.row_number().over(w)


def dedupe_tickets(complete: DataFrame, *implied: str) -> DataFrame:
    """Keep, per file and ``(dpdate, dptime, id)``, the line with the smallest
    line number; copies in other files stay. ``implied`` names columns that
    follow from that key: lines partitioned by one of them are not exchanged."""
    return complete.withColumn("_rn", _first_in_file(*implied)).filter("_rn = 1").drop("_rn")


def add_calendar(trips: DataFrame) -> DataFrame:
    """Add province, hour, month, day, trip_date and weekday.

    month and day are those of the repaired date, or the raw digits when the
    date does not exist.
    """
    dated = trips.withColumn("trip_date", cal.repaired_date("dpdate"))
    return dated.withColumns(
        {
            "province": province_of_file(),
            "hour": cal.hour_of("dptime"),
            "month": F.coalesce(F.month("trip_date"), cal.packed_month("dpdate")).cast("int"),
            "day": F.coalesce(F.dayofmonth("trip_date"), cal.packed_day("dpdate")).cast("int"),
            "weekday": cal.weekday("trip_date"),
        }
    )


def clean_trips(tickets: DataFrame) -> DataFrame:
    """Delivered lines to trips: one row per kept line, without the seat."""
    kept = dedupe_tickets(drop_incomplete(tickets))
    return add_calendar(kept).select(*TRIP_COLUMNS)


def classify_lines(tickets: DataFrame) -> DataFrame:
    """Every delivered line with ``reason``: null when kept, else
    ``'incomplete'`` or ``'repeated'``. One pass serves both the trips and
    the rejected lines."""
    complete = is_complete()
    # Incomplete lines never repeat each other, so each is a group of its own:
    # a file may have very many without date, time and id.
    alone = F.when(~complete, F.col("line_no"))
    w = Window.partitionBy("source_file", *TRIP_KEY, alone).orderBy("line_no")
    rn = F.row_number().over(w)
    return tickets.withColumn(
        "reason",
        F.when(~complete, F.lit("incomplete")).when(rn > 1, F.lit("repeated")),
    )


def quarantined_tickets(tickets: DataFrame) -> DataFrame:
    """The lines cleaning rejects, unchanged, with the reason.

    Kept lines (with their seat) and these rows together make up the delivery.
    """
    return classify_lines(tickets).filter(F.col("reason").isNotNull()).select(
        *TICKET_COLUMNS, "reason"
    )


def ticket_file_intake_report(tickets: DataFrame) -> DataFrame:
    """Per delivery file: lines read, incomplete, repeated and kept, and among
    kept lines those with a bad date, a station name without a CJK character,
    or a travel month before the file's delivery month."""
    return intake_report(add_calendar(classify_lines(tickets)))


def intake_report(lines: DataFrame) -> DataFrame:
    """The intake report from classified lines (``classify_lines`` plus
    ``add_calendar``), so a job that already classified them reuses the pass."""
    kept = F.col("reason").isNull()
    period = file_period()
    travel_period = F.year("trip_date") * 100 + F.month("trip_date")
    counts = ("lines", "incomplete", "repeated", "kept", "bad_dates", "bad_names", "late")
    return (
        lines.groupBy("source_file")
        .agg(
            F.first("province").alias("province"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason") == "incomplete").alias("incomplete"),
            F.count_if(F.col("reason") == "repeated").alias("repeated"),
            F.count_if(kept).alias("kept"),
            F.count_if(kept & F.col("trip_date").isNull()).alias("bad_dates"),
            F.count_if(kept & ~names_valid()).alias("bad_names"),
            F.count_if(kept & period.isNotNull() & (travel_period < period)).alias("late"),
        )
        .select("source_file", "province", *[F.col(c).cast("bigint") for c in counts])
    )


def source_row_counts(trips: DataFrame) -> DataFrame:
    """Clean rows per delivery file."""
    return trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def flag_station_names(trips: DataFrame) -> DataFrame:
    """Add ``names_valid``; no row is dropped."""
    return trips.withColumn("names_valid", names_valid())
