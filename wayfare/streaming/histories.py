"""What follows from each passenger's whole history, kept current while ticket files arrive.

Every batch stores what its ticket lines add to the histories in a folder of its own.
Then it works out again the rows of the passengers it touched, however late their
tickets are: journeys (``Journeys``) or silences (``Silences``). Histories lie in
Parquet files, so they may outgrow the memory of the executors by far. A batch scans
them once, but sorts only those of the passengers it touched.

The rows of these passengers are published in a folder of the batch too, and replace
what earlier batches said of them. Running a batch again rewrites its folders, and a
restart continues from the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions import calendar as cal
from wayfare.operators.cleaning import drop_incomplete
from wayfare.operators.joins import maybe_broadcast
from wayfare.runtime import child_names
from wayfare.sources.tables import TICKET_SCHEMA
from wayfare.streaming.tickets import stream_source

FAR_AHEAD = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Journeys:
    """Trips of a passenger joined into journeys: a trip continues one if it
    departs less than ``gap`` after the trip before it."""

    gap: dt.timedelta = dt.timedelta(hours=12)
    history: ClassVar[str] = (
        "id bigint, dpdate int, dptime int, source_file string, line_no bigint, dpstation string, rcstation string, departs timestamp_ntz"
    )
    rows: ClassVar[str] = "start_ts timestamp_ntz, end_ts timestamp_ntz, dpstation string, rcstation string, trips bigint"

    def remembered(self, lines: DataFrame) -> DataFrame:
        """What the histories keep of ticket lines; nothing of those without a departure."""
        dated = lines.filter(cal.has_departure("trip_date", "hour")).withColumn("departs", cal.departure_ts("trip_date", "hour"))
        return dated.drop("trip_date", "hour")

    def found(self, histories: DataFrame) -> DataFrame:
        # The first line of each date and time in a file is the trip, as in cleaning.
        key = Window.partitionBy("id", "dpdate", "dptime", "source_file").orderBy("line_no", "dpstation", "rcstation")
        kept = histories.repartition("id").withColumn("line", F.row_number().over(key)).filter("line = 1")
        # All steps from here on go through a passenger's trips in this order, so they are sorted once.
        trip = ("departs", "dptime", "dpstation", "rcstation")
        travelled = Window.partitionBy("id").orderBy(*trip)
        again = reduce(and_, [F.lag(c).over(travelled) == F.col(c) for c in trip])
        trips = kept.select("id", *trip, F.coalesce(again, F.lit(False)).alias("again")).filter("not again")
        rested = F.col("departs") >= F.lag("departs").over(travelled) + F.lit(self.gap)
        placed = trips.withColumns({"place": F.row_number().over(travelled), "begins": F.coalesce(rested, F.lit(True))})
        ends = placed.withColumn("ends", F.coalesce(F.lead("begins").over(travelled), F.lit(True))).filter("begins or ends")

        def of_last(column: str) -> F.Column:
            """``column`` of the last trip of the journey that begins here."""
            return F.when(F.col("ends"), F.col(column)).otherwise(F.lead(column).over(travelled))

        closed = ends.select(
            "id", "begins", F.col("departs").alias("start_ts"), of_last("departs").alias("end_ts"), "dpstation",
            of_last("rcstation").alias("rcstation"), (of_last("place") - F.col("place") + 1).cast("bigint").alias("trips"),
        )
        return closed.filter("begins").drop("begins")


@dataclass(frozen=True)
class Silences:
    """Times in which a passenger didn't travel for more than ``days`` days.

    The silence after the last known trip has its ``alert_date`` from the start,
    so it can be reported on that day without any new ticket of the passenger.
    """

    days: int = 60
    history: ClassVar[str] = "id bigint, trip_date date"
    rows: ClassVar[str] = "last_day date, alert_date date, back_date date"

    def remembered(self, lines: DataFrame) -> DataFrame:
        return lines.filter("trip_date is not null").select("id", "trip_date")

    def found(self, histories: DataFrame) -> DataFrame:
        days = histories.groupBy("id").agg(F.collect_set("trip_date").alias("history"))
        return self.derived(days).select("id", F.inline("found"))

    def derived(self, histories: DataFrame) -> DataFrame:
        def silence(day: F.Column, i: F.Column) -> F.Column:
            back = F.get("travelled", i + 1)
            found = F.struct(day.alias("last_day"), F.date_add(day, self.days).alias("alert_date"), back.alias("back_date"))
            return F.when(F.datediff(F.coalesce(back, F.lit(FAR_AHEAD)), day) > self.days, found)

        travelled = histories.select("id", F.array_sort("history").alias("travelled"))
        return travelled.select("id", F.array_compact(F.transform("travelled", silence)).alias("found"))


@dataclass(frozen=True)
class HistoryStream:
    """Maintains the rows of ``kind`` under ``state_dir``."""

    state_dir: str
    kind: Journeys | Silences

    def run(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> None:
        """Processes every ticket file now under ``source``, then stops."""
        reader = spark.readStream.schema(TICKET_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = drop_incomplete(reader.parquet(stream_source(spark, source))).select(
            "id", "dpdate", "dptime", "dpstation", "rcstation", "source_file", "line_no",
            cal.repaired_date("dpdate").alias("trip_date"), cal.hour_of("dptime").alias("hour"),
        )
        stored, published = self._path("histories"), self._path("published")

        def publish(batch: DataFrame, batch_id: int) -> None:
            folder = f"batch_id={int(batch_id)}"
            self.kind.remembered(batch).write.mode("overwrite").parquet(posixpath.join(stored, folder))
            # Read in the caller's session: the stream's own plans every exchange ahead.
            known = spark.read.schema(f"{self.kind.history}, batch_id bigint").parquet(stored).filter(F.col("batch_id") <= int(batch_id))
            if batch_id:
                touched = known.filter(F.col("batch_id") == int(batch_id)).select("id").distinct()
                known = known.join(maybe_broadcast(touched), "id", "left_semi")
            self.kind.found(known.drop("batch_id")).write.mode("overwrite").parquet(posixpath.join(published, folder))

        writer = lines.writeStream.foreachBatch(publish).option("checkpointLocation", self._path("_checkpoint"))
        writer.trigger(availableNow=True).start().awaitTermination()

    def _path(self, name: str) -> str:
        return posixpath.join(self.state_dir, name)

    def current(self, spark: SparkSession) -> DataFrame:
        """What holds for every passenger after the last batch."""
        schema = f"{self.kind.rows}, id bigint, batch_id bigint"
        batches = [name for name in child_names(spark, self._path("published")) if name.startswith("batch_id=")]
        if not batches:
            return spark.createDataFrame([], schema).drop("batch_id")
        rows = spark.read.schema(schema).parquet(self._path("published"))
        if len(batches) > 1:
            last = F.max("batch_id").over(Window.partitionBy("id"))
            rows = rows.withColumn("last", last).filter("batch_id = last").drop("last")
        return rows.drop("batch_id")


def reported_silences(silences: DataFrame, until: dt.date) -> DataFrame:
    """The silences that are known on the day ``until``, without later trips."""
    back = F.when(F.col("back_date") <= F.lit(until), F.col("back_date"))
    return silences.filter(F.col("alert_date") <= F.lit(until)).select("id", "last_day", "alert_date", back.alias("back_date"))
