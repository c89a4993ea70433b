"""The passenger table, maintained by merging each new delivery.

Each micro-batch of whole delivery files is merged into the previous version
of the table keyed by id: an id's row changes only when a record earlier in
delivery order (source_file, then line_no) arrives. The table keeps the
position of each id's first record, so a merge is a per-id minimum over the
old table and the batch: one aggregation with map-side partial minima. Each
batch writes a complete new version; re-running a batch reads the version
before it again, so the result does not change.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.cleaning import drop_incomplete
from wayfare.streaming import versioned

STATE_SCHEMA = "id bigint, first_file string, first_line bigint, age int, sex string"


def merge_first_records(current: DataFrame, tickets: DataFrame) -> DataFrame:
    """``current`` (the state table) updated with the first records of ``tickets``."""
    rec = F.struct(
        F.col("source_file").alias("first_file"), F.col("line_no").alias("first_line"), "age", "sex"
    )
    new = drop_incomplete(tickets).select("id", rec.alias("r"))
    old = current.select("id", F.struct("first_file", "first_line", "age", "sex").alias("r"))
    return new.unionByName(old).groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")


@dataclass
class PassengerTableProcessor:
    """Merges one micro-batch of ticket lines into the table under ``state_dir``."""

    state_dir: str

    @property
    def table_root(self) -> str:
        return posixpath.join(self.state_dir, "passengers")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = versioned.read_latest(spark, self.table_root, STATE_SCHEMA, before=batch_id)
        versioned.write_version(merge_first_records(current, batch), self.table_root, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """The passenger table as of the last committed batch: id, age, sex."""
        return versioned.read_latest(spark, self.table_root, STATE_SCHEMA).select("id", "age", "sex")

    def path(self, *parts: str) -> str:
        return posixpath.join(self.state_dir, *parts)
