"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data_dir) and returns a DataFrame, which
``run`` writes to the shared work folder and reads back for the next stage.
All but the last return the columns of ``documents``. Rows are judged one by
one, also where they lack a doc_id or share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.decontamination import benchmark_hits
from wayfare.llm.inputs import read_text_table, stored
from wayfare.llm.near_duplicates import near_duplicates
from wayfare.llm.packing import packed
from wayfare.llm.personal_data import redacted
from wayfare.llm.toxicity import toxicity


def _told_apart(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs``, and the same with a doc_id of its own for each row.

    The two are one where every row has such an id already. Otherwise rows are
    numbered and written, and the first has the number as ``row``.
    """
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row", F.col("doc_id")), docs
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    return numbered, numbered.withColumn("doc_id", F.col("row")).drop("row")


def _without(docs: DataFrame, rejected: DataFrame, columns: list[str]) -> DataFrame:
    return docs.join(rejected.select(F.col("doc_id").alias("row")), "row", "left_anti").select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    rows, apart = _told_apart(docs)
    labels = read_text_table(spark, data_dir, "labels").join(rows.select("doc_id", "row"), "doc_id").drop("doc_id")
    return _without(rows, toxicity(apart, labels.withColumnRenamed("row", "doc_id")).filter("toxic"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    rows, apart = _told_apart(docs)
    return _without(rows, near_duplicates(apart).filter("not kept"), docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    rows, apart = _told_apart(docs)
    return _without(rows, benchmark_hits(apart, read_text_table(spark, data_dir, "benchmark")).filter("contaminated"), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents in ``data_dir`` that pass every stage."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
