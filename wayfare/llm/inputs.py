"""Reading the text tables, and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.runtime import work_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(posixpath.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that
    later steps neither recompute it nor depend on an executor's disk."""
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Stands for a missing doc_id while rows are joined; larger than any other.
NO_ID = 2**63 - 1


def identified(documents: DataFrame) -> DataFrame:
    """doc_id, text and version, a hash of the text. The two tell rows apart
    where a doc_id is missing or repeated; ``with_own_ids`` brings nulls back."""
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("version"))


def with_own_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
