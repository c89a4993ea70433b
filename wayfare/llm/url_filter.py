"""Allows or blocks URLs by rules, and by a linear model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table

#: (verdict, host, start of the path); the longest that fits decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Labelled hosts made up for training; every one is combined with the paths and prefixes below.
BLOCKED_HOSTS = "casino-win free-bets cheap-pills ads-track poker-room hot-dating win-lottery payday-loans click-ads buy-followers xxx-cams slots-bonus".split()
ALLOWED_HOSTS = "thering tiontion daily-news city-library open-science river-museum thandes garden-notes erandsh math-school lyonest weather-map".split()
PREFIXES, PATHS = ("", "www.", "m.", "blog."), ("/en/17", "/fr/2040.html", "/de/311/", "/")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z as a to z) and path; both are empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _with_characters(urls: DataFrame) -> DataFrame:
    return urls.withColumns({f"{c}_chars": F.split(F.concat(F.lit("^"), c, F.lit("$")), "") for c in ("host", "path")})


def url_model(spark: SparkSession, labelled: list[tuple[str, str, int]] | None = None) -> PipelineModel:
    """A model fitted on (host, path, 1 to block) rows."""
    labelled = labelled or [
        (f"{prefix}{host}.example.com", path, label)
        for label, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS)) for host in hosts for prefix in PREFIXES for path in PATHS
    ]
    steps, columns = [], []
    for part, size in (("host", 3), ("host", 4), ("path", 3)):
        name = f"{part}_{size}"
        steps += [NGram(n=size, inputCol=f"{part}_chars", outputCol=f"{name}_grams"), HashingTF(inputCol=f"{name}_grams", outputCol=name, numFeatures=4096, binary=True)]
        columns.append(name)
    steps += [VectorAssembler(inputCols=columns, outputCol="features"), LogisticRegression(labelCol="label", regParam=0.01, standardization=False, maxIter=30)]
    rows = spark.createDataFrame(labelled, "host string, path string, label int").coalesce(1)
    return Pipeline(stages=steps).fit(_with_characters(rows))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, model: PipelineModel | None = None) -> DataFrame:
    """For each row of ``pages`` (page_id, url; other columns are ignored):
    page_id, host, path, rule (null where none fits) and verdict.

    A rule fits its host and all subdomains, if the path starts with the
    rule's. A null url, or one without ``://``, has an empty host and path and
    is left to the model. Repeated rows each get a row.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col("path").startswith(start)
        rule, ruled = F.when(fits, F.lit(domain + start)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(ruled)
    scored = (model or url_model(pages.sparkSession)).transform(_with_characters(parts))
    by_model = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, by_model).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page of ``data_dir``."""
    return judged_urls(read_text_table(spark, data_dir, "pages"))
