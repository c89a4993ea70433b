"""Finds benchmark items in documents: exact ten-word windows, by a prefix-filtered join.

A document contains a window only if it contains every word of it, so it is
enough to look for one word, and the rarest finds the fewest false places. The
words of all windows are therefore ordered by how often the documents have
them. Documents are joined to windows on that rarest word alone; its position
in the window then says where the window must begin and end, and only places
that fit in the text are compared word by word.

Everything runs as DataFrame operations. The benchmark's windows are broadcast
in slices of a fixed number of rows; a larger benchmark takes more slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import identified, read_text_table, stored, with_own_ids

WINDOW_WORDS = 10
#: Windows that are broadcast at once.
SLICE_ROWS = 200_000

# Letters and digits of ASCII, and every character beyond it.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _joined(words: Column) -> Column:
    """Words as one string, with A to Z as a to z."""
    return F.translate(F.array_join(words, " "), _CAPITALS, _SMALL)


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item_id, words, size) windows; an item of fewer words is one window."""
    words = benchmark.select("item_id", F.split(_joined(_words("text")), " ").alias("words")).filter("words[0] != ''")
    starts = words.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))))
    return starts.select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words")).distinct().withColumn("size", F.size("words"))


def _in_slices(table: DataFrame, rows: int) -> list[DataFrame]:
    """``table`` in parts of about ``rows`` rows, each small enough to broadcast."""
    parts = -(-table.count() // rows)
    return [F.broadcast(table.filter(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == i)) for i in range(parts)]


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    for part in parts:
        empty = empty.unionByName(part)
    return empty


def benchmark_occurrences(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each place of an item's window in a document: doc_id, version, start, end, item_id.

    ``documents`` comes from ``identified``; positions count words, the end is exclusive.
    """
    windows = stored(item_windows(benchmark, window), "windows")
    texts = documents.select("doc_id", "version", _words("text").alias("text_words"))
    terms = stored(windows.select(F.explode("words").alias("term")).select(F.lower("term").alias("term")).distinct(), "terms")
    spoken = documents.select(F.explode(_words("text")).alias("word")).select(F.lower("word").alias("term"))
    empty = terms.select("term", F.lit(0).cast("bigint").alias("n")).limit(0)
    counts = _union([spoken.join(part, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n")) for part in _in_slices(terms, slice_rows)], empty)
    # The rarest word of each window; a word that no document has can't lead to a match.
    ranked = (
        windows.withColumn("key", F.xxhash64("item_id", "words"))
        .select("*", F.posexplode("words").alias("at", "word"))
        .withColumn("term", F.lower("word"))
        .join(counts, "term", "left")
        .groupBy("key", "item_id", "words", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "at")).alias("rarest"))
        .filter("rarest.n > 0")
    )
    prefixes = stored(
        ranked.select("item_id", "size", F.array_join("words", " ").alias("wanted"), "rarest.term", "rarest.at"), "prefixes"
    )
    placed = texts.select("*", F.posexplode("text_words").alias("position", "word")).withColumn("term", F.lower("word"))
    start = F.col("position") - F.col("at")
    found = [
        placed.join(part, "term")
        .filter((start >= 0) & (start + F.col("size") <= F.size("text_words")))
        .filter(_joined(F.slice("text_words", start + 1, F.col("size"))) == F.col("wanted"))
        .select("doc_id", "version", start.alias("start"), (start + F.col("size")).alias("end"), "item_id")
        for part in _in_slices(prefixes, slice_rows)
    ]
    return _union(found, documents.select("doc_id", "version", F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("item_id")).limit(0))


def _covered(spans: Column) -> Column:
    """Words under at least one of the spans (start, end)."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a.words + F.greatest(s.end - F.greatest(a.upto, s.start), F.lit(0))).alias("words"), F.greatest(a.upto, s.end).alias("upto")
        ),
        lambda a: a.words,
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, n_words, n_hit (words under a window of an item), item_ids (sorted
    as strings) and contaminated.

    ``benchmark`` has item_id and text. A null or wordless text, on either
    side, has no hits. Items without an id count as hits but are not listed.
    Rows with a null or repeated doc_id are judged by their own text. Without
    items, no document is contaminated; no documents give an empty result.
    """
    texts = identified(documents)
    hits = (
        benchmark_occurrences(texts, benchmark, window, slice_rows)
        .groupBy("doc_id", "version")
        .agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    )
    counted = texts.select("doc_id", "version", F.size(_words("text")).cast("bigint").alias("n_words"))
    return with_own_ids(
        counted.join(hits, ["doc_id", "version"], "left").select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.sort_array(F.coalesce("item_ids", F.array().cast("array<string>"))).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in every document of ``data_dir``, with a digest of the items found."""
    hits = benchmark_hits(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
