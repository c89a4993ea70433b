"""Near-duplicate documents: MinHash candidates, verified step by step.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The work is done in four steps:

1. Every text becomes a set of hashed shingles. Documents with equal sets form
   a class, and only the smallest ``doc_id`` of a class goes on, so thousands
   of exact copies cost as much as one text.
2. A signature of 128 minimum hashes is cut into 32 bands of four. Documents
   that share a band are candidates; a pair at the threshold is missed with a
   probability of (1 - 0.75**4)**32, about 5 in a million.
3. Within a bucket of candidates, signatures are compared batch after batch. A
   pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold is below ``MISS_PROBABILITY``. Survivors are verified
   on their full sets, unless verified links already connect them. In a large
   bucket, all documents are first compared with one of them. Those that this
   connects needn't be compared with each other; the others are compared with
   all, in a grid of blocks for separate tasks. Pairs are never written out,
   only the links that connect something new.
4. Connected components over the links give each class its smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table, stored
from wayfare.llm.words import hashed_words, mix, rolling_hashes, segment_hashes, text_chunks
from wayfare.operators.graph import connected_components
from wayfare.operators.joins import salted_lookup_join

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, ROWS = 32, 4
BATCH = 32
MISS_PROBABILITY = 1e-6
#: Documents of a bucket that one task compares with as many others.
BLOCK = 512

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SPREAD = np.uint64(0xD1342543DE82EF95)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words
    has one shingle, all its words; one without words has none."""
    words = hashed_words(column, lower=True)
    rolled = rolling_hashes(words.hashes, width)
    sets = []
    for start, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - start >= width:
            sets.append(np.unique(rolled[start: end - width + 1]))
        elif end > start:
            sets.append(segment_hashes(words.hashes, np.array([start]), np.array([end])))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minimum hashes for each set; sets must not be empty."""
    values = np.concatenate(sets)
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    out = np.empty((len(sets), len(_FACTORS)), dtype=np.uint32)
    for i, factor in enumerate(_FACTORS):
        out[:, i] = (np.minimum.reduceat(values * factor, first) * _SPREAD) >> np.uint64(32)
    return out


@cache
def fewest_matches(compared: int, threshold: float = THRESHOLD_PERCENT / 100, miss: float = MISS_PROBABILITY) -> int:
    """The fewest equal hashes among ``compared`` that leave a pair in the race.

    With a uniform prior, the chance that the similarity reaches the threshold
    after m matches in n is that of at most m successes in n + 1 trials.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        some = np.flatnonzero(sizes)
        key = np.zeros((2, len(sets)), dtype=np.uint64)
        bands: list[np.ndarray | None] = [None] * len(sets)
        if len(some):
            kept = [sets[i] for i in some]
            first = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
            values = np.concatenate(kept)
            key[0, some] = np.add.reduceat(mix(values), first)
            key[1, some] = np.add.reduceat(mix(values ^ _SPREAD), first)
            parts = signatures(kept).astype(np.uint64).reshape(len(kept), BANDS, ROWS)
            hashed = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
            for r in range(ROWS):
                hashed = mix(hashed * _SPREAD + parts[:, :, r])
            for i, row in zip(some, hashed.view(np.int64), strict=True):
                bands[i] = row
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(key[0].view(np.int64)), pa.array(key[1].view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


class _Links:
    """Which documents of a bucket are already connected."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def join(self, a: int, b: int) -> None:
        self.group[self.group == self.group[b]] = self.group[a]


def linking_pairs(sets: list[np.ndarray], sketch: np.ndarray, side: np.ndarray) -> list[tuple[int, int]]:
    """Verified links that connect all the given sets that can be connected.

    ``sketch`` has their signatures. ``side`` is 0 for all (compare every
    pair), or splits the sets into 0 and 1 (compare only across).
    """
    across, links, out = bool(side.any()), _Links(len(sets)), []
    later = np.arange(len(sets))
    for a in range(len(sets)):
        others = later[side == 1] if across else later[a + 1:]
        if across and side[a] == 1:
            continue
        equal = np.zeros(len(others), dtype=np.int64)
        for start in range(0, sketch.shape[1], BATCH):
            equal += (sketch[others, start: start + BATCH] == sketch[a, start: start + BATCH]).sum(axis=1)
            alive = equal >= fewest_matches(start + BATCH)
            others, equal = others[alive], equal[alive]
            if not len(others):
                break
        for b in others[np.argsort(-equal, kind="stable")]:
            if links.group[a] == links.group[b]:
                continue
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * shared >= THRESHOLD_PERCENT * (len(sets[a]) + len(sets[b]) - shared):
                links.join(a, b)
                out.append((a, b))
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; rows come sorted by cell."""
    rest: list[pa.RecordBatch] = []
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def links(table: pa.Table) -> pa.RecordBatch:
        if not table.num_rows:
            return pa.RecordBatch.from_pylist([], schema)
        sets = shingle_sets(table.column("text").combine_chunks())
        some = [i for i, s in enumerate(sets) if len(s)]
        table, sets = table.take(some), [sets[i] for i in some]
        sketch = signatures(sets) if sets else None
        ids = table.column("rep").to_numpy()
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
        side = (table.column("own").to_numpy() != keys[1]).astype(np.int8)
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        src, dst = [], []
        for start, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            own = side[start:end]
            if end - start > 1 and (keys[1, start] == keys[2, start] or own.any()):
                for a, b in linking_pairs(sets[start:end], sketch[start:end], own):
                    src.append(ids[start + a])
                    dst.append(ids[start + b])
        return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], schema=schema)

    def cell(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(c)[row].as_py() for c in ("bucket", "low", "high"))

    for whole in batches:
        for batch in text_chunks([whole], limit=8 << 20):
            last = cell(batch, batch.num_rows - 1)
            if rest and cell(rest[0], 0) == last:
                rest.append(batch)
                continue
            start = batch.num_rows - 1
            while start and cell(batch, start - 1) == last:
                start -= 1
            yield links(pa.Table.from_batches([*rest, batch.slice(0, start)]))
            rest = [batch.slice(start)]
    if rest:
        yield links(pa.Table.from_batches(rest))


def near_duplicate_links(documents: DataFrame, sketches: DataFrame, block: int = BLOCK) -> DataFrame:
    """Verified links (src, dst) between classes, each named by its smallest document."""
    classes = sketches.filter("n_shingles > 0 and doc_id is not null")
    first = classes.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    banded = classes.join(first, ["set_a", "set_b", "doc_id"], "left_semi").select(
        F.col("doc_id").alias("rep"), F.explode("bands").alias("bucket")
    ).distinct()
    # Many bands hold the same few documents: compare each such group once.
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("rep")).alias("members"), F.min("rep").alias("least"))
        .filter("size > 1")
        .groupBy("size", "members", "least")
        .agg(F.min("bucket").alias("bucket"))
    )
    placed = stored(banded.join(buckets.select("bucket", "size", "least"), "bucket"), "buckets")
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").alias("rep"), "text")
    whole = placed.filter(F.col("size") <= block).select("rep", "bucket", *(F.lit(0).alias(c) for c in ("own", "low", "high")))
    large = placed.filter(F.col("size") > block)
    if large.isEmpty():
        return _compared(whole, texts)
    known = stored(_compared(_with_first(large, block), texts), "first_links")
    return _compared(whole.unionByName(_unsettled(large, known, block)), texts).unionByName(known)


def _compared(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links within the cells (bucket, low, high). ``own`` is the block of a row: ``low`` or ``high``."""
    return (
        cells.join(texts, "rep")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_compare, "src bigint, dst bigint")
    )


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("rep", F.lit(1)), blocks).cast("int")


def _with_first(large: DataFrame, block: int) -> DataFrame:
    """Cells that compare the documents of each bucket with its smallest one only."""
    blocks = F.ceil(F.col("size") / F.lit(block)).cast("int")
    others = large.filter("rep != least").select("rep", "bucket", _block(blocks).alias("own"), _block(blocks).alias("low"), blocks.alias("high"))
    first = large.filter("rep = least").select(
        "rep", "bucket", blocks.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("low"), blocks.alias("high")
    )
    return others.unionByName(first)


def _unsettled(large: DataFrame, known: DataFrame, block: int) -> DataFrame:
    """Cells for all pairs of a bucket, but for those where ``known`` links connect both to its smallest document."""
    labels = connected_components(known).select(F.col("id").alias("rep"), "component")
    rows = stored(large.join(labels, "rep", "left").withColumn("component", F.coalesce("component", "rep")), "large_buckets")
    first = rows.filter("rep = least").select("bucket", F.col("component").alias("settled"))
    rows = salted_lookup_join(rows, first, ["bucket"]).withColumn("rest", F.col("component") != F.col("settled"))
    rows = salted_lookup_join(rows, rows.filter("rest").groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), ["bucket"])
    # Blocks of settled documents come first, then those of the rest.
    settled = F.ceil((F.col("size") - F.col("n")) / F.lit(block)).cast("int")
    more = F.ceil(F.col("n") / F.lit(block)).cast("int")
    return (
        rows.withColumn("own", F.when(F.col("rest"), settled + _block(more)).otherwise(_block(settled)))
        .withColumn("other", F.explode(F.sequence(F.when(F.col("rest"), F.lit(0)).otherwise(settled), settled + more - 1)))
        .select("rep", "bucket", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def near_duplicates(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, n_shingles (size of its set), component_id (the smallest doc_id
    that links lead to, itself included) and kept (doc_id = component_id).

    A null or wordless text has an empty set and stands alone. Rows with a
    null doc_id stand alone too: null component_id, kept. Rows that repeat a
    doc_id are judged each by its own text and share the links of that id. An empty table
    gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    sketches = stored(
        documents.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"),
        "sketches",
    )
    labels = connected_components(near_duplicate_links(documents, sketches, block)).select(
        F.col("id").alias("first_id"), "component"
    )
    narrow = sketches.drop("bands")
    classes = (
        narrow.filter("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"))
        .join(labels, "first_id", "left")
        .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return salted_lookup_join(narrow, classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents of ``data_dir``."""
    return near_duplicates(read_text_table(spark, data_dir, "documents"))
