"""Removes passages of 50 or more words that an earlier document already has.

A window of 50 consecutive words is an edge of the de Bruijn graph of the
collection: it joins its first 49 words to its last 49. Windows that follow
each other in a text form a path, and most repeated paths don't branch. They
are compacted before anything is shuffled:

1. Each window is labelled with the smallest hash among its ten-word runs.
   Neighbouring windows with one label become one path, about twenty windows
   long. Cuts depend on the words alone, so a passage has the same paths in
   every document, except at its ends.
2. Paths are joined by label and by a hash of all their windows. A path that an
   earlier document has too is repeated as a whole.
3. Where a label has several paths, they branch. One document of each such path
   is read again, and its single windows are joined instead.

The places found are carried as coordinates (first window, number of windows)
to the source text, which removes the words that they cover. Keys have 128
bits, so chance matches don't occur even over many billions of windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import identified, read_text_table, stored, with_own_ids
from wayfare.llm.words import Words, hashed_words, rolling_hashes, rolling_minimum, segment_hashes, text_chunks
from wayfare.operators.joins import salted_lookup_join

WINDOW_WORDS = 50
LABEL_WORDS = 10


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window begins, and the hashes of all windows by position."""
    hashes = rolling_hashes(words.hashes, window)
    return np.flatnonzero(words.left()[: len(hashes)] >= window), hashes


def _paths(window: int) -> callable:
    width = min(LABEL_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = hashed_words(batch.column("text"))
            at, hashes = _windows(words, window)
            if not len(at):
                continue
            label = rolling_minimum(rolling_hashes(words.hashes, width), window - width + 1)[at]
            text = words.text_of()[at]
            new = np.flatnonzero(np.concatenate(([True], (label[1:] != label[:-1]) | (text[1:] != text[:-1]))))
            ends = np.concatenate((new[1:], [len(at)]))
            text = text[new]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    batch.column("version").take(pa.array(text)),
                    pa.array(label[new].view(np.int64)),
                    pa.array(segment_hashes(hashes[at], new, ends).view(np.int64)),
                    pa.array(at[new] - words.first[text]),
                    pa.array(ends - new),
                ],
                ["doc_id", "version", "label", "path", "start", "windows"],
            )

    return run


def _single_windows(window: int) -> callable:
    """The windows at the given places of each text, one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = hashed_words(batch.column("text"))
            hashes = rolling_hashes(words.hashes, window)
            spots = batch.column("spots")
            text = pc.list_parent_indices(spots).to_numpy()
            start, count, label = (pc.struct_field(spots.flatten(), k).to_numpy() for k in ("start", "windows", "label"))
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(start, count) + within
            text = np.repeat(text, count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    batch.column("version").take(pa.array(text)),
                    pa.array(np.repeat(label, count)),
                    pa.array(hashes[words.first[text] + start].view(np.int64)),
                    pa.array(start),
                ],
                ["doc_id", "version", "label", "path", "start"],
            )

    return run


def _cleaned(window: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
            counts, removed, kept = [], [], []
            for text, spots in zip(texts, batch.column("spots"), strict=True):
                words = text.split()
                counts.append(len(words))
                if spots.is_valid:
                    start, size = (pc.struct_field(spots.values, k).to_numpy() for k in ("start", "windows"))
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def _repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``first_id``, the smallest document that has the same label and path."""
    first = rows.groupBy("label", "path").agg(F.min("doc_id").alias("first_id"))
    return salted_lookup_join(rows, first, ["label", "path"])


def without_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, n_words, n_removed and kept_text, the kept words joined by a space.

    A word goes if a window of ``window`` words covers it that also starts in
    a document with a smaller doc_id; what repeats within one document only
    stays. Words are separated by ASCII white space. A null text has no words.
    Rows with a null doc_id come after all others and keep their words among
    themselves. Rows that repeat a doc_id are one document in this respect. An
    empty table gives an empty result.
    """
    texts = identified(documents)
    row = "doc_id bigint, version bigint, label bigint, path bigint, start bigint"
    paths = stored(texts.mapInArrow(_paths(window), f"{row}, windows bigint"), "paths")
    labels = paths.groupBy("label").agg(
        F.min("doc_id").alias("first_id"), (F.min("path") != F.max("path")).alias("branches"), F.count(F.lit(1)).alias("n")
    ).filter("n > 1").drop("n")
    common = stored(salted_lookup_join(paths, labels, ["label"]), "common_paths")
    branching = _repeats(common.filter("branches").drop("first_id"))
    single = (
        branching.filter("doc_id = first_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start", "windows", "label")).alias("spots"))
    )
    windows = texts.join(single, ["doc_id", "version"]).mapInArrow(_single_windows(window), row)
    spots = (
        common.filter("not branches and first_id < doc_id").select("doc_id", "version", "start", "windows")
        .unionByName(branching.filter("first_id < doc_id").select("doc_id", "version", "start", "windows"))
        .unionByName(
            _repeats(stored(windows, "single_windows")).filter("first_id < doc_id").select("doc_id", "version", "start", F.lit(1).cast("bigint").alias("windows"))
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start", "windows")).alias("spots"))
    )
    return with_own_ids(
        texts.join(spots, ["doc_id", "version"], "left")
        .mapInArrow(_cleaned(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document of ``data_dir``, with a digest of the kept words."""
    kept = without_repeated_passages(read_text_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
