"""Token ids of documents in compact binary files.

A file holds segments, each followed by a line feed. A segment has, as
little-endian 64-bit integers,

* a header (see ``HEADER``),
* the id and the number of token ids of each document,
* for each block of ``BLOCK`` token ids, and for the end, where its words and
  its escapes begin, so that a part can be read without the rest,
* the words: the upper four bits select a width, and the other 60 hold as many
  token ids as fit at that width, the first one lowest,

and then the escapes as 32-bit integers. A field with all bits set stands for
the next escape, so one large id doesn't widen the ids around it. All words
with one width are packed or unpacked at once.

Spark's own text and binary file sources write and read the files. They
therefore appear only when a job has ended well, on any storage that Spark knows.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.inputs import identified, read_text_table, stored, with_own_ids
from wayfare.llm.words import text_chunks
from wayfare.runtime import work_path

WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
COUNTS = np.array([60 // w for w in WIDTHS])
BLOCK = 16_384
HEADER = ("magic", "file", "documents", "ids", "words", "escapes")
MAGIC = int.from_bytes(b"TOKENS8b", "little")

END_ID = 2
#: Text in one file, and token ids in one segment; a longer document is a file or segment of its own.
FILE_BYTES, SEGMENT_IDS = 32 << 20, 1 << 20
#: Words whose ids a worker remembers.
REMEMBERED, WORDS_AT_ONCE = 600_000, 1000


def _choose(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First id and selector of each word."""
    at = np.arange(len(ids), dtype=np.int32)
    block_end = np.minimum((at // BLOCK + 1) * BLOCK, len(ids)).astype(np.int32)
    best, chosen, following = np.full(len(ids), np.inf, np.float32), np.full(len(ids), len(WIDTHS) - 1, np.uint8), at + 1
    for selector, (width, count) in enumerate(zip(WIDTHS, COUNTS.tolist(), strict=True)):
        escaped = ids >= (1 << width) - 1
        # A width at which many ids are escapes hardly ever pays.
        if 4 * np.count_nonzero(escaped) > len(ids) and selector < len(WIDTHS) - 2:
            continue
        before = np.concatenate(([0], np.cumsum(escaped, dtype=np.int32)))
        end = np.minimum(at + count, block_end)
        bits = (64 + 32 * (before[end] - before[:-1])).astype(np.float32) / (end - at)
        better = bits < best
        best[better], chosen[better], following[better] = bits[better], selector, end[better]
        if not before[-1]:
            break  # A wider field can't hold more.
    steps, starts, i = following.tolist(), [], 0
    while i < len(steps):
        starts.append(i)
        i = steps[i]
    starts = np.array(starts, dtype=np.int64)
    return starts, chosen[starts]


def encode(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, file: int = 0) -> bytes:
    """A segment with documents whose token ids follow each other in ``ids`` (32-bit, without sign)."""
    starts, selectors = _choose(ids)
    ends = np.append(starts[1:], len(ids))
    words, is_escape = selectors.astype(np.uint64) << np.uint64(60), np.zeros(len(ids), dtype=bool)
    for selector in np.unique(selectors):
        rows, mark = np.flatnonzero(selectors == selector), np.uint64((1 << WIDTHS[selector]) - 1)
        for place in range(COUNTS[selector]):
            at = starts[rows] + place
            rows, at = rows[at < ends[rows]], at[at < ends[rows]]
            fields = ids[at].astype(np.uint64)
            is_escape[at] = fields >= mark
            words[rows] |= np.minimum(fields, mark) << np.uint64(place * WIDTHS[selector])
    edges = np.append(np.arange(0, len(ids), BLOCK), len(ids))
    escapes = np.concatenate(([0], np.cumsum(is_escape)))[edges]
    header = [MAGIC, file, len(doc_ids), len(ids), len(words), escapes[-1]]
    numbers = np.concatenate((header, doc_ids, lengths, np.searchsorted(starts, edges), escapes), dtype="<i8", casting="unsafe")
    return numbers.tobytes() + words.astype("<u8").tobytes() + ids[is_escape].astype("<u4").tobytes()


@dataclass
class Segment:
    """A segment as it lies in ``data``; token ids are decoded on demand."""

    file: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    first_word: np.ndarray
    first_escape: np.ndarray
    words: np.ndarray
    escapes: np.ndarray
    size: int

    @classmethod
    def read(cls, data: bytes, at: int = 0) -> Segment:
        """The segment that begins at a byte of ``data``; ``size`` is its length in bytes."""
        magic, file, documents, ids, words, escapes = np.frombuffer(data, "<i8", len(HEADER), at).tolist()
        if magic != MAGIC:
            raise ValueError(f"no token segment at byte {at}")
        edges, begin, found = -(-ids // BLOCK) + 1, at + 8 * len(HEADER), []
        for kind, count in (("<i8", documents), ("<i8", documents), ("<i8", edges), ("<i8", edges), ("<u8", words), ("<u4", escapes)):
            found.append(np.frombuffer(data, kind, count, begin))
            begin += found[-1].nbytes
        return cls(file, *found, size=begin - at)

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The token ids from ``start`` to ``end``; only the blocks that hold them are decoded."""
        total = int(self.lengths.sum())
        end = total if end is None else min(end, total)
        if start >= end:
            return np.empty(0, "<u4")
        low, high = start // BLOCK, -(-end // BLOCK)
        words = self.words[self.first_word[low]: self.first_word[high]]
        selectors = (words >> np.uint64(60)).astype(np.int64)
        counts = COUNTS[selectors]
        # The last word of a block may have room that the block didn't need.
        blocks = self.first_word[low: high + 1] - self.first_word[low]
        sizes = np.minimum(np.arange(low + 1, high + 1) * BLOCK, total) - np.arange(low, high) * BLOCK
        counts[blocks[1:] - 1] -= np.add.reduceat(counts, blocks[:-1]) - sizes
        starts = np.cumsum(counts) - counts
        out, is_escape = np.empty(int(counts.sum()), "<u4"), np.zeros(int(counts.sum()), dtype=bool)
        for selector in np.unique(selectors):
            rows, mark = np.flatnonzero(selectors == selector), np.uint64((1 << WIDTHS[selector]) - 1)
            for place in range(COUNTS[selector]):
                rows = rows[counts[rows] > place]
                fields = words[rows] >> np.uint64(place * WIDTHS[selector]) & mark
                out[starts[rows] + place] = fields
                is_escape[starts[rows] + place] = fields == mark
        out[is_escape] = self.escapes[self.first_escape[low]: self.first_escape[high]]
        return out[start - low * BLOCK: end - low * BLOCK]


def segments(data: bytes) -> Iterator[Segment]:
    """The segments of a whole file."""
    at = 0
    while at < len(data):
        segment = Segment.read(data, at)
        yield segment
        at += segment.size + 1


class TextIds:
    """Token ids of texts by a vocabulary file of the tokenizers library, as little-endian 32-bit values.

    Where the vocabulary marks the ends of words and drops white space, words
    are encoded apart from the text around them, and frequent ones only once.
    New words go to the library as one text, whose ids are cut at the marks.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}
        joint, *apart = self._encode(["a b.\nc", "a", "b", ".", "c"])
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.by_word = bool(mark) and joint == b"".join(apart)
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.is_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.is_end[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, words: list[str]) -> None:
        """Remembers words of letters only, each of which ends with one mark."""
        groups = [words[i: i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups]), strict=True):
            ends = 4 * np.flatnonzero(self.is_end[np.frombuffer(ids, np.uint32)]) + 4
            if len(ends) == len(group):
                self.known.update((w, ids[s:e]) for w, s, e in zip(group, [0, *ends[:-1].tolist()], ends.tolist(), strict=True))
            else:  # Some letters become a letter and a sign in lower case.
                self.known.update(zip(group, self._encode(group), strict=True))

    def _learn(self, words: set[str]) -> None:
        letters = {w: bare for w in words if (bare := w.rstrip(".,;:!?")).isalpha()}
        self._learn_letters(list(set(letters.values()) - self.known.keys()))
        rest = list((words - letters.keys() | {w[len(bare):] for w, bare in letters.items()}) - self.known.keys())
        self.known.update(zip(rest, self._encode(rest), strict=True))
        self.known.update((w, self.known[bare] + self.known[w[len(bare):]]) for w, bare in letters.items() if len(bare) < len(w))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        self._learn({w for words in split for w in words} - self.known.keys())
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in split]


@cache
def _text_ids(tokenizer_file: str) -> TextIds:
    """One for each Python worker, which remembers words from one task to the next."""
    return TextIds(tokenizer_file)


def _encoded(tokenizer_file: str, end_id: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, file = _text_ids(tokenizer_file), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        doc_ids, texts, held = [], [], 0

        def segment() -> pa.RecordBatch:
            data = encode(np.array(doc_ids, np.int64), np.array([len(t) // 4 for t in texts]), np.frombuffer(b"".join(texts), "<u4"), file)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

        for batch in text_chunks(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of([t or "" for t in batch.column("text").to_pylist()]), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield segment()

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Writes the token ids of all ``documents`` (doc_id, text; other columns are
    ignored) to files in a new folder, in ascending doc_id order over all files.

    Each document ends with ``end_id``; a null or empty text has no other id.
    Documents without an id come last, and those that share one are in the
    order of a hash of their text. An empty table gives files without a
    segment. ``tokenizer_file`` is by default word_bpe_49k.json in $TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = identified(documents).repartitionByRange(1 + size // file_bytes, "doc_id", "version").sortWithinPartitions("doc_id", "version")
    data = ordered.select("doc_id", "text").mapInArrow(_encoded(tokenizer_file, end_id), "data binary")
    # The text source writes the bytes of a string as they are, and a line feed.
    data.select(F.col("data").cast("string")).write.text(path)


def _decoded(with_ids: bool) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                at = 0
                for segment in segments(content.as_buffer()):
                    ids, ends = memoryview(segment.ids().tobytes()), np.cumsum(segment.lengths)
                    parts = [ids[4 * (e - n): 4 * e] for e, n in zip(ends.tolist(), segment.lengths.tolist(), strict=True)]
                    columns = [
                        pa.array(segment.doc_ids), pa.array(np.full(len(ends), segment.file)), pa.array(at + ends - segment.lengths),
                        pa.array(segment.lengths), pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    ]
                    names = ["doc_id", "file", "at", "n_tokens", "ids_crc32"]
                    yield pa.RecordBatch.from_arrays(
                        columns + [pa.array(map(bytes, parts), pa.binary())] * with_ids, names + ["ids"] * with_ids
                    )
                    at += int(ends[-1])

    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """The documents in the files of a folder: doc_id, file (its number), at
    (token ids before the document in its file), n_tokens, ids_crc32 and, with
    ``with_ids``, the ids as little-endian 32-bit values."""
    row = "doc_id bigint, file bigint, at bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return with_own_ids(spark.read.format("binaryFile").load(path).select("content").mapInArrow(_decoded(with_ids), row))


def with_starts(found: DataFrame) -> DataFrame:
    """Adds ``start``, the token ids of all documents before, to rows of ``read_token_files``."""
    # One row for each file of FILE_BYTES, so a single task can sum them up.
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.join(files.select("file", before.alias("before")), "file").withColumn("start", F.col("before") + F.col("at")).drop("before")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents of ``data_dir`` to files and reports what the files hold."""
    path = work_path(spark, "llm", "token-files")
    write_token_files(read_text_table(spark, data_dir, "documents"), path)
    found = with_starts(stored(read_token_files(spark, path), "token-file-documents"))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")
