"""Packs documents into training sequences of fixed length with little padding.

Every text becomes token ids and an end id. Documents are cut at multiples of
the sequence length, so that only each document's last piece has to be fitted.
Pieces are dealt at random into groups of a few thousand, and each group is
packed on its own by first-fit decreasing: the longest piece first, each into
the first sequence that has room. A tournament tree over the free room of all
sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table, stored
from wayfare.llm.words import text_chunks

CAPACITY = 1024
END_ID = 0
GROUP_PIECES = 4096

# How byte-level BPE vocabularies of this kind split a text before merging, and their special token.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: Words whose ids a worker remembers.
REMEMBERED = 300_000
_BEFORE_WORD = re.compile(r" (?=\S)")
_WIDER_SPACE = re.compile(r" (?:\s|\Z)")
# Unicode white space that is too long for the library's pattern search.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class TextIds:
    """Token ids of texts by a byte-level BPE vocabulary, as little-endian 32-bit values.

    The vocabulary never joins what lies on both sides of a space before a
    word, so words are encoded one by one, and frequent ones only once.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encode = self.encoding.encode
        return [array("I", encode(t, allowed_special="all")).tobytes() for t in texts]

    def _with_long_space(self, text: str) -> bytes:
        """The pattern makes one piece of a stretch of white space, less its last
        character, which belongs to what follows; pieces are encoded on their own."""
        out, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            piece = self.encoding._encode_single_piece(text[space.start():end])
            out += [*self([text[at:space.start()]]), array("I", piece).tobytes()]
            at = end
        return b"".join([*out, *self([text[at:]])])

    def __call__(self, texts: list[str]) -> list[bytes]:
        if any(map(_LONG_SPACE.search, texts)):
            return [self._with_long_space(t) if _LONG_SPACE.search(t) else self([t])[0] for t in texts]
        split = []
        for text in texts:
            split.append(_BEFORE_WORD.split(text) if _WIDER_SPACE.search(text) else text.split(" "))
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({w for words in split for w in words[1:]} - self.known.keys())
        self.known.update(zip(new, self._encode([" " + w for w in new]), strict=True))
        starts = self._encode([words[0] for words in split])
        get = self.known.__getitem__
        return [start + b"".join(map(get, words[1:])) for start, words in zip(starts, split, strict=True)]


def _pieces(ranks_file: str, capacity: int, with_ids: bool) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TextIds(ranks_file)
        end, step = np.array([END_ID], dtype="<u4").tobytes(), 4 * capacity
        for batch in text_chunks(batches):
            rows, starts, lengths, sums, totals, parts = [], [], [], [], [], []
            for row, ids in enumerate(ids_of([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                for at in range(0, len(ids), step):
                    part = ids[at: at + step]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    totals.append(len(ids) // 4)
                    if with_ids:
                        parts.append(part)
            columns = [batch.column("doc_id").take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    return run


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. Equal lengths keep their order."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # node i has the larger room of nodes 2i and 2i + 1
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def packed(
    documents: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = False, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """The pieces of all ``documents`` (doc_id, text; other columns are ignored) and their places.

    Each piece has doc_id, start (ids of its document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset, and with ``with_ids`` the
    ids themselves as little-endian 32-bit values. A null or empty text has
    the end id only. Rows with a null or repeated doc_id are packed like any
    other. An empty table gives an empty result. ``ranks_file`` has
    a byte-level BPE vocabulary, by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    row = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids binary" * with_ids
    pieces = stored(documents.select("doc_id", "text").mapInArrow(_pieces(ranks_file, capacity, with_ids), row), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that a task that runs again gives the same sequences.
        rows = rows.sort_values(["doc_id", "start", "length", "ids_crc32"], ignore_index=True)
        sequence, offset = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["part"] * 2**32 + sequence, offset=offset).drop(columns="part")

    # The place in the written file parts rows that are equal otherwise, and is the same when a task runs again.
    spread = F.xxhash64("doc_id", "start", "ids_crc32", "_metadata.row_index")
    return (
        pieces.withColumn("part", F.pmod(spread, F.lit(groups).cast("bigint")))
        .groupBy("part")
        .applyInPandas(pack, f"{row}, sequence_id bigint, offset bigint")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of ``data_dir`` packed into sequences of at most 1024 tokens."""
    return packed(read_text_table(spark, data_dir, "documents"))
