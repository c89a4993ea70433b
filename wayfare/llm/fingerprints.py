"""Document fingerprints that can be subtracted: invertible Bloom lookup tables.

A text is cut into short paragraphs wherever a word's own hash says so, so an
edit changes only the paragraphs around it. Each paragraph's digest is added to
three cells of a small table: a count, a sum of digests and a sum of check
values. Subtracting two tables cancels what both texts have. Cells that hold a
single digest then give up theirs, which frees others, until the differing
digests are known. If some remain, the table was too small for the difference,
and both texts are put into one twice as large.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import NO_ID, read_text_table, with_own_ids
from wayfare.llm.words import hashed_words, mix, segment_hashes, text_chunks

#: Cells of a fingerprint; a multiple of three.
CELLS = 24
#: One word in so many ends a paragraph, on average.
PARAGRAPH_WORDS = 8
#: Neighbouring documents that one task reads together, and the most such stretches.
STRETCH_ROWS, MAX_STRETCHES = 4096, 10_000


def paragraph_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of all texts and, for each, the number of its text; both sorted by text."""
    words = hashed_words(pa.array(texts, pa.large_string()))
    if not len(words.hashes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owner = words.text_of()
    last = (words.hashes % np.uint64(PARAGRAPH_WORDS) == 0) | (words.left() == 1)
    ends = np.flatnonzero(last) + 1
    starts = np.concatenate(([0], ends[:-1]))
    digests, owner = segment_hashes(words.hashes, starts, ends), owner[starts]
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.concatenate(([True], (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])))
    return digests[new], owner[new]


def _cells(digests: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest in the table of its owner."""
    third = cells // 3
    return np.stack([owner * cells + i * third + (mix(digests + np.uint64(i + 1)) % np.uint64(third)).astype(np.int64) for i in range(3)])


def tables(digests: np.ndarray, owner: np.ndarray, n: int, cells: int = CELLS) -> np.ndarray:
    """For each of n texts, a row of cells (count, sum, check), as 64-bit values."""
    out = np.zeros((3, n * cells), dtype=np.uint64)
    for at in _cells(digests, owner, cells):
        for row, value in zip(out, (np.uint64(1), digests, mix(digests)), strict=True):
            np.add.at(row, at, value)
    return out.reshape(3, n, cells)


def peeled(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What each subtracted table gives up: the table, digest and sign (1 or -1)
    of all that is recovered, and for each table whether that is everything."""
    _, n, cells = difference.shape
    count, total, check = difference.reshape(3, -1).copy()
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    one, less = np.uint64(1), np.uint64(2**64 - 1)
    for _ in range(4 * cells):  # each turn frees at least one digest, or is the last
        at = np.flatnonzero((count == one) | (count == less))
        sign = count[at]
        digests = total[at] * sign
        pure = mix(digests) * sign == check[at]
        at, sign, digests = at[pure], sign[pure], digests[pure]
        if not len(at):
            break
        owner = at // cells
        _, first = np.unique(np.stack([owner.astype(np.uint64), digests]), axis=1, return_index=True)
        owner, sign, digests = owner[first], sign[first], digests[first]
        found.append((owner, digests, sign))
        for to in _cells(digests, owner, cells):
            np.subtract.at(count, to, sign)
            np.subtract.at(total, to, digests * sign)
            np.subtract.at(check, to, mix(digests) * sign)
    owner, digests, sign = (np.concatenate(f) for f in zip(*found, strict=True))
    return owner, digests, sign.view(np.int64), ~(count | total | check).reshape(n, cells).any(axis=1)


def differences(digests: np.ndarray, owner: np.ndarray, n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that only one of the texts left[i] and right[i] has: i, the
    digest, and 1 or -1 for the left or right text; sorted."""
    found, open_pairs, cells = [], np.arange(len(left)), CELLS
    while len(open_pairs):
        all_tables = tables(digests, owner, n, cells)
        pair, alone, sign, done = peeled(all_tables[:, left[open_pairs]] - all_tables[:, right[open_pairs]])
        whole = done[pair]
        found.append((open_pairs[pair[whole]], alone[whole], sign[whole]))
        open_pairs, cells = open_pairs[~done], cells * 2
        if len(open_pairs):  # the larger tables are only made for texts that still need them
            needed = np.zeros(n, dtype=bool)
            needed[left[open_pairs]] = needed[right[open_pairs]] = True
            digests, owner = digests[needed[owner]], owner[needed[owner]]
    pair, alone, sign = (np.concatenate(f) for f in zip(*found, strict=True))
    order = np.lexsort((alone, sign, pair))
    return pair[order], alone[order], sign[order]


def likeness(owner: np.ndarray, pair: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of paragraphs that texts left[i] and right[i] have in common: 0 to 1, and 1 if neither has any."""
    sizes = np.bincount(owner, minlength=int(max(left.max(), right.max())) + 1)
    total = sizes[left] + sizes[right]
    return np.where(total > 0, 1 - np.bincount(pair, minlength=len(left)) / np.maximum(total, 1), 1.0)


def _lists(pair: np.ndarray, digests: np.ndarray, n: int) -> pa.Array:
    """The digests of each of the first n pairs."""
    edges = np.searchsorted(pair, np.arange(n + 1))
    return pa.LargeListArray.from_arrays(edges, digests[: edges[-1]].view(np.int64)).cast(pa.list_(pa.int64()))


def encoded(table: np.ndarray) -> str:
    return base64.b64encode(table[0].astype("<u4").tobytes() + table[1:].astype("<u8").tobytes()).decode()


def _deal(edges: np.ndarray) -> callable:
    """Adds the stretch of each row. The first document of a stretch also goes to the end of the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            stretch = np.searchsorted(edges, ids, side="right") - 1
            rows = pa.Table.from_batches([batch])
            for part, to, guest in ((rows, stretch, False), (rows.filter(pa.array(edges[stretch] == ids)), (stretch[edges[stretch] == ids] - 1) % len(edges), True)):
                part = part.append_column("stretch", pa.array(to, pa.int64())).append_column("guest", pa.array([guest] * len(to), pa.bool_()))
                yield from part.to_batches()

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of texts in order; the last row of each chunk waits for the one after it."""
    waiting = None
    for batch in text_chunks(batches):
        rows = list(zip(*(batch.column(c).to_pylist() for c in ("stretch", "guest", "doc_id", "text")), strict=True))
        if waiting:
            rows.insert(0, waiting)
        waiting = rows[-1]
        # A stretch ends with its guest, of which further copies don't matter.
        pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:], strict=True) if not a[1]]
        if not pairs:
            continue
        own, after = [a[3] or "" for a, _ in pairs], [b[3] or "" for _, b in pairs]
        edited = [t[: len(t) - len(t) // 2] + u[: len(t) // 2] for t, u in zip(own, after, strict=True)]
        n = len(pairs)
        digests, owner = paragraph_digests(own + edited + after)
        at = np.arange(n)
        left, right = np.concatenate((at, at)), np.concatenate((at + n, at + 2 * n))
        pair, alone, sign = differences(digests, owner, 3 * n, left, right)
        near = likeness(owner, pair, left, right)
        prints = tables(digests, owner, 3 * n)
        columns = [
            [a[2] for a, _ in pairs], [len(t) for t in own], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            [encoded(prints[:, i]) for i in range(n)], [encoded(prints[:, i]) for i in range(n, 2 * n)], near[:n], near[n:],
            _lists(pair[sign > 0], alone[sign > 0], n), _lists(pair[sign < 0], alone[sign < 0], n),
        ]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "removed", "added"],
        )


def fingerprints(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    its fingerprint, that of an edited text, and their likeness.

    The edited text has the last half of the text replaced by the beginning of
    the next document by doc_id (after the last, the first). Columns: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next (likeness to the next document), removed and added (digests of
    the paragraphs that only the text or only the edited text has, as signed
    64-bit values in ascending order of the digest without sign). A null text is empty. Rows
    without a doc_id come last; rows that repeat one follow each other by text.
    An empty table gives an empty result.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows, first = texts.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    parts = min(MAX_STRETCHES, max(1, rows // STRETCH_ROWS))
    known = texts.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 100 * parts)).first()[0] if rows else None
    edges = np.unique(np.array([first, *(known or [])] if rows else [0], dtype=np.int64))
    return with_own_ids(
        texts.mapInArrow(_deal(edges), "doc_id bigint, text string, stretch bigint, guest boolean")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "guest", "doc_id", "text")
        .mapInArrow(
            _compare,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double,"
            " removed array<bigint>, added array<bigint>",
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document of ``data_dir``."""
    return fingerprints(read_text_table(spark, data_dir, "documents"))
