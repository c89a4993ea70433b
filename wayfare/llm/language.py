"""Language of a text by unigram models over a fixed vocabulary of pieces.

Each language has a probability for every piece of a public vocabulary. A word
can be cut into pieces in many ways; the forward algorithm sums the
probabilities of all of them, so no single cut has to be right. The models
learn from labelled texts by expectation maximisation, with the same sums. A
text's score multiplies those of its words, and equal words are summed once. Pieces
and words may have any length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table
from wayfare.llm.words import byte_table, find_words, lowered, mix, segment_hashes, text_chunks

#: Labelled documents of each language that the models learn from, at most.
MAX_LABELLED = 150
TURNS = 3
UNKNOWN = "und"

_LETTERS = byte_table([b for b in range(128) if not chr(b).isalpha()])


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a public sentencepiece vocabulary, without their mark for a word's beginning."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return sorted({model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()) if not model.is_byte(i)})


def _longer(keys: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keys of byte strings that are one byte longer than those of ``keys``."""
    return mix(keys * np.uint64(257) + following + np.uint64(1))


@dataclass
class Letters:
    """Distinct words, one after the other in ``data``, and where each ends."""

    data: np.ndarray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


class Pieces:
    """A vocabulary that is searched byte by byte, as far as some piece begins that way."""

    def __init__(self, pieces: list[str]):
        self.pieces = sorted({p.encode() for p in pieces if p} | {bytes([b]) for b in range(256)})
        number = {}
        for i, piece in enumerate(self.pieces):
            key = np.zeros(1, np.uint64)
            for size, byte in enumerate(piece, 1):
                key = _longer(key, np.uint64(byte))
                number.setdefault(int(key[0]), -1)
                if size == len(piece):
                    number[int(key[0])] = i
        self.keys = np.array(sorted(number), dtype=np.uint64)
        self.numbers = np.array([number[int(k)] for k in self.keys])

    def find(self, words: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of each piece at each place within a word."""
        at, key, size, found = np.arange(len(words.data)), np.zeros(len(words.data), np.uint64), 0, []
        left = np.repeat(words.ends, words.lengths) - at
        while len(at):
            key, size = _longer(key, words.data[at + size]), size + 1
            place = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            known = self.keys[place] == key
            at, key, number = at[known], key[known], self.numbers[place[known]]
            whole = number >= 0
            found.append((at[whole], at[whole] + size, number[whole]))
            more = left[at] > size
            at, key = at[more], key[more]
        return tuple(np.concatenate(f) for f in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def distinct_words(texts: pa.Array) -> tuple[Letters, np.ndarray, np.ndarray]:
    """The distinct words of the texts in lower case; which of them each word is; and the text of each word."""
    data, starts, ends, first = find_words(texts, _LETTERS)
    data, owner = lowered(data), np.repeat(np.arange(len(texts)), np.diff(first))
    _, chosen, which = np.unique(segment_hashes(data.astype(np.uint64), starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[chosen]
    upto = np.cumsum(lengths)
    return Letters(data[np.arange(lengths.sum()) + np.repeat(starts[chosen] - upto + lengths, lengths)], upto), which, owner


class Cuts:
    """All ways to cut words into pieces.

    Where no piece crosses from one byte to the next, every way has a cut. The
    sums of the stretches between such places multiply, so even a very long
    word takes few steps. A stretch of n bytes has n + 1 nodes; pieces are its edges.
    """

    def __init__(self, words: Letters, pieces: Pieces):
        start, end, self.piece = pieces.find(words)
        crossed = np.zeros(len(words.data) + 1, dtype=np.int64)
        np.add.at(crossed, start + 1, 1)
        np.subtract.at(crossed, end, 1)
        free = np.cumsum(crossed) == 0
        free[words.ends], free[0] = True, False
        ends = np.flatnonzero(free)
        lengths = np.diff(ends, prepend=0)
        stretch = np.repeat(np.arange(len(ends)), lengths)[start]
        self.start, self.end = start + stretch, end + stretch
        self.last = ends + np.arange(len(ends))
        self.first = self.last - lengths
        self.word = np.searchsorted(words.ends, ends)
        self.stretch = stretch

    def sums(self, chances: np.ndarray, backward: bool = False) -> np.ndarray:
        """For each node and language, the logarithm of the sum over all cuts
        of what lies before it in its stretch, or after it."""
        source, target, origin = (self.end, self.start, self.last) if backward else (self.start, self.end, self.first)
        steps = np.abs(target - origin[self.stretch])
        order = np.argsort(steps * (len(self.start) + len(self.last) + 1) + target)
        source, target, steps, chance = source[order], target[order], steps[order], chances[self.piece[order]]
        new = np.flatnonzero(np.diff(target, prepend=-1))
        turns = np.flatnonzero(np.diff(steps[new], prepend=0))
        out = np.zeros((int(self.last[-1]) + 1 if len(self.last) else 0, chances.shape[1]))
        for a, b in zip(turns, [*turns[1:], len(new)], strict=True):
            low, high = new[a], new[b] if b < len(new) else len(target)
            groups = new[a:b] - low
            values = out[source[low:high]] + chance[low:high]
            largest = np.maximum.reduceat(values, groups)
            values -= np.repeat(largest, np.diff(groups, append=high - low), axis=0)
            out[target[new[a:b]]] = largest + np.log(np.add.reduceat(np.exp(values), groups))
        return out


@dataclass
class PieceModels:
    """For each language, the logarithm of each piece's probability."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[str]], pieces: list[str], turns: int = TURNS) -> PieceModels:
        known, languages, learned = Pieces(pieces), sorted(texts), []
        for language in languages:
            words, which, _ = distinct_words(pa.array(texts[language], pa.large_string()))
            cuts, times = Cuts(words, known), np.bincount(which, minlength=len(words.ends))
            chances = np.full((len(known.pieces), 1), -np.log(len(known.pieces)))
            for _ in range(turns):
                counts = _expected(cuts, times, chances) + 0.01
                chances = np.log(counts / counts.sum())[:, None]
            learned.append(chances)
        return cls(languages, known, np.concatenate(learned, axis=1))

    def scores(self, words: Letters) -> np.ndarray:
        """The log-probability of each word in each language."""
        if not len(words.ends):
            return np.zeros((0, len(self.languages)))
        cuts = Cuts(words, self.pieces)
        return np.add.reduceat(cuts.sums(self.chances)[cuts.last], np.flatnonzero(np.diff(cuts.word, prepend=-1)))


def _expected(cuts: Cuts, times: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece occurs over all cuts of the words, by the present model of a language."""
    if not len(cuts.last):
        return np.zeros(len(chances))
    before, after = cuts.sums(chances)[:, 0], cuts.sums(chances, backward=True)[:, 0]
    share = np.exp(before[cuts.start] + chances[cuts.piece, 0] + after[cuts.end] - before[cuts.last][cuts.stretch])
    return np.bincount(cuts.piece, share * times[cuts.word[cuts.stretch]], len(chances))


def _predict(models: PieceModels) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = batch.column("text")
            words, which, owner = distinct_words(texts)
            scores = models.scores(words)[which]
            total = np.stack([np.bincount(owner, s, len(texts)) for s in scores.T], axis=1)
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            spoken = [t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([models.languages[i] if s else UNKNOWN for i, s in zip(chance.argmax(axis=1), spoken, strict=True)], pa.string()),
                    pa.array(np.where(spoken, chance.max(axis=1), 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return run


def languages(documents: DataFrame, labelled: DataFrame, vocabulary_file: str | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, lang_pred and score, its probability among the learned languages.

    ``labelled`` has doc_id, text and lang; up to ``max_labelled`` documents of
    each language are learned from, chosen by a hash of doc_id, and rows with a
    null are left out. A null text, or one without a letter, is ``und`` with a
    score of 0, and so is every text if nothing is labelled. Rows with null or
    repeated ids each get a row. ``vocabulary_file`` is a sentencepiece model,
    by default piece_bpe_32k.model in $TOKENIZER_DIR.
    """
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.select("doc_id", "lang", "text").dropna()
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= max_labelled).select("doc_id").distinct()
    texts: dict[str, list[str]] = {}
    for row in known.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    rows = documents.select("doc_id", "text")
    if not texts:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predict(PieceModels.fit(texts, read_pieces(file))), "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """A third of all documents, by a hash of their id, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of ``data_dir``, learned from those that aren't held out."""
    documents = read_text_table(spark, data_dir, "documents")
    found = languages(documents, documents.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
