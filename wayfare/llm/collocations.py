"""Finds collocations: words that stand together more often than apart.

Every word begins one window of ``max_words`` words, padded where its piece of
text ends. Only these windows are counted; ROLLUP then sums them over their
last words, which gives the counts of all shorter phrases too.

Words are counted first. They travel as numbers: a short one for each of the
``DICTIONARY`` most frequent words, which every task knows, and a 64-bit hash
for the rest. A window ends before a word that is too rare to be part of any
collocation, so most windows are short. That two words never share a hash is
checked on the vocabulary; if they do, words are hashed anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table, stored
from wayfare.llm.words import byte_hashes, byte_table, find_words, lowered, mix, text_bytes, text_chunks

MIN_COUNT, MAX_WORDS, TOP = 10, 3, 2000
#: A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 50
SCALE = 1_000_000
UNKNOWN = "und"
DICTIONARY = 1_000_000

_BREAKS = [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]
_WORDS = byte_table([0x20, 0x09, *_BREAKS])
_UNBROKEN = byte_table(_BREAKS)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        data, starts, ends, first = find_words(batch.column("text"), _WORDS)
        places = np.concatenate(([0], np.cumsum(ends - starts)))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(lowered(data)[_WORDS[data]])])
        languages = batch.column("lang").dictionary_encode()
        spoken = np.repeat(languages.indices.to_numpy(), np.diff(first))
        for at, language in enumerate(languages.dictionary.to_pylist()):
            found = words.filter(pa.array(spoken == at)).value_counts()
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), found.field("values").cast(pa.string()), found.field("counts")], ["lang", "word", "n"]
            )


def _ids(hashes: np.ndarray, languages: list[str], owner: np.ndarray, seed: int) -> np.ndarray:
    """Numbers of words by their hashes and languages. The sign is set, so none is a position in the dictionary, or zero."""
    codes = {x: int.from_bytes(hashlib.blake2b(f"{seed} {x}".encode(), digest_size=8).digest()) for x in set(languages)}
    spoken = np.array([codes[x] for x in languages], np.uint64)[owner]
    return (mix(hashes ^ spoken) | np.uint64(1 << 63)).view(np.int64)


def _numbered(seed: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, places = text_bytes(batch.column("word"))
            ids = _ids(byte_hashes(data, places[:-1], places[1:]), batch.column("lang").to_pylist(), np.arange(batch.num_rows), seed)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *batch.columns], ["id", "lang", "word", "n"])

    return run


def _windows(seed: int, dictionary: np.ndarray, complete: bool, max_words: int) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            data, starts, ends, first = find_words(batch.column("text"), _WORDS)
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            piece = np.cumsum(~_UNBROKEN[data])[starts] + text if len(data) else text
            ids = _ids(byte_hashes(lowered(data), starts, ends), batch.column("lang").to_pylist(), text, seed)
            words = np.zeros(len(ids), np.int64) if complete else ids
            if len(dictionary):
                at = np.searchsorted(dictionary, ids).clip(max=len(dictionary) - 1)
                words = np.where(dictionary[at] == ids, at + 1, words)
            columns = [words]
            for lead in range(1, max_words):
                following = np.zeros_like(words)
                together = (piece[lead:] == piece[:-lead]) & (columns[-1][: len(words) - lead] != 0)
                following[: len(words) - lead] = np.where(together, words[lead:], 0)
                columns.append(following)
            yield pa.RecordBatch.from_arrays([pa.array(c[words != 0]) for c in columns], [f"w{i}" for i in range(max_words)])

    return run


def _vocabulary(texts: DataFrame) -> tuple[DataFrame, int]:
    """Every word of each language with its number and count, and the seed that gives different words different numbers."""
    found = texts.mapInArrow(_word_counts, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    found, seed = stored(found, "words"), 0
    while True:
        words = stored(found.mapInArrow(_numbered(seed), "id bigint, lang string, word string, n bigint"), "vocabulary")
        if words.groupBy("id").count().filter("count > 1").isEmpty():
            return words, seed
        seed += 1


def frequent_phrases(texts: DataFrame, vocabulary: DataFrame, seed: int, min_count: int, max_words: int) -> DataFrame:
    """lang, words (an array) and f for each phrase of up to ``max_words`` words with at least ``min_count`` occurrences."""
    common = vocabulary.filter(F.col("n") >= min_count)
    # At most DICTIONARY numbers, sent to every task.
    found = common.orderBy(F.desc("n"), "id").select("id").limit(DICTIONARY).toPandas()
    dictionary = np.sort(found["id"].to_numpy(np.int64))
    complete = len(dictionary) < DICTIONARY
    columns = [f"w{i}" for i in range(max_words)]
    windows = texts.mapInArrow(_windows(seed, dictionary, complete, max_words), ", ".join(f"{c} bigint" for c in columns))
    counted = texts.sparkSession.sql(
        f"select {', '.join(columns)}, count(*) as f from {{windows}} group by w0, rollup({', '.join(columns[1:])}) having count(*) >= {min_count}",
        windows=windows,
    )

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for column in batch.columns[:-1]:
                at = column.fill_null(0).to_numpy(zero_copy_only=False)
                ids = np.where(at > 0, dictionary[at.clip(1, len(dictionary)) - 1], at) if len(dictionary) else at
                columns.append(pa.array(ids, mask=column.is_null().to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([*columns, batch.column("f")], batch.schema.names)

    # Zero stands for the end of a piece, and null for words that were summed over.
    phrases = counted.filter(" and ".join(f"coalesce({c}, 1) != 0" for c in columns))
    phrases = stored(phrases.mapInArrow(decoded, phrases.schema), "frequent-phrases")
    for i, column in enumerate(columns):
        names = common.select(F.col("id").alias(column), F.col("word").alias(f"word{i}"), *(["lang"] if not i else []))
        phrases = phrases.join(names, column, "left" if i else "inner")
    return phrases.select("lang", F.array_compact(F.array(*(f"word{i}" for i in range(max_words)))).alias("words"), "f")


def _joined(words: F.Column) -> F.Column:
    return F.array_join(words, " ")


def collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The ``top`` collocations of each language in ``documents`` (text, lang; other columns are ignored).

    Words are split at spaces and tabs, with A to Z in lower case; a phrase
    doesn't reach across a line end or one of . , ; : ! ?. A phrase of two to
    ``max_words`` words counts from ``min_count`` occurrences (a). Cut in two,
    with l and r occurrences of its parts, it scores the floor of
    1,000,000 a a / (l r), by the cut with the lowest score, the first of
    several. Phrases go if a longer one around them has ``covered_percent`` of
    their occurrences. Ranks follow the score, then a, then the phrase. Each
    row also has n, the number of words of the language.

    A null text has no words, a null language is ``und``, repeated rows count
    each time, and an empty table gives an empty result.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    vocabulary, seed = _vocabulary(texts)
    phrases = frequent_phrases(texts, vocabulary, seed, min_count, max_words)
    phrases = stored(phrases.withColumn("phrase", _joined(F.col("words"))), "phrases")
    counts = phrases.select("lang", "phrase", "f")
    longer = phrases.filter(F.size("words") > 1)

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).withColumns({
        "first": _joined(F.slice("words", F.lit(1), F.col("k"))), "rest": _joined(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))),
    })
    scored = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals of 38 digits hold these products exactly.
    score = F.expr(f"(cast(f as decimal(19)) * f * {SCALE}) div (cast(l as decimal(19)) * r)")
    best = scored.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = longer.filter(F.size("words") > 2).select("lang", "f", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = best.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 collocations of each language in the documents of ``data_dir``."""
    return collocations(read_text_table(spark, data_dir, "documents"))
