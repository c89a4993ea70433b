
import numpy as np
import pytest

from wayfare.llm.inputs import read_text_table
from wayfare.llm.language import PieceModels, distinct_words, document_languages, languages


def test_sums_cover_every_segmentation():
    import pyarrow as pa

    pieces = ["ab", "ba", "aba", "b", "abbaabbaab", "baabbaabbaabba", "éa"]
    models = PieceModels.fit({"x": ["abab ab ba"], "y": ["bbb b abbaabbaabba"]}, pieces)
    chance = dict(zip(models.pieces.pieces, np.exp(models.chances)))
    assert {p.encode() for p in pieces} < chance.keys() and np.sum(list(chance.values()), axis=0) == pytest.approx(1)

    def total(word):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum(chance.get(word[i:end], 0) * sums[i] for i in range(end)))
        return sums[-1]

    # The last two are longer than any piece and have places that no piece crosses.
    wanted = ["abab", "abbb", "a", "abbaabba" * 5, "zéabzabaz" + "abbaab" * 3]
    words, which, owner = distinct_words(pa.array(["ABAB abbb", "a", *wanted[3:]]))
    assert owner.tolist() == [0, 0, 1, 2, 3]
    for word, score in zip(wanted, models.scores(words)[which], strict=True):
        assert np.exp(score) == pytest.approx(total(word.encode()), rel=1e-9)


def test_very_long_words_are_read_whole():
    import pyarrow as pa

    models = PieceModels.fit({"x": ["ab ab"], "y": ["ba bb"]}, ["ab", "ba"])
    words, which, _ = distinct_words(pa.array(["ab" * 20_000, "ab" * 10_000, "ñ" * 50_000]))
    long, half, _ = models.scores(words)[which]
    assert long == pytest.approx(2 * half, rel=1e-3) and long[0] > long[1]


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).join(read_text_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) and len(rows) > 200


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "12 !", None), (None, "word " * 9000 + "x" * 5000, "a"), (4, "é", "b")], "doc_id bigint, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages(docs, docs).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "b" and got[None][0] in ("a", "b")
    assert {r.lang_pred for r in languages(docs, docs.limit(0)).collect()} == {"und"}
    assert languages(docs.limit(0), docs).collect() == []
