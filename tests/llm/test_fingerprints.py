import hashlib
import random

import pytest

from wayfare.llm import fingerprints as f


def test_edits_and_likeness_match_plain_python(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)] + ["é", "\U0001f600"]
    texts = {i * 3 - 5: " ".join(rng.choices(words, k=rng.choice([0, 1, 7, 100, 900]))) for i in range(300)}
    texts[1] = texts[4] = "same text in both"
    texts[7] = None
    rows = list(texts.items())
    rng.shuffle(rows)
    monkeypatch.setattr(f, "STRETCH_ROWS", 40)
    got = {r.doc_id: r for r in f.fingerprints(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, stretch int")).collect()}
    order = sorted(texts)
    assert sorted(got) == order

    def parts(text):
        return set(f.paragraph_digests([text])[0].tolist())

    def near(a, b):
        return 1 - len(parts(a) ^ parts(b)) / (len(parts(a)) + len(parts(b))) if parts(a) or parts(b) else 1.0

    for i, after in zip(order, order[1:] + order[:1]):
        own, other, r = texts[i] or "", texts[after] or "", got[i]
        edited = own[: len(own) - len(own) // 2] + other[: len(own) // 2]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        # Digests have no sign; columns of Spark do.
        assert {d % 2**64 for d in r.removed} == parts(own) - parts(edited) and {d % 2**64 for d in r.added} == parts(edited) - parts(own)
        assert r.near_edited == pytest.approx(near(own, edited)) and r.near_next == pytest.approx(near(own, other))
    assert got[1].fingerprint == got[4].fingerprint and got[1].near_next == 1


def test_missing_and_repeated_ids_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    rows = f.fingerprints(spark.createDataFrame([(None, "b c"), (1, "a"), (1, "a"), (1, "z"), (None, None)], schema)).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in rows) == [("1", 1), ("1", 1), ("1", 1), ("None", 0), ("None", 3)]
    assert f.fingerprints(spark.createDataFrame([], schema)).collect() == []
