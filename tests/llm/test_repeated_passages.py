import random
import re

from wayfare.llm.repeated_passages import without_repeated_passages


def by_brute_force(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for p in range(len(w) - window + 1):
            key = tuple(w[p: p + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {q for p in range(len(w) - window + 1) if first[tuple(w[p: p + window])] < i for q in range(p, p + window)}
        out.append((i, len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone)))
    return sorted(out)


def made_up_rows():
    """Random texts that share passages of many lengths, some of them cut or changed."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "é"]
    passages = [rng.choices(words, k=rng.choice([49, 50, 51, 80, 300])) for _ in range(8)]
    rows = []
    for _ in range(120):
        text = []
        for _ in range(rng.choice([0, 1, 3])):
            p = rng.choice(passages)
            a = rng.choice([0, 0, 7])
            text += rng.choices(words, k=rng.choice([0, 5, 60])) + p[a: len(p) - rng.choice([0, 0, 3])]
            if text and rng.random() < 0.3:
                text[rng.randrange(len(text))] = "changed"
        rows.append(rng.choice([" ", "\n", "  "]).join(text))
    rows += ["", None, " \t", "a " * 400, "a " * 90, "b a " * 70, "word " * 49]
    rng.shuffle(rows)
    return list(enumerate(rows, -3))


def test_kept_words_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, version int")
    for window in (50, 8):
        got = without_repeated_passages(docs, window)
        assert sorted(map(tuple, got.collect())) == by_brute_force(rows, window)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    text = " ".join(f"w{i}" for i in range(60))
    got = without_repeated_passages(spark.createDataFrame([(2, text), (2, text), (2, None), (None, text), (None, "x")], schema)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in got) == [("2", 0, 0), ("2", 60, 0), ("2", 60, 0), ("None", 1, 0), ("None", 60, 60)]
    assert without_repeated_passages(spark.createDataFrame([], schema)).collect() == []
