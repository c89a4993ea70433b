import random
import re

from wayfare.llm.decontamination import benchmark_hits


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(rows, items):
    out = []
    windows = [(i, w[p: p + 10]) for i, t in items if (w := words(t)) for p in range(max(1, len(w) - 9))]
    for d, t in rows:
        have, hit, found = words(t), set(), set()
        for i, w in windows:
            for p in range(len(have) - len(w) + 1):
                if have[p: p + len(w)] == w:
                    hit.update(range(p, p + len(w)))
                    found.add(str(i))
        out.append((d, len(have), len(hit), sorted(found), bool(hit)))
    return sorted(out)


def test_hits_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "The", "the"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 9, 10, 11, 40])))) for i in range(20)]
    items += [(20, "same same same same same same same same same same same"), (21, ""), (22, None), (23, items[0][1])]
    rows = []
    for i in range(150):
        t = rng.choices(vocabulary, k=rng.choice([0, 5, 80]))
        for _ in range(rng.choice([0, 1, 3])):
            w = items[rng.randrange(20)][1].split()
            w = w[rng.choice([0, 0, 2]):]
            t[rng.randint(0, len(t)):0] = [x.upper() if rng.random() < 0.2 else x for x in w]
        rows.append((i, rng.choice([" ", ", ", "-"]).join(t)))
    rows += [(900, None), (901, "same " * 15), (902, " ..."), (903, items[1][1])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, start int, item_id string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    expected = by_brute_force(rows, items)
    assert sum(r[4] for r in expected) > 40
    for slice_rows in (200_000, 60):
        assert sorted(map(tuple, benchmark_hits(docs, bench, slice_rows=slice_rows).collect())) == expected


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (1, "x")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(5, "b c"), (None, "a b")], "item_id bigint, text string")
    got = benchmark_hits(docs, bench).collect()
    assert sorted((str(r.doc_id), r.n_hit, r.item_ids) for r in got) == [("1", 0, []), ("1", 3, ["5"]), ("1", 3, ["5"]), ("None", 3, ["5"])]
    assert [r.contaminated for r in benchmark_hits(docs, bench.limit(0)).collect()] == [False] * 4
    assert benchmark_hits(docs.limit(0), bench).collect() == []
