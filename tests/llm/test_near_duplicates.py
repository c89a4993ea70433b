import random
import re

from wayfare.llm.near_duplicates import _compared, _unsettled, _with_first, fewest_matches, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for a, x in sets:
        for b, y in sets:
            if a < b and x and 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets}


def made_up_rows():
    """Random texts, exact copies, and chains of copies that change a little each time."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(30):
        text = rng.choices(words, k=rng.choice([3, 40, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            rows.append(" ".join(text))
            if rng.random() < 0.7:
                for _ in range(1 + len(text) // 60):
                    text[rng.randrange(len(text))] = rng.choice(words)
    rows += ["", None, " \t", "Same words here", "same Words HERE", "same words", "a " * 5000, "a " * 9000]
    rng.shuffle(rows)
    return list(enumerate(rows, 1))


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component string")
    for block in (512, 3):
        got = {tuple(r) for r in near_duplicates(docs, block).collect()}
        assert got == by_brute_force(rows)


def test_variants_of_one_text_are_not_copied_for_every_pair(spark):
    """Made-up pages of one template, and a few that only resemble some of them."""
    page = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*page, str(i)])) for i in range(300)]
    rows += [(300 + i, " ".join([*page[12 * i:], *(f"{i}x{j}" for j in range(12 * i))])) for i in range(4)]
    large = spark.createDataFrame([(i, 7, 304, 0) for i, _ in rows], "rep bigint, bucket bigint, size bigint, least bigint")
    texts = spark.createDataFrame(rows, "rep bigint, text string")
    first = _with_first(large, 10)
    known = _compared(first, texts)
    assert first.count() == 303 + 31 and known.count() >= 300
    left = _unsettled(large, known, 10)
    # One block with the few others meets each block of the rest once.
    assert left.count() < 3 * len(rows)
    assert {tuple(r) for r in near_duplicates(texts.withColumnRenamed("rep", "doc_id"), 10).collect()} == by_brute_force(rows)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id bigint, text string"
    text = "one two three four five six"
    got = near_duplicates(spark.createDataFrame([(None, text), (4, text), (4, text), (7, text)], schema)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (7, 2, 4, False)]))
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_pruning_keeps_what_may_reach_the_threshold():
    assert 0 < fewest_matches(32) < 24 and fewest_matches(32) < fewest_matches(64) < fewest_matches(128) < 96
