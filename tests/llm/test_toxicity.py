import random

from wayfare.llm.calibration import lowest_cut
from wayfare.llm.toxicity import toxicity


def made_up_rows(n):
    """Random words; texts of a third of the rows hold one of two telling words."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrstuv" for b in "abcdefghijklmnopqrstuv"]
    rows, labels = [], []
    for i in range(n):
        bad = i % 3 == 0
        text = rng.choices(words, k=rng.choice([10, 60, 400])) + [rng.choice(["grumblewort", "snarkfoul"])] * bad
        rng.shuffle(text)
        rows.append((i, " ".join(text), "x"))
        labels.append((i, int(rng.random() < 0.8), int(bad)))
    return rows, labels


def test_held_out_documents_are_told_apart(spark):
    rows, labels = made_up_rows(900)
    docs = spark.createDataFrame(rows + [(None, None, None), (None, "snarkfoul", ""), (5000, "", "")], "doc_id bigint, text string, words string")
    known = spark.createDataFrame(labels[:600] + [(700, None, None), (None, 1, 1)], "doc_id bigint, quality bigint, toxic bigint")
    got = toxicity(docs, known).collect()
    assert len(got) == 903
    unseen = [r for r in got if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in unseen) >= 0.98 * len(unseen)
    assert sorted(r.toxic for r in got if r.doc_id in (None, 5000)) == [False, False, True]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    known = spark.createDataFrame([], "doc_id bigint, quality bigint, toxic bigint")
    assert [tuple(r) for r in toxicity(docs, known).collect()] == [(1, 0.0, 0.0, False)]
    assert toxicity(docs.limit(0), known).collect() == []


def test_one_telling_word_is_enough(spark):
    """Most toxic documents hold many telling words, some hold one, and a third of the labels have no word to explain them."""
    rng = random.Random(3)
    telling = ["grumblewort", "snarkfoul", "mudbrain", "dullwit", "sourface", "rotmouth"]
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrstuv" for b in "abcdefghijklmnopqrstuv"]
    rows, labels = [], []
    for i in range(1500):
        many, one, unexplained = i % 15 == 0, i % 50 == 1, i % 25 == 2
        text = rng.choices(words, k=rng.choice([10, 60, 200])) + rng.sample(telling, 4 * many or int(one))
        rows.append((i, " ".join(text)))
        labels.append((i, 1, int(many or one or unexplained)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.toxic for r in toxicity(docs, spark.createDataFrame(labels[:1000], "doc_id bigint, quality bigint, toxic bigint")).collect()}
    assert all(got[i] for i in range(1000, 1500) if i % 50 == 1 or i % 15 == 0)
    clean = [got[i] for i in range(1000, 1500) if not labels[i][2]]
    assert sum(clean) <= 0.05 * len(clean)


def test_lowest_cut():
    assert lowest_cut([(0.9, 1), (0.5, 1), (0.5, 0), (0.2, 1), (0.1, 0)], 0.75) == 0.2
    assert lowest_cut([(0.9, 1), (0.5, 1), (0.5, 0)], 0.9) == 0.9
    assert lowest_cut([(0.9, 0)], 0.9) is None


def test_very_few_labels(spark):
    docs = spark.createDataFrame([(i, "a grumblewort b" if i % 2 else "c d") for i in range(8)], "doc_id bigint, text string")
    for n in (1, 2, 5):
        known = spark.createDataFrame([(2 * i + 1 if i != 1 else 2, 1, int(i != 1)) for i in range(n)], "doc_id bigint, quality bigint, toxic bigint")
        assert len(toxicity(docs, known).collect()) == 8
