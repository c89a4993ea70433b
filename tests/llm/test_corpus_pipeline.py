import random

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def test_every_row_is_judged_by_itself(spark, scratch):
    rng = random.Random(5)
    # Made-up texts, an insult and personal data.
    clean = [" ".join(rng.choices(WORDS, k=60)) for _ in range(60)]
    toxic = [" ".join([*rng.choices(WORDS, k=30), "grumblewort", *rng.choices(WORDS, k=30)]) for _ in range(30)]
    item = " ".join(rng.choices(WORDS, k=15))
    rows = [(i, t) for i, t in enumerate(clean + toxic)]
    # A toxic row that shares a clean one's id, and rows without an id: toxic, a copy, benchmark text, clean.
    rows += [(0, toxic[0] + " x"), (None, toxic[1] + " y"), (None, clean[1]), (1, clean[1]), (None, f"{clean[2][:80]} {item}"), (None, "write to me@example.com " + clean[3][::-1])]
    spark.createDataFrame([(*r, "en", "made up", 1) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(3, 90)], "doc_id bigint, quality bigint, toxic bigint").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "test-stage")
    expected = clean + ["write to [EMAIL] " + clean[3][::-1]]
    assert sorted(r.text for r in docs.collect()) == sorted(expected)
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.select("doc_id", "start").count() >= len(expected)
