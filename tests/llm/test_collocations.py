import random
import re
from collections import Counter

import pytest

from wayfare.llm import collocations as module
from wayfare.llm.collocations import collocations, document_collocations


def expected(rows, min_count=10, max_words=3, top=2000, percent=50):
    """The definition, phrase by phrase."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    out = []
    for (lang, words), a in found.items():
        around = [
            b for (other, longer), b in found.items()
            if other == lang and len(longer) > len(words) and any(longer[i:i + len(words)] == words for i in range(len(longer)))
        ]
        if any(100 * b >= percent * a for b in around):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            ranked.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


def texts(n):
    rng = random.Random(n)
    words = ["a", "B", "c", "d-e", "é", "ß", "\U0001f600", "İ", "\x00", "\xa0x", *(f"rare{i}" for i in range(60))]
    gaps = [" "] * 12 + ["  ", "\t", ".", ", ", "\n", "\x0b", "!?", " . "]
    rows = [(None, "en"), ("", None), (" .\n", "en"), ("solo", "fr")]
    for i in range(n):
        picked = rng.choices(words, [20, 15, 10, 8, 5, 5, 5, 5, 3, 3, *[0.3] * 60], k=rng.choice([1, 5, 80]))
        rows.append(("".join(w + rng.choice(gaps) for w in picked), rng.choice(["en", "en", "de", None, ""])))
    return rows + rows[10:14]


@pytest.mark.parametrize(("dictionary", "options"), [
    (1_000_000, {}), (5, {"min_count": 4, "top": 40}), (1_000_000, {"min_count": 3, "max_words": 4, "covered_percent": 30}),
])
def test_same_as_the_definition(spark, monkeypatch, dictionary, options):
    monkeypatch.setattr(module, "DICTIONARY", dictionary)
    rows = texts(150)
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "text string, lang string, n int, w0 string").repartition(3)
    names = {"covered_percent": "percent"}
    got = sorted(map(tuple, collocations(docs, **options).collect()), key=lambda r: r[:2])
    assert got == expected(rows, **{names.get(k, k): v for k, v in options.items()}) and len(got) > 20


def test_hashes_that_meet_are_drawn_again(spark, monkeypatch):
    rows = [("one two " * 12, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = module._numbered

    def meeting(seed):
        def run(batches):
            for batch in found(seed)(batches):
                yield batch if seed else batch.set_column(0, "id", module.pa.array([-1] * batch.num_rows, module.pa.int64()))
        return run

    monkeypatch.setattr(module, "_numbered", meeting)
    assert [tuple(r) for r in collocations(docs).collect()] == expected(rows)


def test_whole_table_and_no_rows(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang")
    got = sorted(map(tuple, document_collocations(spark, sf0001).collect()), key=lambda r: r[:2])
    assert got == expected([tuple(r) for r in rows.collect()])
    assert collocations(rows.limit(0)).collect() == []
