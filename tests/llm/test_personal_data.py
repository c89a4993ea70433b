import random
import re

import pytest

from wayfare.llm.personal_data import KINDS, SpanScorer, personal_data, redacted


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def expected(text):
    return sorted((m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(RULES[k][0], text or "") if RULES[k][1](m[0]))


# Made-up personal data.
TEXTS = [
    None, "", " ", "mail a@b.c_x@d.e.f@g.h. and a@b", "x@y.z-é@q.r \U0001f600 me@example.com", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 12", "+1 (743) 555-3824 +1-2 +49 30 1234 5678 (", "+1" + " " * 5000 + "2",
    "9" * 30000, "a" * 30000 + "@", "1." * 20000, "+1+1+1 555 555 5555", "10 20 30 40 50 60 70 80 11",
]


@pytest.fixture(scope="module")
def scorer(spark):
    return SpanScorer(spark)


def test_base_spans_match_plain_search(spark, scorer):
    rng = random.Random(6)
    bits = ["@", ".", "a", "b-c", "1", "25", "4111111111111111", " ", "-", "+", "(", ")", "é", "\n", "192.168.1.1", "+1 555 555 5555"]
    texts = TEXTS + ["".join(rng.choices(bits, k=40)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 9, True) for i, t in enumerate(texts)], "doc_id bigint, text string, kind int, base boolean")
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.base] for r in personal_data(docs, scorer).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_other_notations_are_found_by_context(spark, scorer):
    texts = ["Please write to ana (at) example (dot) com today", "phone: (040) 555-0187", "They will meet us at home. we eat", "invoice 2021-100-2000"]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), scorer).collect()
    assert sorted((r.doc_id, [texts[r.doc_id][s.start:s.end] for s in r.spans]) for r in rows) == [
        (0, ["ana (at) example (dot) com"]), (1, ["(040) 555-0187"]), (2, []), (3, [])
    ]


def test_redaction_keeps_rows_and_columns(spark, scorer):
    rows = [(1, "a \U0001f600 me@example.com, 10.0.0.1!", 5), (None, "x@y.zz", 6), (1, "clean", 7), (2, None, 8)]
    got = redacted(spark.createDataFrame(rows, "doc_id bigint, text string, spans int"), scorer)
    assert got.columns == ["doc_id", "text", "spans"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [
        (1, "a \U0001f600 [EMAIL], [IP]!", 5), (None, "[EMAIL]", 6), (1, "clean", 7), (2, None, 8)
    ]
    assert personal_data(spark.createDataFrame([], "doc_id bigint, text string"), scorer).collect() == []


def test_equal_rows_and_copies_without_an_id(spark, scorer):
    # Made-up personal data.
    text = "mail me@example.com or x@y.zz, call +1 555 555 5555, phone: (040) 555-0187"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text), (None, text), (2, text)], "doc_id bigint, text string")
    found = personal_data(docs, scorer).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 0, 1, 1, 2]
    for row in found:
        assert [text[s.start:s.end] for s in row.spans] == ["me@example.com", "x@y.zz", "+1 555 555 5555", "(040) 555-0187"]
    assert [r.text for r in redacted(docs, scorer).collect()] == ["mail [EMAIL] or [EMAIL], call [PHONE], phone: [PHONE]"] * 6


def test_unseen_notations_and_plain_prose(spark, scorer):
    # Made-up personal data, in words and shapes that the training examples don't have.
    personal = [
        "call me on |01 23 45 67 89|", "phone: |030 5550134|", "My tel |0305550134|, thanks", "IP |10[.]0[.]0[.]1| answers", "pay with |4111.1111.1111.1111| now",
        "please ring |0171 555 0199|", "sms to |555-010-4477|", "ask |max (at) web (dot) org|", "or |a.b at post dot example dot com|", "whatsapp |(089) 5550-123|",
        "host |8(dot)8(dot)8(dot)8|", "card |5500/0000/0000/0004| was used",
    ]
    clean = [
        "She works at google. Now she is happy", "We met at school. Then it rained", "in 2019-03-04 and 04.03.2019", "a total of 1.250.000 people", "ISBN 978-3-16-148410-0",
        "order 555-010-4477 was sent", "from 1998-2004 it was closed", "about 12 345 678 trees", "look at him. so what", "serial 0305550134", "4111.1111.1111.1112", "He sat at table. and ate",
    ]
    texts = [t.replace("|", "") for t in personal] + clean
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), scorer).collect()
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    right = sum(got[i] == [t.split("|")[1]] for i, t in enumerate(personal))
    wrong = sum(map(bool, (got[i] for i in range(len(personal), len(texts)))))
    print({texts[i]: v for i, v in sorted(got.items())})
    assert right >= 11 and wrong <= 1
