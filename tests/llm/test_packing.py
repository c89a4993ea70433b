import os
import random
import zlib

import numpy as np

from wayfare.llm.packing import TextIds, first_fit_decreasing, packed

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [
    "", " ", "  ", "a  b", "a \n b", "a\n \nb", "a   b ", " a", "\tx 　y", "it's  'll we'd", "<|endoftext|> x<|endoftext|>y",
    "x\x1c \x1cy", "É\u0085 e   f", "1 234 5,6", "\U0001f600 \U0001f600", "a ​ b",
]


def direct(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE.replace(".tiktoken", ".json"))
    return [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_wise_ids_equal_those_of_whole_texts():
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices([" ", " ", "\n", "\t", "a", "be", "'s", "1", ".", "é", "　"], k=30)) for _ in range(500)]
    assert [np.frombuffer(x, "<u4").tolist() for x in TextIds(FILE)(texts)] == direct(texts)


def test_first_fit_decreasing_matches_plain_search():
    lengths = np.array(random.Random(1).choices(range(1, 33), k=300))
    room, expected = [], {}
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        at = next((s for s, r in enumerate(room) if r >= lengths[i]), len(room))
        if at == len(room):
            room.append(32)
        expected[i] = (at, 32 - room[at])
        room[at] -= lengths[i]
    sequence, offset = first_fit_decreasing(lengths, 32)
    assert list(zip(sequence, offset)) == [expected[i] for i in range(300)]


def test_sequences_hold_every_id_once(spark):
    texts = [*ODD, None, "long text " * 300, *["some words"] * 50]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, part int")
    rows = packed(docs, FILE, capacity=64, with_ids=True, group_pieces=20).collect()
    found, sequences = {}, {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        found.setdefault(r.doc_id or 0, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in enumerate(direct([t or "" for t in texts])):
        assert np.frombuffer(b"".join(x for _, x in sorted(found[i])), "<u4").tolist() == ids + [0]
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(places)] == [0, *ends[:-1]]
    assert packed(spark.createDataFrame([], "doc_id bigint, text string"), FILE).collect() == []


def test_equal_rows_are_packed_in_several_groups(spark):
    docs = spark.range(400).selectExpr("cast(null as bigint) AS doc_id", "'' AS text")
    groups = [r.sequence_id >> 32 for r in packed(docs, FILE, group_pieces=100).collect()]
    assert len(groups) == 400 and max(map(groups.count, groups)) < 200


def test_very_long_white_space():
    texts = [" " * 2_000_000, "a" + "\n" * 1_500_000 + "b", "x" + " " * 5000 + "y\xa0\n" + "\t " * 900 + "\n.", "\n" * 3000 + " z", " " * 999 + "q"]
    ids = TextIds(FILE)(texts)
    for text, found in zip(texts, ids, strict=True):
        assert np.frombuffer(found, "<u4").tolist() == direct([text])[0]
