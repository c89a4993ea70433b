import os
import zlib

import numpy as np
import pytest

from wayfare.llm.token_files import BLOCK, Segment, TextIds, document_token_ids, encode, read_token_files, segments, with_starts, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "#", "a ## b#", "Hello, WORLD's  end\n\nnew\tline  x", "é ́e ΣΣ İx \U0001f600\U0001f468‍\U0001f469", "<|endoftext|> a<|startoftext|>b",
    " " * 100_000, "\n" * 100_000, "word " * 30_000, "x" * 5000, "123 4567 it's we'll 'S",
]


def library_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("largest", [1, 2, 200, 40_000, 2**32 - 1])
def test_any_ids_come_back(largest):
    rng = np.random.default_rng(largest)
    ids = rng.integers(0, largest, 3 * BLOCK + 77, dtype=np.uint32)
    ids[rng.integers(0, len(ids), 50)] = 2**32 - 1
    segment = Segment.read(b"12345678" + encode(np.array([5, 6]), np.array([10, len(ids) - 10]), ids), 8)
    assert (segment.ids() == ids).all() and segment.doc_ids.tolist() == [5, 6]
    for start, end in ((0, 1), (BLOCK - 1, BLOCK + 1), (2 * BLOCK, 3 * BLOCK), (3 * BLOCK + 5, len(ids)), (7, 7)):
        assert (segment.ids(start, end) == ids[start:end]).all()


def test_rare_large_ids_and_small_ids_take_little_room():
    ids = np.random.default_rng(1).integers(0, 30, 100_000).astype(np.uint32)
    ids[::1000] = 2**31
    assert len(encode(np.array([1]), np.array([len(ids)]), ids)) < 0.8 * len(ids)


def test_no_ids():
    nothing = np.empty(0, np.uint32)
    assert Segment.read(encode(np.array([]), np.array([]), nothing)).ids().tolist() == []
    assert list(segments(b"")) == []


def test_words_give_the_ids_of_whole_texts():
    ids_of = TextIds(FILE)
    assert ids_of.by_word
    assert [np.frombuffer(x, "<u4").tolist() for x in ids_of([t or "" for t in TEXTS])] == [library_ids(t) for t in TEXTS]
    assert not TextIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).by_word


def test_files_hold_every_document_in_order(spark, scratch):
    rows = [(len(TEXTS) - i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 2), (3, "same id", 3), (3, "same id", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, file int")
    write_token_files(docs, f"{scratch}/ids", file_bytes=50_000)
    found = with_starts(read_token_files(spark, f"{scratch}/ids", with_ids=True)).orderBy("start").collect()
    assert len({r.file for r in found}) > 3
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows if r[0]), key=int) + [None]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.n_tokens for r in found)
    got = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert got == sorted((i or 0, [*library_ids(t), 2]) for i, t, _ in rows)


def test_report_of_all_documents(spark, scratch):
    rows = [(9 - i, t, "en", "made up", 1) for i, t in enumerate(TEXTS[:8])]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/data/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_token_ids(spark, f"{scratch}/data").collect())) == expected
    assert document_token_ids(spark, f"{scratch}/none").collect() == []
