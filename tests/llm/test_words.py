import re

import numpy as np
import pyarrow as pa

from wayfare.llm.words import hashed_words, rolling_hashes, rolling_minimum, segment_hashes, text_chunks

TEXTS = ["", None, "one", " One  two\tthree\n", "x" * 3000 + " y", "É é E e", "a b a b a b a", "three\x0bone\x85two", " "]


def test_equal_words_have_equal_hashes_and_others_differ():
    words = hashed_words(pa.array(TEXTS))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert words.counts.tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, words.hashes.tolist()))) == len(set(flat)) == len(set(words.hashes.tolist()))


def test_lower_reads_only_ascii_letters_as_small():
    h = hashed_words(pa.array(["É é E e"]), lower=True).hashes.tolist()
    assert h[2] == h[3] and h[0] != h[1]


def test_rolling_functions_match_plain_loops():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 5, 200).astype(np.uint64)
    for width in (1, 2, 5, 7, 50):
        runs = [tuple(values[i: i + width].tolist()) for i in range(len(values) - width + 1)]
        hashes = rolling_hashes(values, width).tolist()
        assert len(hashes) == len(runs) and len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))
        assert rolling_minimum(values, width).tolist() == [min(r) for r in runs]
        assert len(rolling_hashes(values[: width - 1], width)) == len(rolling_minimum(values[: width - 1], width)) == 0


def test_segment_hashes_do_not_depend_on_position(monkeypatch):
    monkeypatch.setattr("wayfare.llm.words.CHUNK_BYTES", 7)
    values = np.arange(100, dtype=np.uint64) % np.uint64(10)
    starts = np.arange(0, 100, 10)
    assert len(set(segment_hashes(values, starts, starts + 10).tolist())) == 1
    assert len(set(segment_hashes(values, starts, starts + 1 + np.arange(10)).tolist())) == 10


def test_chunks_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), pa.array(TEXTS)], ["doc_id", "text"])
    got = [i for c in text_chunks(iter([batch]), limit=4) for i in c.column("doc_id").to_pylist()]
    assert got == list(range(len(TEXTS)))
