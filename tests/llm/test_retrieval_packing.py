"""Packed pieces put together again and compared with the tokenizer library."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lifetide.llm import retrieval_packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("shard_bytes", [1 << 24, 3000])
def test_every_token_lies_in_one_piece(spark, path, shard_bytes):
    pick = random.Random(5)
    parts = ["Hello", "don't", "<|endoftext|>", "ÀÉ", "é", "漢字", "\x1f", "\x85", "　", "x\ty", "12345", "!?", "", "\n", "\r\n", "tokenization", "İ", "HELLO.", "hello,", "é.", "a..", "<|ENDOFTEXT|>", "ΑΣ", "9."]
    texts = [None, "", " ", "\n"] + [pick.choice(["", "́"]) + " ".join(pick.choices(parts, k=pick.randint(1, 300))) for _ in range(80)]
    texts += ["long story " * 4000, texts[9], texts[9]]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    rows = retrieval_packing.pack_documents(docs, path, window=256, shard_bytes=shard_bytes).collect()
    library = Tokenizer.from_file(path)
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(texts)}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.length > 0
    assert by_doc.keys() == ids.keys()
    for i, found in by_doc.items():
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids[i])
            at += r.length
        assert at == len(ids[i])
    lengths = []
    for found in by_sequence.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        lengths.append(at)
    assert max(lengths) <= 256
    if shard_bytes > 3000:
        assert sorted(lengths)[1:] == [256] * (len(lengths) - 1)


def test_neighbours_share_words():
    pick = np.random.default_rng(1)
    topics = [pick.integers(100 * t, 100 * t + 100, 40) for t in (0, 1, 2) for _ in range(20)]
    order = pick.permutation(60)
    docs = [np.unique(topics[i]) for i in order]
    together = {}
    for doc, _, _, sequence, _, _ in retrieval_packing.pack(docs, [10] * 60, 50):
        together.setdefault(sequence, set()).add(int(order[doc]) // 20)
    assert len(together) == 12 and all(len(t) == 1 for t in together.values())


def test_forms_of_a_word_are_kept_once(path):
    words = retrieval_packing.Words(Path(path).read_text(encoding="utf-8"))
    texts = ["Hello hello. HELLO,\nworld", "", "world. hello"]
    numbers = words.numbered(pa.chunked_array([texts], pa.string()))
    assert set(words.numbers) == {"hello", "world", ""}
    library = Tokenizer.from_file(path)
    assert [t.tolist() for t in words.tokens(numbers)] == [library.encode(t, add_special_tokens=False).ids + [1] for t in texts]


def test_used_documents_leave_the_index():
    pick = np.random.default_rng(2)
    index = retrieval_packing.Index([pick.integers(0, 200, 30) for _ in range(50)])
    used, before, size = np.arange(50) % 3 == 0, index.scores(1), len(index.docs)
    index.drop(used)
    assert len(index.docs) < size and before[~used].any()
    assert (index.scores(1) == np.where(used, 0, before)).all()


def test_empty_table(spark, path):
    assert retrieval_packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
