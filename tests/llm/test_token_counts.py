"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from lifetide.llm import token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter(path):
    with open(path, encoding="utf-8") as f:
        return token_counts.Counter(f.read())


PARTS = [
    " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1f", "'s", "'ll", "'", "the", "The", "tokenization", "éèç", "ß", "12345",
    "0", "!!", "...", "====", "-----", "<|endoftext|>", "<|endof", "漢字", "🙂", "é", "a" * 40, "http://x.y/z?q=1", "İ", "antidisestablish",
]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=6)), max_size=25))
def test_equals_the_library(counter, library, parts):
    text = "".join(parts)
    assert counter.count(text.encode()) == library(text)


def test_any_chunk_length_gives_the_same_count(counter, library, monkeypatch):
    pick = random.Random(1)
    text = "".join(pick.choice(PARTS) + pick.choice(["", " ", " "]) for _ in range(600))
    for size in (1, 2, 3, 7, 64, 1000):
        monkeypatch.setattr(token_counts, "CHUNK_BYTES", size)
        assert counter.count(text.encode()) == library(text), size


def test_forgetting_states_keeps_counts(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 5)
    text = " ".join(PARTS * 20)
    assert counter.count(text.encode()) == library(text)


def test_documents(spark, path, library):
    texts = [None, "", "a b", "a b", "word " * 50_000, "x" * 3000]
    docs = spark.createDataFrame([Row(doc_id=None, text=t, n=i) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.n: r.n_tokens for r in token_counts.with_token_count(docs, path).collect()}
    assert got == {i: library(t or "") for i, t in enumerate(texts)}
    assert token_counts.with_token_count(docs.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        token_counts.with_token_count(docs, path, into="N")
