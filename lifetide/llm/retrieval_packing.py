"""Packing documents into training sequences by lexical retrieval.

A sequence should hold texts that have to do with each other and little padding.
Documents that share long words are brought into the same shard. Every shard builds an
inverted index with BM25 weights; the first unused document seeds a sequence, and its
best-scoring unused neighbours fill the window, the last one cut to fit. What is cut
off seeds the next sequence.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lifetide.llm.vocabularies import tokenizer_file
from lifetide.sources.tables import read_table

END_ID = 1
K1, B = 1.2, 0.75
SHARD_BYTES = 16 << 20
PARTITION_BYTES = 32 << 20
# So much text at a time is split into words.
SPLIT_BYTES = 2 << 20
# What a worker process keeps of stems between shards, and what each takes beside its letters.
MAX_WORD_BYTES = 80 << 20
WORD_BYTES = 150

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("score", pa.float64()),
])
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, score double"


def strings(values: pa.StringArray) -> list[str]:
    """The same as ``to_pylist``, several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


class Words:
    """Token ids by word, for tokenizers that ignore case and part letters from marks and spaces."""

    def __init__(self, definition: str):
        if '"Lowercase"' not in definition:
            raise ValueError("only tokenizers that ignore case are supported")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ".,"}
        marks = {m: ids[0] for m, ids in marks.items() if len(ids) == 1}
        # Marks that may follow a word, and their ids; -1 where none does.
        self.marks, self.endings = list(marks), np.array([-1, *marks.values()])
        self.clear()

    def clear(self) -> None:
        # Stems are words in lower case and without a mark at the end.
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.held = 0  # bytes, roughly
        # Where each stem's ids start, and how many it has.
        self.ids, self.starts, self.sizes = array("I"), array("q"), array("q")

    def add_each(self, stems: list[str]) -> np.ndarray:
        """Adds the ids of each, and returns how many it has."""
        found = self.tokenizer.encode_batch_fast(stems, add_special_tokens=False)
        for f in found:
            self.ids.extend(f.ids)
        return np.array([len(f) for f in found], np.int64)

    def add_stems(self, stems: pa.StringArray) -> None:
        """Letters alone are encoded many at once, with spaces between, unless they part into several words."""
        letters = pc.utf8_is_alpha(stems)
        plain, other = strings(stems.filter(letters)), strings(stems.filter(pc.invert(letters)))
        first, found = len(self.ids), [np.zeros(0, np.int64)]
        for i in range(0, len(plain), 500):
            run = plain[i : i + 500]
            encoded = self.tokenizer.encode(" ".join(run), add_special_tokens=False)
            counts = np.bincount(encoded.word_ids)
            if len(counts) == len(run):
                self.ids.extend(encoded.ids)
                found.append(counts)
            else:
                found.append(self.add_each(run))
        found.append(self.add_each(other))
        sizes = np.concatenate(found)
        # Back from letters first to the given order.
        order = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        self.starts.frombytes((first + np.cumsum(sizes) - sizes)[order].tobytes())
        self.sizes.frombytes(sizes[order].tobytes())
        self.held += stems.nbytes + WORD_BYTES * len(stems)

    def numbers_of(self, words: pa.StringArray) -> np.ndarray:
        """A number for each word, made of those of its stem and of the mark after it."""
        mark = pc.index_in(pc.utf8_slice_codeunits(words, -1), value_set=pa.array(self.marks, pa.string()))
        marked = pc.and_(pc.is_valid(mark), pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, -2, -1)))
        stems = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words)
        found = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems).dictionary_encode()
        stems, known = found.dictionary, len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, strings(stems)), np.int32, len(stems))
        self.add_stems(stems.filter(pa.array(numbers >= known)))
        ending = pc.if_else(marked, pc.add(mark, 1), 0).to_numpy(zero_copy_only=False)
        return numbers[found.indices.to_numpy()] * len(self.endings) + ending.astype(np.int32)

    def numbered(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """The words of each text, as numbers. Only different stems pass through Python."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ").chunks
        found = pc.dictionary_encode(pa.chunked_array([s.flatten() for s in split], pa.string())).chunks
        numbers = self.numbers_of(found[-1].dictionary)  # all chunks have the same
        numbered = []
        for lists, part in zip(split, found):
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            numbered += np.split(numbers[part.indices.to_numpy()], ends[:-1])
        return numbered

    def stemmed(self, words: np.ndarray) -> np.ndarray:
        """The same words in lower case and without a mark at the end."""
        return words // len(self.endings)

    def tokens(self, docs: list[np.ndarray]) -> list[np.ndarray]:
        """The ids of each document's numbered words, then the end id."""
        found = []
        starts, sizes = np.frombuffer(self.starts, np.int64), np.frombuffer(self.sizes, np.int64)
        pool = np.frombuffer(self.ids, np.uint32)
        for i in range(0, len(docs), 100):
            part = docs[i : i + 100]
            # The end id follows a document's last word like a mark.
            stems, ending = np.divmod(np.concatenate(part), len(self.endings))
            ending, last = self.endings[ending], np.cumsum([len(d) for d in part]) - 1
            marked = ending >= 0
            room = sizes[stems] + marked
            room[last] += 1
            after = np.cumsum(room)
            at = np.repeat(starts[stems] - after + room, room) + np.arange(after[-1])
            ids = pool.take(at, mode="clip") if len(pool) else np.zeros(len(at), np.uint32)
            place = after - 1
            place[last] -= 1
            ids[place[marked]] = ending[marked]
            ids[after[last] - 1] = END_ID
            found += np.split(ids.astype("<u4", copy=False), after[last[:-1]])
        return found


@lru_cache(maxsize=1)
def words_of(definition: str) -> Words:
    """Kept by a worker process from task to task."""
    return Words(definition)


class Index:
    """BM25 weights of a shard's documents by word."""

    def __init__(self, docs: list[np.ndarray]):
        size = np.array([len(d) for d in docs], np.float32)
        self.terms, often = [], []
        for d in docs:
            terms, counts = np.unique(d, return_counts=True)
            self.terms.append(terms)
            often.append(counts.astype(np.float32))
        term = np.concatenate(self.terms)
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t in self.terms])
        often = np.concatenate(often)
        order = np.argsort(term, kind="stable")
        self.docs = doc[order]
        span = int(term.max()) + 1 if len(term) else 0
        holders = np.bincount(term, minlength=span)
        self.ends = np.concatenate([[0], np.cumsum(holders)])
        # A word in more than half of the documents tells nothing; its weight would be negative.
        rarity = np.maximum(0, np.log((len(docs) - holders + 0.5) / (holders + 0.5))).astype(np.float32)
        self.telling = (rarity > 0) & (holders > 1)
        weight = often * (K1 + 1) / (often + K1 * (1 - B + B * size[doc] / max(1.0, size.mean()))) * rarity[term]
        self.weights = weight[order]

    def scores(self, seed: int) -> np.ndarray:
        """How well every document of the shard answers the seed's words."""
        terms = self.terms[seed]
        terms = terms[self.telling[terms]]
        start, length = self.ends[terms], self.ends[terms + 1] - self.ends[terms]
        before = np.cumsum(length)
        at = np.repeat(start - before + length, length) + np.arange(before[-1] if len(before) else 0)
        return np.bincount(self.docs[at], self.weights[at], minlength=len(self.terms))

    def drop(self, used: np.ndarray) -> None:
        """Documents marked in ``used`` answer no more."""
        kept = ~used[self.docs]
        self.ends = np.concatenate([[0], np.cumsum(kept)])[self.ends]
        self.docs, self.weights = self.docs[kept], self.weights[kept]


def pack(docs: list[np.ndarray], sizes: list[int], window: int) -> Iterator[tuple[int, int, int, int, int, float]]:
    """(document, start, length, sequence, offset, score) of all pieces of one shard.

    docs: their words as numbers; sizes: their tokens. A document longer than the window
    first fills windows alone. Equal scores go to the earlier document.
    """
    sequence = 0
    start = np.zeros(len(docs), np.int64)
    left = np.array(sizes, np.int64)
    for d in np.flatnonzero(left > window):
        while left[d] > window:
            yield int(d), int(start[d]), window, sequence, 0, 0.0
            start[d] += window
            left[d] -= window
            sequence += 1
    index, seed, following = Index(docs), 0, None
    indexed = unused = len(docs)
    while True:
        if following is None:
            while seed < len(docs) and not left[seed]:
                seed += 1
            if seed == len(docs):
                return
            following = seed
        if unused < 0.9 * indexed:
            index.drop(left == 0)
            indexed = unused
        scores = np.where(left > 0, index.scores(following), -1.0)
        doc, score, room = following, 0.0, window
        following = None
        while room:
            n = min(room, int(left[doc]))
            yield doc, int(start[doc]), n, sequence, window - room, score
            start[doc] += n
            left[doc] -= n
            room -= n
            scores[doc] = -1.0
            if left[doc]:
                following = doc
                break
            unused -= 1
            doc = int(np.argmax(scores))
            score = float(scores[doc])
            if score < 0:
                break
        sequence += 1


def shard_key(text: Column) -> Column:
    """The smallest hash of a text's longer words; texts with the same words mostly share it."""
    words = F.split(F.coalesce(text, F.lit("")), " ")
    return F.coalesce(F.array_min(F.transform(words, lambda w: F.when(F.length(w) > 6, F.xxhash64(w)))), F.lit(0))


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """One row for each piece of a document, as SCHEMA names them.

    Every token of every document, and the end id after each, lies in one piece. Pieces
    of a sequence follow each other without gaps; only the last sequence of a shard of
    ``shard_bytes`` is shorter than the window. score is the BM25 score for the sequence's seed. Null texts
    are empty, null and repeated ids are packed like others. tokenizer: path of a
    ``tokenizers`` JSON file that ignores case and never joins letters with marks or spaces.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, first = words_of(definition), TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        texts: list[pa.StringArray] = []
        numbers: list[np.ndarray] = []
        held = 0

        def split() -> None:
            if texts:
                numbers.extend(words.numbered(pa.chunked_array(texts)))
                texts.clear()

        def packed() -> pa.RecordBatch:
            nonlocal first
            split()
            tokens = words.tokens(numbers)
            out = [
                (ids[d], at, n, zlib.crc32(tokens[d][at : at + n].tobytes()), len(tokens[d]), first + s, offset, score)
                for d, at, n, s, offset, score in pack([words.stemmed(n) for n in numbers], [len(t) for t in tokens], window)
            ]
            first = out[-1][5] + 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PIECES.types)], schema=PIECES)

        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                ids += part.column(0).to_pylist()
                texts.append(part.column(1))
                held += part.column(1).nbytes
                if sum(t.nbytes for t in texts) >= SPLIT_BYTES:
                    split()
                if held >= shard_bytes:
                    yield packed()
                    ids, held = [], 0
                    numbers.clear()
                    if words.held > MAX_WORD_BYTES:
                        words.clear()
        if ids:
            yield packed()
        if words.held > MAX_WORD_BYTES:
            words.clear()

    # Places on a line where texts with the same key are neighbours; their ids tell them apart,
    # so that a key with very many texts is split too.
    place = shard_key(F.col("text")).bitwiseAND(~0xFFFFFF).bitwiseOR(F.xxhash64("id").bitwiseAND(0xFFFFFF))
    parts = max(1, -(-size // PARTITION_BYTES))
    placed = rows.withColumn("place", place).repartitionByRange(parts, "place").sortWithinPartitions("place", "id")
    return placed.select("id", "text").mapInArrow(pack_shards, SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens. tokenizer: by default ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
