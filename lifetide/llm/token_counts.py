"""Token counts of whole texts from a compiled tokenizer.

Sizing a training run needs only the number of tokens, not the tokens. A byte-level
BPE vocabulary is compiled into a deterministic transducer: reading one byte moves
to the next state and emits by how much the token count of the text so far changes.
States are built when first reached, as regular-expression engines build theirs, so
only the part of the machine that the corpus visits ever exists.

A text is read in chunks. After a space before a visible character every state leads
to the same one, so the state map of a chunk is short: what precedes the first such
place, the tokens counted between the first and the last, and what follows the last.
Two neighbouring maps combine into one, in any grouping.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.llm.vocabularies import tokenizer_file
from lifetide.sources.tables import read_table

CHUNK_BYTES = 1 << 16
# What a worker process keeps: states of the machine, and counts of frequent words.
MAX_STATES = 150_000
MAX_WORDS = 500_000
MAX_WORD_BYTES = 64

# Unicode white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split of byte-level BPE vocabularies into pieces that no token crosses.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# A space before a visible character always starts a piece. The bytes left out
# begin control characters or, in UTF-8, wider white space.
RESET = re.compile(rb" (?=[\x21-\x7e\xc3-\xe0\xe4-\xf4])")

# After a letter and at the end of a word, each of these is one token by itself.
MARKS = (b".", b",", b";", b":", b"!", b"?")


def byte_alphabet() -> dict[str, int]:
    """The visible characters that stand for the 256 bytes in such vocabularies:
    printable Latin-1 for itself, the rest from U+0100 on in order."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Counts the tokens of one piece.

    Of the tokens of a prefix only the last matters for what may follow: a token can
    follow another if the pair, joined and tokenized again, gives the same two. A
    state therefore lists, for each earlier place from which a longer token may still
    reach, the bytes since then, the token that ended there, and the count there
    relative to now.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], tokens: set[bytes]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens = tokens
        self.parents: dict[bytes, tuple[bytes, bytes]] = {}
        for a, b in merges:
            self.parents.setdefault(a + b, (a, b))
        self.after: dict[bytes, dict[bytes, int]] = {}
        for i, (a, b) in enumerate(merges):
            self.after.setdefault(a, {})[b] = i
        self.edges: tuple[dict[bytes, list[tuple[bytes, int]]], ...] = ({}, {})
        self.longer: dict[bytes, list[bytes]] = {}
        for t in tokens:
            for i in range(1, len(t)):
                self.longer.setdefault(t[:i], []).append(t)
        self.pairs: dict[tuple[bytes | None, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.pairs.clear()
        self.open: dict[tuple[bytes | None, bytes], bool] = {}
        start = ((b"", None, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def merged(self, piece: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition: the earliest merge first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            best, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if best == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that end (side 1) or begin (side 0) a token while it is merged,
        each with the rank of the merge that uses it up."""
        parts = self.edges[side].get(token)
        if parts is None:
            parts, until = [(token, len(self.rank))], self.parents.get(token)
            while until:
                parts.append((until[side], self.rank[until]))
                until = self.parents.get(until[side])
            self.edges[side][token] = parts
        return parts

    def stay_apart(self, last: bytes, token: bytes) -> bool:
        """Whether no merge across the border comes before the merges that use up its
        two parts. Of equal merges the left one comes first."""
        begins = self.edge(token, 0)
        for a, a_until in self.edge(last, 1):
            if ranks := self.after.get(a):
                for b, b_until in begins:
                    if b in ranks and ranks[b] < a_until and ranks[b] <= b_until:
                        return False
        return True

    def may_follow(self, last: bytes | None, token: bytes) -> bool:
        """Whether both tokens stay whole side by side."""
        known = self.pairs.get((last, token))
        if known is None:
            if last is None:
                known = self.merged(token) == [token]
            else:
                known = self.may_follow(None, token) and self.stay_apart(last, token)
            self.pairs[last, token] = known
        return known

    def may_grow(self, last: bytes | None, since: bytes) -> bool:
        """Whether some longer token that begins with these bytes may follow."""
        known = self.open.get((last, since))
        if known is None:
            known = self.open[last, since] = any(self.may_follow(last, t) for t in self.longer.get(since, ()))
        return known

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """Builds the transition: the next state and the change of the count."""
        grown = [(since + bytes((byte,)), last, count) for since, last, count in self.states[state]]
        token, change = next((t, n + 1) for t, last, n in grown if t in self.tokens and self.may_follow(last, t))
        reach = tuple((t, last, n - change) for t, last, n in grown if self.may_grow(last, t)) + ((b"", token, 0),)
        number = self.numbers.setdefault(reach, len(self.states))
        if number == len(self.states):
            self.states.append(reach)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.clear()
        state = total = 0
        known = self.moves.get
        for byte in piece:
            state, change = known(state << 8 | byte) or self.move(state, byte)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the count. inner is None where nothing resets the state."""

    head: bytes
    inner: int | None = None
    tail: bytes = b""


class Counter(dict):
    """Token counts of whole texts; as a dict, those of words that follow a space."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        split = parts["pre_tokenizer"] or {}
        plain = not (parts["normalizer"] or model.get("ignore_merges") or model.get("end_of_word_suffix"))
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not plain:
            raise ValueError("only plain byte-level BPE vocabularies can be compiled")
        alphabet = byte_alphabet()
        special = {t["content"] for t in parts["added_tokens"]}
        raw = lambda token: bytes(alphabet[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.machine = Transducer([(raw(a), raw(b)) for a, b in merges], {raw(t) for t in model["vocab"] if t not in special})
        self.special = special and re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))).encode())

    def pieces(self, segment: bytes) -> int:
        return sum(self.machine.count(p.encode()) for p in PIECES.findall(segment.decode()))

    def __missing__(self, word: bytes) -> int:
        if word[-1:] in MARKS and word[-2:-1].isalpha():
            return self[word[:-1]] + 1
        n = self.machine.count(b" " + word) if word.isalpha() else self.pieces(b" " + word)  # letters are one piece
        if len(word) <= MAX_WORD_BYTES:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = n
        return n

    def chunk_map(self, chunk: bytes) -> ChunkMap:
        head, *words = RESET.split(chunk)
        if not words:
            return ChunkMap(head)
        return ChunkMap(head, sum(map(self.__getitem__, words[:-1])), b" " + words[-1])

    def between(self, segment: bytes) -> int:
        """Tokens of what lies between the resets of two neighbouring chunks."""
        head, *words = RESET.split(segment)
        return self.pieces(head) + sum(map(self.__getitem__, words))

    def combine(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.inner is None:
            return ChunkMap(a.head + b.head, b.inner, b.tail)
        if b.inner is None:
            return ChunkMap(a.head, a.inner, a.tail + b.head)
        return ChunkMap(a.head, a.inner + self.between(a.tail + b.head) + b.inner, b.tail)

    def count(self, text: bytes) -> int:
        """Tokens of a text in UTF-8; special tokens written in it count as one each."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            maps = [self.chunk_map(part[i : i + CHUNK_BYTES]) for i in range(0, len(part), CHUNK_BYTES)] or [ChunkMap(b"")]
            while len(maps) > 1:  # neighbours combine, half as many each time
                odd = maps[len(maps) & ~1 :]
                maps = [self.combine(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
            total += self.between(maps[0].head) + (maps[0].inner or 0) + self.between(maps[0].tail)
        return total


@lru_cache(maxsize=2)
def compiled(definition: str) -> Counter:
    """One machine for each worker process, kept from task to task."""
    return Counter(definition)


def with_token_count(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the long column ``into``: the tokens of each text under the vocabulary.

    tokenizer is the path of a ``tokenizers`` JSON file with a byte-level BPE model,
    read once on the driver. No begin or end tokens are added. Null and empty texts
    have 0 tokens. ``into`` must not be a column of the table yet.
    """
    if into.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"the table already has a column {into}")
    definition = Path(tokenizer).read_text(encoding="utf-8")

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = compiled(definition)
        return pa.array((counter.count(x.as_buffer().to_pybytes()) if x.is_valid else 0 for x in texts.cast(pa.binary())), pa.int64())

    return docs.withColumn(into, count(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    tokenizer: path of the vocabulary; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_count(docs, tokenizer or tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
