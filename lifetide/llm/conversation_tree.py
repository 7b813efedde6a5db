"""Conversations as a tree of their shared beginnings.

Conversations that open with the same turns share the way from the root, so a trainer can
compute each shared beginning once. The tree tells how many conversations pass each node
and what sharing saves.

Equal conversations are counted together, and the distinct ones are sorted, so each shard
holds all conversations between two others: a prefix range. A shard packs its turns into
a double-array trie and walks it. Only the nodes on the way to a shard's first and last
conversation can reach into other shards; their counts are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetide.runtime import new_run_dir

#: A shard is full with so many turns. It may have one conversation more.
SHARD_TURNS = 1 << 18
#: Places tried for a node's children before they go to the end of the arrays.
TRIES = 50
NODES = (
    "path binary, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, size long"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = sha256(b"").hexdigest()


class DoubleArray:
    """A trie of sorted, distinct sequences of numbers above 0.

    The child of state ``s`` by number ``t`` is ``base[s] + t``, if ``check`` there is ``s``;
    so ``check`` also leads from each state to its parent. The root is state 0.
    """

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check = [0], [-1]
        #: Every state, parents before their children.
        self.states = [0]
        self.free = 1
        rest = [(0, 0, len(sequences), 0)]
        while rest:
            state, i, end, depth = rest.pop()
            i += i < end and len(sequences[i]) == depth
            children = []
            while i < end:
                t, start = sequences[i][depth], i
                while i < end and sequences[i][depth] == t:
                    i += 1
                children.append((t, start, i))
            if children:
                base = self.base[state] = self.place([c[0] for c in children])
                for t, start, stop in children:
                    self.check[base + t] = state
                    self.states.append(base + t)
                    rest.append((base + t, start, stop, depth + 1))

    def place(self, numbers: list[int]) -> int:
        """A base at which all children find free places."""
        check, least = self.check, min(numbers)
        while self.free < len(check) and check[self.free] != -1:
            self.free += 1
        at = self.free
        for _ in range(TRIES):
            while at < len(check) and check[at] != -1:
                at += 1
            base = at - least
            if all(base + t >= len(check) or check[base + t] == -1 for t in numbers):
                break
            at += 1
        else:
            base = len(check) - least
        more = base + max(numbers) + 1 - len(check)
        if more > 0:
            check += [-1] * more
            self.base += [0] * more
        return base

    def walk(self, sequence: list[int]) -> list[int]:
        """The states from the root to the end of a sequence."""
        state, path = 0, [0]
        for t in sequence:
            child = self.base[state] + t
            if not 0 < child < len(self.check) or self.check[child] != state:
                raise KeyError(t)
            path.append(child)
            state = child
        return path


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[bytes, int]], int, int, str]]:
    """(turns, count, smallest id, digest of the ids) of each distinct conversation, from sorted rows."""
    last, digest = None, None
    for batch in batches:
        turns, ids, count, least = batch.columns
        ends = turns.offsets.to_pylist()
        keys, sizes = (turns.values.field(k).to_pylist() for k in ("key", "size"))
        for i, (some, n, low) in enumerate(zip(ids, count.to_pylist(), least.to_pylist())):
            own = list(zip(keys[ends[i] : ends[i + 1]], sizes[ends[i] : ends[i + 1]]))
            if last is not None and own == last[0]:
                last = (own, last[1] + n, min(low, last[2]))
                digest.update(b",")
            else:
                if last is not None:
                    yield *last, digest.hexdigest()
                last, digest = (own, n, low), sha256()
            digest.update(some.as_py().encode())
    if last is not None:
        yield *last, digest.hexdigest()


def shard_nodes(conversations: list[tuple[list[tuple[bytes, int]], int, int, str]]) -> list[tuple]:
    """Rows of NODES for a shard's sorted conversations.

    Nodes on the way to the first and last conversation may go on in other shards. They
    are told by a digest of their turns, once for each ``path`` they lie on, and their sums
    leave out nodes of this kind.
    """
    numbers: dict[tuple[bytes, int], int] = {}
    sequences = [[numbers.setdefault(t, len(numbers) + 1) for t in c[0]] for c in conversations]
    sizes = [0, *(size for _, size in numbers)]
    trie = DoubleArray(sequences)
    room = len(trie.check)
    count, least, ends = [0] * room, [None] * room, [NO_ENDS] * room
    for sequence, (_, n, low, digest) in zip(sequences, conversations):
        path = trie.walk(sequence)
        for state in path:
            count[state] += n
            if least[state] is None or low < least[state]:
                least[state] = low
        ends[path[-1]] = digest

    paths, names = [], {}
    for (turns, *_), sequence in {id(c): (c, s) for c, s in zip(conversations[:1] + conversations[-1:], sequences[:1] + sequences[-1:])}.values():
        name, path = b"", trie.walk(sequence)
        names[0] = name
        for (key, _), state in zip(turns, path[1:]):
            names[state] = name = blake2b(name + key, digest_size=16).digest()
        paths.append((b"end" + name, path))

    children, leaves, saved, depth, size = ([0] * room for _ in range(5))
    for state in trie.states[1:]:
        parent = trie.check[state]
        depth[state], size[state] = depth[parent] + 1, sizes[state - trie.base[parent]]
    for state in reversed(trie.states[1:]):
        parent = trie.check[state]
        if state not in names:
            leaves[state] += not children[state]
            saved[state] += (count[state] - 1) * size[state]
            children[parent] += 1
        leaves[parent] += leaves[state]
        saved[parent] += saved[state]

    rows = []
    for state in trie.states[1:]:
        if state not in names:
            parent = trie.check[state]
            above = (names[parent], None) if parent in names else (None, least[parent])
            rows.append((None, None, above[0], least[state], depth[state], above[1], count[state], children[state], leaves[state], saved[state], ends[state], size[state]))
    told = set()
    for path_name, path in paths:
        for state in path:
            above = names[trie.check[state]] if state else None
            own = (least[state], depth[state], None, count[state], children[state], leaves[state], saved[state], ends[state])
            if state in told:
                own = (None, depth[state], None, 0, 0, 0, 0, NO_ENDS)
            told.add(state)
            rows.append((path_name, names[state], above, *own, size[state]))
    return rows


def all_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        (name, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[kind])
        for name, kind in (c.split() for c in NODES.split(", "))
    ])
    table = lambda shard: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*shard_nodes(shard)), schema)], schema=schema)
    shard, turns = [], 0
    for conversation in merged(batches):
        shard.append(conversation)
        turns += len(conversation[0])
        if turns >= SHARD_TURNS:
            yield table(shard)
            shard, turns = [], 0
    if shard:
        yield table(shard)


def shared_nodes(rows: DataFrame) -> DataFrame:
    """The nodes that several shards may hold, merged: ``node``, ``parent`` and COLUMNS without the parent's id."""
    total = lambda *names: [F.sum(c).alias(c) for c in names]
    nodes = rows.groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        *total("n_convs", "n_children", "n_leaves", "saved_tokens"), F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256"),
    )
    inner = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more")).where("node is not null")
    nodes = nodes.join(inner, "node", "left").withColumn("n_children", F.expr("n_children + coalesce(more, 0)"))
    # Every node counts once, on one of its paths, for itself and all nodes above it there.
    own = nodes.select("node", F.expr("int(n_children = 0)").alias("leaf"), F.expr("(n_convs - 1) * size").alias("saved"))
    once = F.row_number().over(Window.partitionBy("node").orderBy("path")) == 1
    below = Window.partitionBy("path").orderBy(F.desc("depth"))
    sums = rows.select("path", "node", "depth", once.alias("once")).join(own, "node").select(
        "node", *[F.sum(F.when(F.col("once"), F.col(c)).otherwise(0)).over(below).alias(c) for c in ("leaf", "saved")],
    ).groupBy("node").agg(*total("leaf", "saved"))
    return nodes.join(sums, "node").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def conversation_tree(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in (conv_id, turn, role, text).

    conv_id is the smallest id that begins so, depth the number of turns, parent_conv_id
    the conv_id of the beginning without the last turn (null for the root). n_convs counts
    the conversations, n_children the beginnings with one turn more, n_leaves those in the
    subtree that nothing continues. saved_tokens sums, over the subtree, the code points of
    each node's last text times the conversations after the first. ends_sha256 is the
    SHA-256 of the ascending, comma-joined ids of conversations that end here.

    everyone: ids (in the first column) of conversations, so that those without turns count.
    Turns are ordered by ``turn``, nulls first, equal ones by their content's digest. Null
    roles and texts are empty. Rows without a conv_id belong to no conversation and are left
    out. A conversation's turns meet in one task, with a few bytes each, never their texts.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    each = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), key.alias("key"), F.length(text).cast("long").alias("size")).alias("turn"))
    if everyone is not None:
        each = each.unionByName(everyone.select(F.col(everyone.columns[0]).cast("long").alias("conv_id"), F.lit(None).cast(each.schema["turn"].dataType).alias("turn")))
    conversations = each.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # Ids of equal conversations are joined in blocks of neighbouring ids, however many there are.
    equal = conversations.select(F.expr("transform(turns, t -> struct(t.key, t.size))").alias("turns"), F.shiftright("conv_id", 16).alias("block"), "conv_id")
    equal = equal.groupBy("turns", "block").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
    )
    ranges = equal.repartitionByRange("turns").sortWithinPartitions("turns", "block").select("turns", "ids", "n", "least")
    out = new_run_dir(spark, "conversation_tree")
    ranges.mapInArrow(all_nodes, NODES).write.parquet(out)
    nodes = spark.read.parquet(out)
    shared = shared_nodes(nodes.where("node is not null"))
    own = nodes.where("node is null")
    below_shared = own.where("parent is not null").select("parent", *(c for c in COLUMNS if c != "parent_conv_id")).unionByName(shared.drop("node"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return own.where("parent is null").select(COLUMNS).unionByName(below_shared.join(parents, "parent", "left").select(COLUMNS))
