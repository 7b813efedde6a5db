"""The tree of shared beginnings against one built turn by turn. All turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lifetide.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def direct(conversations):
    """conversations: id -> list of (role, text)."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        turns = tuple(turns)
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    digest = lambda ids: sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node], digest(ends[node]))
        for node, m in members.items()
    )


def built(spark, conversations, partitions=3):
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], SCHEMA).repartition(partitions)
    everyone = spark.createDataFrame([(c,) for c in conversations], "id long")
    return sorted(tuple(-1 if x is None else x for x in r) for r in tree.conversation_tree(turns, everyone).collect())


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["hi", "hello é𝄞", "", "why?"]))
    found = {pick.randrange(10**6): [turn() for _ in range(pick.randrange(7))] for _ in range(400)}
    found |= {-5: found[max(found)], 10**6: [turn() for _ in range(300)], 10**6 + 1: []}
    return found | {2 * 10**6 + 1000 * k: [("user", "same"), ("assistant", "copy")] for k in range(200)}


@pytest.mark.parametrize("turns", [1 << 18, 40, 1])
def test_tree(spark, conversations, monkeypatch, turns):
    if turns == 1 << 18:
        assert built(spark, conversations) == direct(conversations)
        return
    # Small shards: workers take the limit from the function's module, so shards are built here.
    monkeypatch.setattr(tree, "SHARD_TURNS", turns)
    rows = sorted((list(map(lambda t: ((t[0] + ":" + t[1]).encode(), len(t[1])), x)), c) for c, x in conversations.items())
    import pyarrow as pa

    kind = pa.list_(pa.struct([("key", pa.binary()), ("size", pa.int64())]))
    batch = pa.RecordBatch.from_arrays([
        pa.array([[dict(zip(("key", "size"), t)) for t in x] for x, _ in rows], kind), pa.array([str(c) for _, c in rows]),
        pa.array([1] * len(rows)), pa.array([c for _, c in rows]),
    ], ["turns", "ids", "n", "least"])
    found = pa.Table.from_batches(list(tree.all_nodes([batch])))
    nodes = spark.createDataFrame([tuple(r.values()) for r in found.to_pylist()], tree.NODES)
    shared = tree.shared_nodes(nodes.where("node is not null")).collect()
    own = [r for r in found.to_pylist() if r["node"] is None]
    least = {bytes(r.node): r.conv_id for r in shared}
    got = [(r["conv_id"], r["depth"], r["parent_conv_id"] if r["parent"] is None else least[r["parent"]], *[r[c] for c in tree.COLUMNS[3:]]) for r in own]
    got += [(r.conv_id, r.depth, -1 if r.parent is None else least[bytes(r.parent)], *[r[c] for c in tree.COLUMNS[3:]]) for r in shared]
    assert sorted(got) == direct(conversations)


def test_one_and_none(spark):
    assert built(spark, {7: [("user", "hi")]}) == direct({7: [("user", "hi")]})
    assert built(spark, {7: []}) == direct({7: []})
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array():
    pick = random.Random(1)
    sequences = sorted({tuple(pick.choices(range(1, 30), k=pick.randrange(6))) for _ in range(500)})
    trie = tree.DoubleArray(list(map(list, sequences)))
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    ends = {trie.walk(list(p))[-1] for p in prefixes}
    assert len(ends) == len(prefixes) == len(trie.states)
    with pytest.raises(KeyError):
        trie.walk([99])
