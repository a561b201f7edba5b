"""The prefix trie against a plain count over all openings of all conversations (invented chats)."""

from __future__ import annotations

import hashlib
import random

import pytest

from paddock.llm.conversation_trie import DirectLayout, IndexedLayout, RadixTree, SortedLayout, prefix_trie

COLUMNS = "conv_id bigint, turn int, role string, text string, node int, key string"


def plain_trie(conversations):
    """Nodes from a dictionary of openings; conversations maps each id to its (role, text) turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {opening: 0 for opening in members}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, ids in members.items():
        size = (len(ids) - 1) * len(opening[-1][1].encode()) if opening else 0
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += children[opening] == 0
            saved[opening[:depth]] += size
    ends = lambda opening: hashlib.sha256(",".join(str(i) for i in sorted(i for i in members[opening] if len(conversations[i]) == len(opening))).encode()).hexdigest()
    parent = lambda opening: min(members[opening[:-1]]) if opening else None
    return sorted(((min(ids), len(o), parent(o), len(ids), children[o], leaves[o], saved[o], ends(o)) for o, ids in members.items()), key=repr)


def check(spark, conversations):
    rows = [(i, n, role, text, 0, "") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS), ids).collect()
    assert sorted((tuple(row) for row in found), key=repr) == plain_trie(conversations)


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_equals_a_count_over_all_openings(spark, ranges):
    draw = random.Random(ranges)
    turns = [("user", "hi"), ("user", "hé"), ("bot", "hi"), ("bot", ""), ("", "what is spark?")]
    made = {i: [draw.choice(turns[: 2 + i % 4]) for _ in range(draw.choice([0, 1, 2, 3, 3, 9]))] for i in range(300)}
    made |= {i: [turns[0], turns[2]] for i in range(5000, 7500)}  # many copies, over several ranges of ids
    made |= {8000: [turns[0]] * 400, 8001: [turns[0]] * 399, -3: [turns[1]] * 2}
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        check(spark, made)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_odd_turns(spark):
    rows = [(1, None, None, None, 0, ""), (1, 0, "user", "a", 0, ""), (2, 0, "", "", 0, ""), (2, 1, "user", "a", 0, ""), (2, 1, "user", "a", 0, ""), (None, 0, "user", "a", 0, "")]
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((tuple(row) for row in found), key=repr) == plain_trie({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a"), ("user", "a")]})
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_radix_tree_grows_and_compresses():
    tree, layouts = RadixTree(), []
    for place, byte in enumerate(random.Random(1).sample(range(256), 256)):
        tree.insert(b"same" + bytes([byte]) + b"tail", place)
        layouts.append((type(tree.root.layout), getattr(tree.root.layout, "capacity", None)))
    tree.insert(b"sam", 256)
    branching = tree.root.layout.get(ord("s")) or tree.root
    assert branching.prefix == b"am" and branching.entry == 256
    inner = branching.layout.get(ord("e"))
    assert isinstance(inner.layout, DirectLayout) and [byte for byte, _ in inner.layout.items()] == list(range(256))
    assert len(tree.parents_first()) == 1 + 1 + 1 + 256


def test_layouts_change_at_their_limits():
    tree, seen = RadixTree(), {}
    for byte in range(60):
        tree.insert(bytes([byte]), byte)
        seen[byte + 1] = tree.root.layout
    assert [type(seen[n]) for n in (4, 16, 17, 48, 49)] == [SortedLayout, SortedLayout, IndexedLayout, IndexedLayout, DirectLayout]
    assert (seen[4].capacity, seen[5].capacity) == (4, 16)
