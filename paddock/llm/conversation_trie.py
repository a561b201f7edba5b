"""Conversation prefix trie: which openings conversations share, and how much text each shared opening saves.

Every turn gets a fixed-width id, and a conversation is the string of its turn
ids.  Spark sorts the distinct strings and cuts them into ranges; each range is
loaded into an adaptive radix tree, whose inner nodes grow through four layouts as
children arrive and keep unbranched stretches as one compressed prefix.  Only byte
depths at the end of a turn are nodes of the trie.  The openings on the edge of a
range may go on in the next one, so their partial sums are added up afterwards;
all other nodes are complete.

Null role or text counts as empty.  Turns are taken in ascending order, null first;
turns with the same number stand in an order fixed by their content.  Rows without
conv_id take no part.  Texts of any length cost one pass; a conversation needs 16
bytes of memory a turn.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import scratch_folder

TURN_BYTES = 16
ENDS_RANGE_BITS = 10  # conversations with ids from a range of 1024 are listed together before they meet all others
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
PARTIAL = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
             saved_tokens bigint, ends_sha256 string, node binary, parent_node binary"""


# ------------------------------------------------------- adaptive radix tree


class SortedLayout:
    """Up to 4, then up to 16 children beside their sorted key bytes."""

    __slots__ = ("capacity", "keys", "children")

    def __init__(self, capacity: int = 4, keys: bytes = b"", children: tuple[Node, ...] = ()):
        self.capacity, self.keys, self.children = capacity, bytearray(keys), list(children)

    def get(self, byte: int) -> Node | None:
        place = self.keys.find(byte)
        return self.children[place] if place >= 0 else None

    def put(self, byte: int, child: Node) -> Layout:
        """Add or replace a child; returns the layout to use from now on."""
        place = self.keys.find(byte)
        if place >= 0:
            self.children[place] = child
            return self
        if len(self.keys) == self.capacity:
            larger = SortedLayout(16, self.keys, self.children) if self.capacity == 4 else IndexedLayout(self)
            return larger.put(byte, child)
        place = sum(key < byte for key in self.keys)
        self.keys.insert(place, byte)
        self.children.insert(place, child)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.keys, self.children)


class IndexedLayout:
    """Up to 48 children, found through a table with a place for each byte."""

    __slots__ = ("places", "children")

    def __init__(self, smaller: SortedLayout):
        self.places, self.children = bytearray(256), []
        for byte, child in smaller.items():
            self.put(byte, child)

    def get(self, byte: int) -> Node | None:
        return self.children[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, child: Node) -> Layout:
        if self.places[byte]:
            self.children[self.places[byte] - 1] = child
        elif len(self.children) == 48:
            return DirectLayout(self).put(byte, child)
        else:
            self.children.append(child)
            self.places[byte] = len(self.children)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.children[place - 1]) for byte, place in enumerate(self.places) if place)


class DirectLayout:
    """One place for each of the 256 bytes."""

    __slots__ = ("children",)

    def __init__(self, smaller: IndexedLayout):
        self.children: list[Node | None] = [None] * 256
        for byte, child in smaller.items():
            self.children[byte] = child

    def get(self, byte: int) -> Node | None:
        return self.children[byte]

    def put(self, byte: int, child: Node) -> Layout:
        self.children[byte] = child
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, child) for byte, child in enumerate(self.children) if child is not None)


Layout = SortedLayout | IndexedLayout | DirectLayout


class Node:
    """A compressed stretch of key bytes, the entry whose key ends behind it, and what branches off there."""

    __slots__ = ("prefix", "entry", "layout")

    def __init__(self, prefix: bytes, entry: int | None = None):
        self.prefix, self.entry = prefix, entry
        self.layout: Layout = SortedLayout()


def common_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class RadixTree:
    """Maps byte strings to entries; a string may be the beginning of another one."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, entry: int) -> None:
        node, depth = self.root, 0
        while True:
            if not key.startswith(node.prefix, depth):
                self._split(node, common_length(node.prefix, key[depth : depth + len(node.prefix)]))
            depth += len(node.prefix)
            if depth == len(key):
                node.entry = entry
                return
            child = node.layout.get(key[depth])
            if child is None:
                node.layout = node.layout.put(key[depth], Node(key[depth + 1 :], entry))
                return
            node, depth = child, depth + 1

    @staticmethod
    def _split(node: Node, at: int) -> None:
        """Cut a node's prefix in two, so that another branch can leave between them."""
        lower = Node(node.prefix[at + 1 :], node.entry)
        lower.layout = node.layout
        node.layout = SortedLayout().put(node.prefix[at], lower)
        node.prefix, node.entry = node.prefix[:at], None

    def parents_first(self) -> list[tuple[Node, int, int]]:
        """Every node with the byte depths at which its stretch begins and ends."""
        found, waiting = [], [(self.root, 0)]
        while waiting:
            node, start = waiting.pop()
            end = start + len(node.prefix) + (node is not self.root)
            found.append((node, start, end))
            waiting.extend((child, end) for _, child in node.layout.items())
        return found


# --------------------------------------------------------- one range of keys


class Sequence(NamedTuple):
    """A distinct sequence of turns: its key, the conversations that consist of it, and each turn's text bytes."""

    key: bytes
    n_convs: int
    conv_id: int
    ends_sha256: str
    sizes: list[int]


class Subtree:
    """Sums over the sequences below one byte depth; waiting are the rows whose parent is still to come."""

    __slots__ = ("n_convs", "conv_id", "first", "last", "n_children", "n_leaves", "saved", "waiting")

    def __init__(self):
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.conv_id = self.first = self.last = None
        self.waiting: list[list] = []

    def add(self, n_convs: int, conv_id: int, first: int, last: int) -> None:
        self.n_convs += n_convs
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.first = first if self.first is None else min(self.first, first)
        self.last = last if self.last is None else max(self.last, last)

    def merge(self, below: Subtree) -> None:
        self.add(below.n_convs, below.conv_id, below.first, below.last)
        self.n_children += below.n_children
        self.n_leaves += below.n_leaves
        self.saved += below.saved
        self.waiting += below.waiting


def _openings(key: bytes, turns: int) -> list[bytes]:
    """Ids of a key's first openings, from no turn to the given number of turns."""
    digest, found = hashlib.sha256(), []
    for depth in range(turns + 1):
        found.append(digest.digest()[:TURN_BYTES])
        digest.update(key[depth * TURN_BYTES : (depth + 1) * TURN_BYTES])
    return found


def range_nodes(sequences: list[Sequence], fence: bytes | None) -> list[list]:
    """Rows (PARTIAL) of the trie over one range of sorted sequences.

    The fence is the last key before the range.  Openings that it shares with the
    range were counted before, so here they add only their conversations; if it is
    itself such an opening, it is no leaf after all.  Openings of the fence or of
    the last key have an id, by which the parts from several ranges are added up.
    """
    tree = RadixTree()
    for place, sequence in enumerate(sequences):
        tree.insert(sequence.key, place)
    final = len(sequences) - 1
    shared = -1 if fence is None else common_length(fence, sequences[0].key) // TURN_BYTES
    extended = fence is not None and shared == len(fence) // TURN_BYTES
    early, late = _openings(sequences[0].key, shared), _openings(sequences[-1].key, len(sequences[-1].key) // TURN_BYTES)
    rows: list[list] = []
    sums: dict[int, Subtree] = {}
    for node, start, end in reversed(tree.parents_first()):
        subtree = Subtree()
        for _, child in node.layout.items():
            subtree.merge(sums.pop(id(child)))
        ends = NO_ENDS
        if node.entry is not None:
            own = sequences[node.entry]
            subtree.n_leaves += subtree.n_convs == 0
            subtree.add(own.n_convs, own.conv_id, node.entry, node.entry)
            ends = own.ends_sha256
        top = 0 if node is tree.root else start // TURN_BYTES + 1
        for depth in range(end // TURN_BYTES, top - 1, -1):
            counted = subtree.first == 0 and depth <= shared
            size = sequences[subtree.first].sizes[depth - 1] if depth else 0
            subtree.saved += (subtree.n_convs - (not counted)) * size
            leaves = subtree.n_leaves - (counted and extended)
            opening = early[depth] if counted else late[depth] if subtree.last == final else None
            here = ends if depth * TURN_BYTES == end else NO_ENDS
            row = [subtree.conv_id, depth, None, subtree.n_convs, subtree.n_children, leaves, subtree.saved, here, opening, None]
            for below in subtree.waiting:
                below[2], below[9] = (subtree.conv_id, None) if opening is None else (None, opening)
            rows.append(row)
            subtree.waiting, subtree.n_children = [row], int(not counted)
        sums[id(node)] = subtree
    return rows


def _sequences(pieces: Iterator[dict]) -> Iterator[Sequence]:
    """Distinct sequences from pieces sorted by key and id range; the ids are hashed as they pass."""
    for key, same in groupby(pieces, lambda piece: piece["key"]):
        digest, n_convs, conv_id, sizes = hashlib.sha256(), 0, None, None
        for piece in same:
            digest.update(("," if n_convs else "").encode() + piece["conv_ids"].encode())
            n_convs += piece["n_convs"]
            conv_id, sizes = piece["conv_id"] if conv_id is None else conv_id, piece["sizes"]
        yield Sequence(key, n_convs, conv_id, digest.hexdigest(), sizes)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One radix tree after another from pieces sorted by range and key; a range's fence comes first."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for _, in_range in groupby(pieces, lambda piece: piece["range"]):
        head = next(in_range)
        fence = head["key"] if head["is_fence"] else None
        own = in_range if head["is_fence"] else (piece for part in ([head], in_range) for piece in part)
        rows = range_nodes(list(_sequences(own)), fence)
        for start in range(0, len(rows), 10_000):
            columns = zip(*rows[start : start + 10_000], strict=True)
            types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(columns, types, strict=True)], [*NODE_COLUMNS, "node", "parent_node"])


# ------------------------------------------------------------------ on Spark


def turn_id(role: Column, text: Column) -> Column:
    """Hexadecimal id of a turn's content, twice TURN_BYTES long; equal only for equal role and text."""
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(content.cast("binary"), 256), 1, 2 * TURN_BYTES)


def turn_strings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """For every conv_id the string of its turn ids (key) and the text bytes of each turn (sizes)."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.struct(F.col("turn").alias("turn"), turn_id(role, text).alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select("conv_id", content.alias("content"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["content"].dataType).alias("content")))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("content")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, from (conv_id, turn, role, text) rows; conversations may name further conv_ids, with or without turns.

    A node stands for one sequence of first turns.  It is named by the smallest
    conv_id that begins with it and has the number of such conversations, of its
    children and of the leaves below it, the text bytes saved by storing the
    subtree's shared turns once, and a digest of the conversations that end there.
    """
    spark = turns.sparkSession
    folder = scratch_folder(spark, "conversation-trie")
    ids = F.array_sort(F.collect_list("conv_id"))
    pieces = turn_strings(turns, conversations).groupBy("key", F.shiftright("conv_id", ENDS_RANGE_BITS).alias("ids_from")).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.array_join(ids.cast("array<string>"), ",").alias("conv_ids"), F.first("sizes").alias("sizes")
    )
    pieces.repartitionByRange("key").select("*", F.spark_partition_id().alias("range"), F.lit(False).alias("is_fence")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # The last key of each range, moved to the next range that has any; there are as many as partitions.
    last = pieces.groupBy("range").agg(F.max("key").alias("key"))
    fences = last.select("key", F.lead("range").over(Window.orderBy("range")).alias("range"), F.lit(True).alias("is_fence"))
    dealt = pieces.unionByName(fences.where("range IS NOT NULL"), allowMissingColumns=True).repartition("range")
    dealt.sortWithinPartitions("range", F.desc("is_fence"), "key", "ids_from").mapInArrow(_tries, PARTIAL).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
    added = nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"), *sums, ends.alias("ends_sha256"), F.max("parent_node").alias("parent_node")
    )
    parents = added.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("merged_parent"))
    complete = nodes.where("node IS NULL").unionByName(added)
    parent = F.coalesce("merged_parent", "parent_conv_id").alias("parent_conv_id")
    return complete.join(parents, "parent_node", "left").select(*[parent if name == "parent_conv_id" else name for name in NODE_COLUMNS])
