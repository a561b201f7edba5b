"""Packing of tokenized documents into training sequences of one length.

The documents' lengths form a cutting-stock problem: cut as few sequences as
possible so that every piece finds a place.  Its linear program is solved over
patterns (how many pieces of which length class share a sequence).  Patterns
are generated on demand: a knapsack recursion finds the pattern that the current
prices value most, until none is worth more than a sequence.  The program sees
only the histogram of lengths, so its size does not depend on the corpus.
Pieces, ranked within their length class, then take the places of the patterns.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.documents import read_documents
from paddock.session import checkpoint_root

END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
CLASS_WIDTH = 8
ROWS_PER_RANKING = 250_000

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"

# Stands in texts for one token of its own, which the rank file does not list.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def load_tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file, loaded once per worker."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@functools.cache
def load_reference_tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def token_ids(text: str, ranks_path: str) -> list[int]:
    """Token ids of a text.

    The fast tokenizer gives up on very long runs of white space.  The one of the
    ``.json`` file beside the ranks, several times slower, reads those texts.
    """
    try:
        return load_tokenizer(ranks_path).encode(text, allowed_special="all")
    except ValueError:
        return load_reference_tokenizer(ranks_path.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids


def cut_documents(documents: DataFrame, ranks_path: str, longest: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize (doc_id, text) rows and cut each into pieces of longest tokens and a remainder.

    Null and empty texts consist of the end-of-document token alone; very long ones
    are tokenized whole.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(text.as_py() or "", ranks_path), END_OF_DOCUMENT], "<u4")
                for start in range(0, len(ids), longest):
                    piece = ids[start : start + longest]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


def best_pattern(prices: np.ndarray) -> np.ndarray:
    """Most valuable multiset of sizes 1..n that fits into n; entry i counts size i + 1."""
    n = len(prices)
    value, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        options = prices[:room] + value[room - 1 :: -1]
        best = int(options.argmax())
        value[room], last[room] = max(options[best], value[room - 1]), best + 1
        if value[room] > options[best]:
            last[room] = 0  # leave one unit unused
    pattern, room = np.zeros(n, np.int64), n
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= max(last[room], 1)
    return pattern


def solve_patterns(demand: np.ndarray, max_rounds: int = 20_000) -> list[tuple[np.ndarray, float]]:
    """Optimal fractional use of patterns that meets the demand for sizes 1..n in bins of size n.

    Tiny distinct surcharges on the demand keep the simplex steps from stalling.
    """
    n, sizes = len(demand), np.flatnonzero(demand)
    wanted = demand[sizes] + np.random.default_rng(0).uniform(0.001, 0.01, len(sizes))
    patterns = np.zeros((len(sizes), n), np.int64)
    patterns[np.arange(len(sizes)), sizes] = n // (sizes + 1)
    inverse = np.diag(1 / patterns[np.arange(len(sizes)), sizes])
    used = inverse @ wanted
    for _ in range(max_rounds):
        prices = np.zeros(n)
        prices[sizes] = inverse.sum(0)
        pattern = best_pattern(prices)
        pattern[demand == 0] = 0  # sizes without demand have price 0
        if prices @ pattern <= 1 + 1e-7:
            break
        entering = inverse @ pattern[sizes]
        ratio = np.full(len(sizes), np.inf)
        np.divide(used, entering, out=ratio, where=entering > 1e-9)
        leaving = int(ratio.argmin())
        amount = ratio[leaving]
        used = np.maximum(used - amount * entering, 0)
        used[leaving], patterns[leaving] = amount, pattern
        inverse[leaving] /= entering[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(entering[others], inverse[leaving])
    return [(patterns[i], used[i]) for i in range(len(sizes))]


def plan_sequences(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Whole numbers of patterns that provide exactly the demanded places.

    The fractional optimum is rounded down.  What that leaves uncovered is less
    than one sequence per pattern; these pieces go into the first sequence with room, largest first.
    """
    left, plan = demand.copy(), []
    for pattern, used in solve_patterns(demand) if demand.any() else []:
        held = pattern > 0
        times = min(int(used + 1e-6), int((left[held] // pattern[held]).min()))
        if times:
            plan.append((pattern, times))
            left = left - times * pattern
    rest: list[list[int]] = []
    rooms = np.zeros(0, np.int64)
    for size in range(len(demand), 0, -1):
        for _ in range(int(left[size - 1])):
            fits = np.flatnonzero(rooms >= size)
            if not fits.size:
                rest.append([])
                rooms, fits = np.append(rooms, len(demand)), np.array([len(rooms)])
            rest[fits[0]].append(size)
            rooms[fits[0]] -= size
    for sizes, times in Counter(map(tuple, rest)).items():
        plan.append((np.bincount(np.array(sizes) - 1, minlength=len(demand)), times))
    return plan


class Places:
    """Which sequence, and which place in it, the piece of a given rank in its length class takes."""

    def __init__(self, plan: list[tuple[np.ndarray, int]], n_classes: int):
        first = np.cumsum([0, *(times for _, times in plan)])
        self.by_class = []
        for size in range(n_classes):
            rows = [(pattern[size], times, first[i], pattern[:size].sum()) for i, (pattern, times) in enumerate(plan) if pattern[size]]
            each, times, sequence, before = np.array(rows, np.int64).reshape(-1, 4).T
            self.by_class.append((np.cumsum(each * times), each, each * times, sequence, before))

    def find(self, size_class: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence numbers and places for arrays of classes and ranks."""
        sequence, place = np.empty_like(rank), np.empty_like(rank)
        for size in np.unique(size_class):
            rows = size_class == size
            ends, each, provided, first, before = self.by_class[size]
            entry = np.searchsorted(ends, rank[rows], "right")
            within = rank[rows] - ends[entry] + provided[entry]
            sequence[rows] = first[entry] + within // each[entry]
            place[rows] = before[entry] + within % each[entry]
        return sequence, place


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, class_width: int = CLASS_WIDTH) -> DataFrame:
    """Add sequence_id and offset to (doc_id, start, length, ...) pieces of at most capacity tokens.

    Only the histogram of length classes reaches the driver.  A class is ranked
    in groups of bounded size, whose counts are added up, so a very common
    length does not end up in one task.
    """
    n_classes = -(-capacity // class_width)
    checkpoint_root(pieces.sparkSession)
    classed = pieces.withColumn("size_class", F.ceil(F.col("length") / class_width).cast("long") - 1).checkpoint()
    demand = np.zeros(n_classes, np.int64)
    for row in classed.groupBy("size_class").count().collect():
        demand[row.size_class] = row["count"]
    places = Places(plan_sequences(demand), n_classes)
    groups = 16 + int(demand.sum()) // ROWS_PER_RANKING
    grouped = classed.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("size_class").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("size_class", "group").count().select(
        "size_class", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )

    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for size_class, rank in batches:
            found = places.find(size_class.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
            yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "place"])

    in_group = Window.partitionBy("size_class", "group").orderBy("doc_id", "start", "ids_crc32")
    placed = (
        grouped.join(F.broadcast(counts), ["size_class", "group"])  # n_classes * groups rows
        .withColumn("rank", F.col("earlier") + F.row_number().over(in_group) - 1)
        .withColumn("at", F.arrow_udf(find, "struct<sequence_id:bigint,place:bigint>")("size_class", "rank"))
        .select(*pieces.columns, "at.sequence_id", "at.place")
    )
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("place")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every whole document into sequences of 2048 tokens; one row per piece.

    tokenizer_dir holds the rank file byte_bpe_50k.tiktoken; TOKENIZER_DIR names it by default.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut_documents(read_documents(spark, tables_dir, "doc_id", "text"), ranks))
