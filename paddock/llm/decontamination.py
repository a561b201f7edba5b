"""Benchmark decontamination: which documents contain a benchmark item.

A document is read through windows as long as an item; one that is shorter than
the item is a single window.  The SimHash of a window, over its word shingles
weighted by length, is looked up among the items' fingerprints.  These are
indexed by blocks of bits: two fingerprints within RADIUS bits agree in at least
one of BLOCKS blocks up to BLOCK_RADIUS bits, so trying all such neighbours of
each block misses none.  The exact weighted similarity of the shingles then decides.

A window can only be as similar as the share of its weight that any item of
that length has in common with it, so windows below that share are skipped.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import read_documents

SHINGLE = 5
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 16, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1  # of 128 bits; similarity 0.8 lies near 19 +- 4
SLICE_CHARACTERS = 20_000_000  # of items that are searched for together

_FLIPS = np.array(
    [sum(1 << bit for bit in bits) for n in range(BLOCK_RADIUS + 1) for bits in itertools.combinations(range(BLOCK_BITS), n)], np.uint16
)
FOUND = "array<struct<item_id:bigint,similarity:double,first_word:int,end_word:int>>"
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())]))


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """Hash of the SHINGLE words that start at each word, in order; empty for fewer words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def shingle_weights(words: list[bytes]) -> np.ndarray:
    """Bytes in the words of each shingle: long words identify a passage better than short ones."""
    ends = np.cumsum([0, *map(len, words)])
    return ends[SHINGLE:] - ends[:-SHINGLE] if len(words) >= SHINGLE else np.empty(0, np.int64)


def signed_bits(hashes: np.ndarray) -> np.ndarray:
    """128 pseudo-random signs for each shingle hash."""
    halves = np.stack([hashes * np.uint64(0xD6E8FEB86659FD93), (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)], axis=1)
    halves ^= halves >> np.uint64(29)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def to_blocks(sums: np.ndarray) -> np.ndarray:
    """Fingerprints, as BLOCKS 16-bit numbers each, from weighted sums of signs."""
    return np.packbits(sums > 0, axis=1).view(np.uint16)


def weighted_similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Weighted Jaccard similarity of two multisets given as total weight per shingle."""
    common = sum(min(weight, b.get(item, 0)) for item, weight in a.items())
    return common / (sum(a.values()) + sum(b.values()) - common)


def _weights_by_shingle(hashes: np.ndarray, weights: np.ndarray) -> dict[int, int]:
    total: Counter = Counter()
    for item, weight in zip(hashes.tolist(), weights.tolist(), strict=True):
        total[item] += weight
    return total


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in a sorted, non-empty array."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


@dataclass
class BenchmarkIndex:
    """Benchmark items, their fingerprints, and for each block of bits the items by its value."""

    item_ids: list[int]
    lengths: np.ndarray  # words of each item
    contents: list[dict[int, int]]
    fingerprints: np.ndarray
    by_value: np.ndarray  # items sorted by block value, per block
    starts: np.ndarray
    shingles: dict[int, np.ndarray]  # sorted shingles of all items of a length
    known: np.ndarray  # all of them, sorted
    maybe: np.ndarray  # one flag for each value of a shingle's last 20 bits

    @classmethod
    def build(cls, items: list[tuple[int, str | None]]) -> BenchmarkIndex:
        """Index (item_id, text) pairs; items shorter than a shingle identify nothing and are left out."""
        split = [(item_id, text.encode().lower().split()) for item_id, text in items if text and item_id is not None]
        split = [(item_id, words) for item_id, words in split if len(words) >= SHINGLE]
        hashes, weights = [shingle_hashes(w) for _, w in split], [shingle_weights(w) for _, w in split]
        sums = [w @ signed_bits(h) for h, w in zip(hashes, weights, strict=True)]
        fingerprints = to_blocks(np.array(sums).reshape(-1, BLOCKS * BLOCK_BITS))
        values = np.arange((1 << BLOCK_BITS) + 1)
        order = np.argsort(fingerprints, axis=0, kind="stable").T
        starts = [np.searchsorted(fingerprints[order[b], b], values) for b in range(BLOCKS)]
        lengths = np.array([len(words) for _, words in split], np.int64)
        known, maybe = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes])), np.zeros(1 << 20, bool)
        maybe[known & np.uint64(0xFFFFF)] = True
        return cls(
            [item_id for item_id, _ in split], lengths, [_weights_by_shingle(h, w) for h, w in zip(hashes, weights, strict=True)],
            fingerprints, order, np.array(starts),
            {n: np.unique(np.concatenate([hashes[i] for i in np.flatnonzero(lengths == n)])) for n in np.unique(lengths).tolist()}, known, maybe,
        )

    def near(self, fingerprint: np.ndarray) -> np.ndarray:
        """Numbers of all items whose fingerprints lie within RADIUS bits of the given one."""
        found = []
        for block in range(BLOCKS):
            values = (_FLIPS ^ fingerprint[block]).astype(np.int64)
            first, end = self.starts[block, values], self.starts[block, values + 1]
            found += [self.by_value[block, a:b] for a, b in zip(first[end > first], end[end > first])]
        items = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
        return items[np.bitwise_count(self.fingerprints[items] ^ fingerprint).sum(1) <= RADIUS]

    def search(self, text: str | None, threshold: float) -> list[dict]:
        """Items that a text contains, each with its most similar window (word numbers, end exclusive)."""
        words = text.encode().lower().split() if text else []
        hashes = shingle_hashes(words)
        candidates = hashes[self.maybe[hashes & np.uint64(0xFFFFF)]]
        if not len(candidates) or not among(candidates, self.known).any():
            return []
        weights, best = shingle_weights(words), {}
        total = np.concatenate([[0], np.cumsum(weights)])
        sums = None
        for length, shingles in self.shingles.items():
            size = min(length - SHINGLE + 1, len(hashes))  # shingles in a window
            shared = among(hashes, shingles)
            if not shared.any():
                continue
            common = np.concatenate([[0], np.cumsum(weights * shared)])
            windows = np.flatnonzero(common[size:] - common[:-size] >= threshold * (total[size:] - total[:-size]))
            if not len(windows):
                continue
            if sums is None:
                sums = np.concatenate([np.zeros((1, BLOCKS * BLOCK_BITS), np.int64), np.cumsum(signed_bits(hashes) * weights[:, None], axis=0)])
            for start, fingerprint in zip(windows.tolist(), to_blocks(sums[windows + size] - sums[windows])):
                content = None
                for item in self.near(fingerprint).tolist():
                    if self.lengths[item] != length:
                        continue
                    content = content or _weights_by_shingle(hashes[start : start + size], weights[start : start + size])
                    similarity = weighted_similarity(content, self.contents[item])
                    if similarity >= threshold and similarity > best.get(item, (0,))[0]:
                        best[item] = (similarity, start, start + size + SHINGLE - 1)
        return [
            {"item_id": self.item_ids[i], "similarity": s, "first_word": a, "end_word": b} for i, (s, a, b) in sorted(best.items())
        ]


def benchmark_slices(benchmark: DataFrame) -> list[BenchmarkIndex]:
    """Indexes of (item_id, text) rows, each over a part of bounded size."""
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + size // SLICE_CHARACTERS
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [BenchmarkIndex.build([tuple(row) for row in benchmark.where(part_of == part).select("item_id", "text").collect()]) for part in range(parts)]


def contained_items(text: Column, slices: list[BenchmarkIndex], threshold: float = 0.8) -> Column:
    """Benchmark items that a text contains; empty for null, empty and clean texts."""

    def search(index: BenchmarkIndex):
        def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield pa.array([index.search(t.as_py(), threshold) for t in batch], _FOUND)

        return F.arrow_udf(found, FOUND)(text)

    return F.concat(*[search(index) for index in slices])


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its similarity and its place."""
    slices = benchmark_slices(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    return documents.select("doc_id", F.explode(contained_items(F.col("text"), slices)).alias("found")).select("doc_id", "found.*")
