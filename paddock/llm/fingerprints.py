"""Document fingerprints from polynomial hashes of text prefixes.

One array holds the hash of every prefix of a text.  Two of its entries give
the hash of any span, so spans of one or two texts can be compared without
reading them again, and the longest common extension of two positions is found
by binary search.  A fingerprint keeps the smallest span hashes of a text: equal
texts have equal fingerprints, and the share of common hashes estimates how much
text two documents have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import read_documents

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 739_391_113)  # two independent hashes; a pair collides once in 2**62
SPAN = 16  # code points in each span that a fingerprint samples
KEPT = 64  # smallest span hashes in a fingerprint

FINGERPRINTS = """doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,
                  edited_fingerprint string, near_edited double, near_next double"""


def _mod(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


class _Powers:
    """Powers of a base and of its inverse modulo PRIME, extended when a longer text comes."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, int(PRIME)))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        while len(self.tables[0]) < n:
            for i, (base, table) in enumerate(zip(self.bases, self.tables, strict=True)):
                step = np.uint64(pow(base, len(table), int(PRIME)))
                self.tables[i] = np.concatenate([table, _mod(table * step)])
        return [table[:n] for table in self.tables]


_POWERS = [_Powers(base) for base in BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text, for comparing its spans."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefixes = []
        for powers in _POWERS:
            power, inverse = powers.upto(self.length + 1)
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(_mod(codes * inverse[1:]), out=sums[1:])
            self.prefixes.append(_mod(_mod(sums) * power))

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice, length: int) -> np.ndarray:
        """62-bit hashes of spans that all have the given length."""
        parts = []
        for prefix, powers in zip(self.prefixes, _POWERS, strict=True):
            shift = powers.upto(length + 1)[0][length]
            parts.append(_mod(prefix[ends] + PRIME - _mod(prefix[starts] * shift)))
        return (parts[0] << np.uint64(31)) | parts[1]

    def span(self, start: int, end: int) -> int:
        """Hash of text[start:end]; equal for equal spans, wherever they lie."""
        return int(self.spans(np.array([start]), np.array([end]), end - start)[0])


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest common text that starts at position i of a and j of b."""
    low, high = 0, min(a.length - i, b.length - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def sketch(text: str) -> tuple[str, np.ndarray]:
    """Fingerprint of a text, and the sorted span hashes in it.

    A text shorter than a span counts as one span; an empty text has none.
    """
    hashes = PrefixHashes(text)
    length = min(SPAN, hashes.length)
    found = hashes.spans(slice(0, hashes.length + 1 - length), slice(length, None), length) if length else np.empty(0, np.uint64)
    mixed = (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    few = 8 * KEPT  # repeated spans are rarely so frequent that these hold too few distinct ones
    smallest = np.unique(np.partition(mixed, few)[:few]) if len(mixed) > few else np.unique(mixed)
    if len(smallest) < KEPT and len(mixed) > few:
        smallest = np.unique(mixed)
    kept = smallest[:KEPT].astype("<u4")
    whole = hashes.span(0, hashes.length)
    return f"{hashes.length}.{whole:016x}.{base64.b64encode(kept.tobytes()).decode()}", kept


def likeness(a: tuple[str, np.ndarray], b: tuple[str, np.ndarray]) -> float:
    """Estimated share of text that two documents have in common, from their fingerprints."""
    if a[0] == b[0]:
        return 1.0
    union = np.union1d(a[1], b[1])[:KEPT]
    common = np.intersect1d(a[1], b[1], assume_unique=True)
    shared = np.isin(union, common, assume_unique=True).sum() / max(len(union), 1)
    return float(2 * shared / (1 + shared))


def with_next(documents: DataFrame) -> DataFrame:
    """Deal (doc_id, text) rows out so that each row is followed by the next in descending doc_id order.

    Returns (part, guest, doc_id, text) rows, sorted within each partition.  A
    part covers a range of ids and ends with a guest: the row that follows its
    last row, which belongs to another part (after the last part, the very first
    row).  Each text is shuffled once.  Rows without an id come last, and rows
    with the same id are ordered by text.
    """
    spark = documents.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.withColumn("order", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))))
    bounds = np.unique(keyed.approxQuantile("order", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else [])

    def part_of(orders: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for order in orders:
            yield pa.array(np.searchsorted(bounds, order.to_numpy(zero_copy_only=False), "right"), pa.int32())

    parts = keyed.withColumn("part", F.arrow_udf(part_of, "int")("order"))
    heads = {row.part: row.head for row in parts.groupBy("part").agg(F.max("order").alias("head")).collect()}
    used = sorted(heads)
    host = {heads[part]: used[(i + 1) % len(used)] for i, part in enumerate(used)}  # where each head is a guest
    hosts = F.create_map(*[F.lit(x).cast("long") for pair in host.items() for x in pair]) if host else F.lit(None).cast("map<bigint,bigint>")
    as_guest = parts.where(F.col("order").isin(list(host))).withColumns({"part": hosts[F.col("order")].cast("int"), "guest": F.lit(True)})
    rows = parts.withColumn("guest", F.lit(False)).unionByName(as_guest)
    return (
        rows.repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("part", "guest", F.desc("order"), "text").select("part", "guest", "doc_id", "text")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple | None = None  # part, doc_id, text and fingerprint of the row that waits for its next
    for batch in batches:
        rows = []
        for part, guest, doc_id, text in zip(*batch.columns, strict=True):
            part, guest, text = part.as_py(), guest.as_py(), text.as_py() or ""
            print_ = sketch(text)
            if last and last[0] == part:
                half = len(last[2]) // 2
                edited = last[2][: len(last[2]) - half] + text[:half]
                changed = sketch(edited)
                rows.append((
                    last[1], len(last[2]), hashlib.sha256(edited.encode()).hexdigest(), last[3][0], changed[0],
                    likeness(last[3], changed), likeness(last[3], print_),
                ))
            last = None if guest else (part, doc_id.as_py(), text, print_)
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every whole document and of its edited text, with their likeness; one row per row.

    The edited text has its last half replaced by the start of the next document.
    """
    return with_next(read_documents(spark, tables_dir, "doc_id", "text")).mapInArrow(_compare, FINGERPRINTS)
