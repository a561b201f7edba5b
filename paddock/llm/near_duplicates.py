"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Each hash function contributes its
smallest and its largest value over the set, so half as many functions fill a
signature.  Documents that agree on all values of one band may be similar.

Candidates are then confirmed on the full sets without comparing all pairs.
Connected candidates form a cluster, and every member is compared with the
cluster's hub, the member that shares the most bands.  Only members unlike the
hub are compared with the rest of their cluster, in blocks of bounded size.
Members that the hub links are connected already, so no link can be lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.documents import read_documents
from paddock.session import scratch_folder

# A pair with similarity 0.8 agrees on a band with probability 0.8**6; it
# misses all 40 bands once in 200,000 times.
BANDS = 40
FUNCTIONS_PER_BAND = 3
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 32, BANDS * FUNCTIONS_PER_BAND, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * FUNCTIONS_PER_BAND, np.uint32)
_MIX = _RANDOM.integers(1, 1 << 62, (2 * FUNCTIONS_PER_BAND,), np.uint64) | np.uint64(1)

BLOCK_SHINGLES = 2_000_000  # shingles of each side in one block comparison


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of size words.

    A-Z are lower-cased and ASCII white space separates words.  A text with
    fewer words is one shingle; without words it has none.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_keys(items: np.ndarray) -> np.ndarray:
    """One key per band from the smallest and largest value of each hash function over a set."""
    folded = (items >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32), np.zeros(len(_FACTORS), np.uint32)
    for start in range(0, len(folded), 4096):
        values = folded[start : start + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    rows = np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], axis=1).astype(np.uint64)
    keys = ((rows + np.uint64(1)) * _MIX).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(31))).view(np.int64)


def similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes a and b with so many common items reach the similarity."""
    return 100 * common >= percent * (a + b - common)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Set size, set key and band keys of (doc_id, text) rows; equal sets have equal keys.

    A document without words gets a key of its own and no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                items = shingles(text.as_py(), size)
                content = items.tobytes() or f"no words in {doc_id}".encode()
                rows.append((doc_id, len(items), xxhash.xxh3_128_digest(content), band_keys(items) if len(items) else []))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_shingles", "key", "bands"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, key binary, bands array<bigint>")


def _overlap(a: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for left, right in a:
        sets = zip(left, right, strict=True)
        yield pa.array([
            len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), True)) for x, y in sets
        ], pa.int64())


def _link_blocks(percent: int):
    """Compare the queries of a block with all its rows; returns links that connect what is similar."""

    def link(rows: pa.Table) -> pa.Table:
        node, group, query = (rows[name].to_numpy() for name in ("node", "linked_to", "is_query"))
        sets = [np.frombuffer(items.as_buffer(), np.uint64) for items in rows["items"]]
        asked, told = np.flatnonzero(query), np.flatnonzero(~query)
        links: set[tuple[int, int]] = set()
        if len(asked) and len(told):
            items = np.concatenate([sets[i] for i in asked])
            owner = np.repeat(np.arange(len(asked)), [len(sets[i]) for i in asked])
            order = np.argsort(items, kind="stable")
            items, owner = items[order], owner[order]
            sizes = np.array([len(sets[i]) for i in asked])
            for row in told:
                first, last = np.searchsorted(items, sets[row], "left"), np.searchsorted(items, sets[row], "right")
                counts = last - first
                at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                common = np.bincount(owner[at], minlength=len(asked))
                for i in asked[similar(common, sizes, len(sets[row]), percent) & (common > 0)]:
                    links.add((int(node[i]), int(group[row])))  # what a hub links needs one link only
        a, b = zip(*links) if links else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return link


def confirmed_links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect exactly the similar sets within each cluster.

    Takes (cluster, hub, node, items) rows; hub and node are ids, items are the
    set's sorted hashes.
    """
    hubs = sets.where("node = hub").select("cluster", F.col("items").alias("hub_items"))
    size = lambda column: F.octet_length(column) / 8
    common = F.arrow_udf(_overlap, "bigint")("items", "hub_items")
    compared = sets.join(hubs, "cluster").withColumn("common", common).withColumn(
        "linked", similar(F.col("common"), size("items"), size("hub_items"), percent)
    ).select("cluster", "node", "linked", F.when(F.col("linked"), F.col("hub")).otherwise(F.col("node")).alias("linked_to")).checkpoint()
    members = sets.select("cluster", "node", "items").join(compared.drop("cluster"), "node")
    sizes = members.groupBy("cluster").agg(
        F.count("*").alias("members"), F.sum(size("items")).alias("all"), F.sum(F.when(~F.col("linked"), size("items"))).alias("unlike")
    ).where("members > 2 AND unlike > 0")
    parts = lambda total: F.ceil(F.col(total) / BLOCK_SHINGLES).cast("int")
    sizes = sizes.select("cluster", parts("all").alias("chunks"), parts("unlike").alias("blocks"))
    rows = members.join(sizes, "cluster")
    mine = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = rows.where(~F.col("linked")).withColumn("block", mine("blocks")).withColumn("chunk", spread("chunks"))
    told = rows.withColumn("chunk", mine("chunks")).withColumn("block", spread("blocks"))
    columns = ["cluster", "block", "chunk", "node", "linked_to", "items"]
    both = asked.select(*columns, F.lit(True).alias("is_query")).union(told.select(*columns, F.lit(False)))
    found = both.groupBy("cluster", "block", "chunk").applyInArrow(_link_blocks(percent), "a bigint, b bigint")
    return compared.where("linked").select(F.col("node").alias("a"), F.col("linked_to").alias("b")).union(found)


def find_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets are similar, for (doc_id, text) rows.

    Returns n_shingles, component_id (smallest doc_id of the component) and kept
    (whether the document is that one).  Rows with the same id count as one
    document.  A row without an id is in no component and is kept.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "near-duplicates")
    signatures(documents, size).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.where("doc_id IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("members")).where("members > 1")
    met = banded.join(shared, "band").groupBy("node", "first").agg(F.sum("members").alias("met")).checkpoint()
    clusters = connected_components(met.select(F.col("node").alias("a"), F.col("first").alias("b")))
    busy = met.groupBy("node").agg(F.sum("met").alias("met")).join(clusters, "node")
    hubs = busy.groupBy("component").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("hub"))
    wanted = clusters.join(hubs, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "hub")

    def items(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([shingles(text.as_py(), size).tobytes() for text in batch], pa.binary())

    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    sets = texts.select("cluster", "hub", F.col("doc_id").alias("node"), F.arrow_udf(items, "binary")("text").alias("items"))
    sets.write.parquet(f"{folder}/sets")
    links = confirmed_links(spark.read.parquet(f"{folder}/sets"), percent)
    repeated = signed.groupBy("doc_id").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    rows = signed.join(repeated, "doc_id", "left_semi").select("doc_id", "key").join(classes.select("key", "node"), "key")
    links = links.union(rows.select("node", "doc_id"))  # different texts under one id
    labels = classes.select("key", "node").join(connected_components(links), "node", "left")
    labels = labels.select("key", F.coalesce("component", "node").alias("component_id"))
    return signed.join(labels, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components over all documents, by shingles of two words and a similarity of 0.8."""
    return find_near_duplicates(read_documents(spark, tables_dir, "doc_id", "text"), size=2)
