"""How likely a word is by its spelling: a proper distribution over all byte strings.

Every byte depends on the two before it, and an end mark closes the word.  Contexts
share a table of fixed size; each falls back on the byte just before, and that on
equal shares, so no word is impossible and the probabilities of all words add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 0xFF  # occurs in no UTF-8 text
BYTES = 256
OLDER = 16  # classes of the byte before the last one
PRIOR = 5.0  # weight of the fallback, in bytes seen


def _read(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each byte in a table of contexts by bytes, and where each word begins."""
    text = np.frombuffer(b"".join(word + b"\xff" for word in words), np.uint8).astype(np.int64)
    padded = np.concatenate([[END, END], text])
    last, older = padded[1:-1], padded[:-2]
    older = np.where(last == END, END, older)  # nothing of the word before
    return (last * OLDER + older * 37 % 251 % OLDER) * BYTES + text, np.flatnonzero(last == END)


def learn_spelling(words: DataFrame) -> np.ndarray:
    """Log10 probability of each byte after each context, from a table of distinct words (word binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BYTES * OLDER * BYTES, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_read(batch.column("word").to_pylist())[0], minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = words.select("word").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BYTES * OLDER * BYTES)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(BYTES, OLDER, BYTES)
    after_last = counts.sum(1)
    after_last = (after_last + PRIOR / BYTES) / (after_last.sum(1, keepdims=True) + PRIOR)
    chances = (counts + PRIOR * after_last[:, None]) / (counts.sum(2, keepdims=True) + PRIOR)
    return np.log10(chances).astype(np.float32).reshape(-1)


def spelled(words: list[bytes], chances: np.ndarray) -> np.ndarray:
    """Log10 probability of each word."""
    if not words:
        return np.zeros(0)
    cells, starts = _read(words)
    return np.add.reduceat(chances[cells].astype(float), starts)
