"""Corpus likelihood under a hidden Markov language model.

Latent states emit the words of a text.  The most frequent words have an
emission probability of their own in each state; all others share one per band
of frequency, and within a band a word's share is its share of the band's
tokens.  So the trained parameters have a fixed size, while word counts stay in
a distributed table of any size.  Words not seen in training share one probability
by their spelling (``spelling``), so the texts' probabilities add up to at most 1.

Texts are read once: each is stored as numbers into the dictionary of its block
of documents.  Only these dictionaries are joined with the corpus counts.  Each
Baum-Welch round adds up expected counts per task and then across tasks; a
scaled forward recursion gives a text's exact likelihood.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import fold_of, read_documents
from paddock.llm.spelling import learn_spelling, spelled
from paddock.session import scratch_folder

END = b""  # the token after the last word; no word is empty
BLOCK_WORDS = 250_000  # distinct words after which a block of documents ends
OWN_SLOTS = 4096  # words with an emission probability of their own
BANDS = 64  # band b holds the other words with 2**(b-1) <= count < 2**b; band 0 unseen words
SLOTS = OWN_SLOTS + BANDS
PADDING = SLOTS  # emitted with certainty after a text has ended
CELLS = 1 << 18  # tokens, padding included, that are computed together


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def number_words(documents: DataFrame) -> DataFrame:
    """Encode (doc_id, text, learned) rows as word numbers, block by block.

    Gives a row per document (doc_id, learned, numbers) and one per block with
    its words and how often its learned documents hold each.  A-Z are lower-cased
    and ASCII white space separates words.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("block", pa.string()), ("doc_id", pa.int64()), ("learned", pa.bool_()), ("numbers", pa.binary()),
            ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64())),
        ])
        block, words, counts = uuid.uuid4().hex, _Numbers(), np.zeros(0, np.int64)
        dictionary = lambda: pa.RecordBatch.from_arrays(
            [pa.array([x], f.type) for x, f in zip([block, None, None, None, list(words), counts], schema, strict=True)], schema=schema
        )
        for batch in batches:
            rows = []
            for doc_id, text, learned in zip(*batch.columns, strict=True):
                tokens = (text.as_py() or "").encode().lower().split()
                tokens.append(END)
                numbers = np.array([words[token] for token in tokens], np.int32)
                if len(words) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(words), np.int64)])
                if learned.as_py():
                    counts += np.bincount(numbers, minlength=len(counts))
                rows.append((block, doc_id.as_py(), learned.as_py(), numbers.tobytes(), None, None))
                if len(words) > BLOCK_WORDS:
                    counts = counts[: len(words)]
                    yield dictionary()
                    block, words, counts = uuid.uuid4().hex, _Numbers(), np.zeros(0, np.int64)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if words:
            counts = counts[: len(words)]
            yield dictionary()

    return documents.select("doc_id", "text", "learned").mapInArrow(
        encode, "block string, doc_id bigint, learned boolean, numbers binary, words array<binary>, counts array<bigint>"
    )


def encode_corpus(documents: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Texts as emission slots, with their counts and unigram score, and the corpus totals.

    Takes (doc_id, text, learned) rows.  Both stages are written below the
    checkpoint folder, so a lost executor costs no more than its running tasks.
    """
    spark = documents.sparkSession
    folder = scratch_folder(spark, "hmm")
    number_words(documents).write.option("compression", "zstd").parquet(f"{folder}/numbers")
    numbered = spark.read.parquet(f"{folder}/numbers")
    entries = numbered.where("words IS NOT NULL").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    entries = entries.select("block", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counts = entries.where("n > 0").groupBy("word").agg(F.sum("n").alias("count"))
    counts.write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    own = counts.orderBy(F.desc("count"), "word").limit(OWN_SLOTS).collect()
    band = lambda count: F.lit(OWN_SLOTS) + F.length(F.bin(count))  # binary digits of the count
    slots = F.broadcast(spark.createDataFrame([(row.word, i) for i, row in enumerate(own)], "word binary, own int"))
    slotted = counts.join(slots, "word", "left").select("word", "count", F.coalesce("own", band(F.col("count"))).alias("slot"))
    masses, types, total, single = np.ones(SLOTS), 0, 0, 0
    for row in slotted.groupBy("slot").agg(F.sum("count").alias("mass"), F.count("*").alias("types"), F.sum((F.col("count") == 1).cast("int")).alias("single")).collect():
        masses[row.slot] = row.mass
        types, total, single = types + row.types, total + row.mass, single + row.single

    # Words seen once spell most like those not seen at all.
    chances = learn_spelling(counts.where("count = 1"))
    unseen = F.when(F.col("count").isNull(), F.col("word")).alias("unseen")
    found = entries.join(slotted, "word", "left").groupBy(F.col("block").alias("of_block")).agg(
        F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("slot", F.lit(OWN_SLOTS)).alias("slot"), unseen)).alias("found")
    )  # as many as the block has words, at most BLOCK_WORDS and one document's

    def look_up(texts: pa.Table, answer: pa.Table) -> pa.Table:
        columns = answer["found"].combine_chunks().flatten()
        place, count, slot = (columns.field(name).to_numpy(zero_copy_only=False) for name in ("place", "count", "slot"))
        new, spelling = count == 0, np.zeros(len(place))
        spelling[place[new]] = spelled(columns.field("unseen").filter(pa.array(new)).to_pylist(), chances)
        of = np.empty(len(place), np.int64)
        of[place] = np.arange(len(place))
        count, slot = count[of], slot[of]
        base = np.log10((count + 0.5) / (total + 0.5 * (types + 1)))
        within = np.where(count > 0, np.log10(np.maximum(count, 1) / masses[slot]), spelling)
        rows = []
        for numbers in texts["numbers"]:
            n = np.frombuffer(numbers.as_buffer(), np.int32)
            rows.append((len(n), int((count[n] > 0).sum()), base[n].sum(), within[n].sum(), slot[n].astype(np.uint16).tobytes()))
        types_ = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
        names = ["n_tokens", "n_known", "base_score", "within", "slots"]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([texts["doc_id"], texts["learned"], *(pa.array(c, t) for c, t in zip(columns, types_))], ["doc_id", "learned", *names])

    encoded = numbered.where("numbers IS NOT NULL").select("block", "doc_id", "learned", "numbers").groupBy("block").cogroup(
        found.groupBy("of_block")
    ).applyInArrow(look_up, "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, within double, slots binary")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/encoded")
    return spark.read.parquet(f"{folder}/encoded"), {"tokens": total, "unseen": max(single, 0.5) / max(total, 1)}


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray  # states by slots

    @classmethod
    def initial(cls, states: int, seed: int = 0) -> HiddenMarkovModel:
        """Random emissions, and states that tend to last."""
        emissions = np.random.default_rng(seed).gamma(0.5, size=(states, SLOTS)) + 0.01
        transitions = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), transitions, emissions / emissions.sum(1, keepdims=True))

    def _padded(self) -> np.ndarray:
        return np.vstack([self.emissions.T, np.ones(len(self.start))])

    def _forward(self, slots: np.ndarray, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled state probabilities and the scales, for a steps-by-texts table of slots."""
        states = np.empty((*slots.shape, len(self.start)), emissions.dtype)
        scales = np.empty(slots.shape, emissions.dtype)
        before = np.broadcast_to(self.start.astype(emissions.dtype), states.shape[1:])
        transitions = self.transitions.astype(emissions.dtype)
        for t, step in enumerate(slots):
            now = before * emissions[step]
            scales[t] = now.sum(1)
            now /= scales[t][:, None]
            states[t] = now
            before = now @ transitions
        return states, scales

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each text's slots."""
        result, emissions = np.zeros(len(texts)), self._padded()
        for chosen, slots in batches_of(texts):
            result[chosen] = np.log10(self._forward(slots, emissions)[1]).sum(0)
        return result

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected starts, transitions and emissions, one after the other, in one array."""
        k, emissions = len(self.start), self._padded().astype(np.float32)  # scaled, so single precision will do
        backward = self.transitions.T.astype(np.float32)
        start, moves, emitted = np.zeros(k), np.zeros((k, k)), np.zeros((k, SLOTS + 1))
        for _, slots in batches_of(texts):
            states, scales = self._forward(slots, emissions)
            after = np.ones(states.shape[1:], np.float32)
            for t in range(len(slots) - 1, 0, -1):
                ahead = after * emissions[slots[t]] / scales[t][:, None]
                inside = slots[t] != PADDING
                moves += states[t - 1][inside].T @ ahead[inside]
                states[t] *= after
                after = ahead @ backward
            states[0] *= after
            start += states[0].sum(0)
            for state in range(k):
                emitted[state] += np.bincount(slots.ravel(), states[:, :, state].ravel(), SLOTS + 1)
        return np.concatenate([start, (moves * self.transitions).ravel(), emitted[:, :SLOTS].ravel()])

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, unseen: float) -> HiddenMarkovModel:
        """Parameters for expected counts; every state gives unseen words the given probability."""
        start, moves, emitted = np.split(counts, [states, states + states**2])
        share = lambda table: table / table.sum(-1, keepdims=True)
        emissions = emitted.reshape(states, SLOTS) + 1e-3
        emissions[:, OWN_SLOTS] = 0
        emissions = share(emissions) * (1 - unseen)
        emissions[:, OWN_SLOTS] = unseen
        return cls(share(start + 1e-3), share(moves.reshape(states, states) + 1e-3), emissions)


def batches_of(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of similar length as padded steps-by-texts tables, with their positions in the list."""
    order = np.argsort([-len(text) for text in texts], kind="stable")
    at = 0
    while at < len(order):
        steps = len(texts[order[at]])
        chosen = order[at : at + max(1, CELLS // steps)]
        table = np.full((len(chosen), steps), PADDING, np.int64)
        for row, i in enumerate(chosen):
            table[row, : len(texts[i])] = texts[i]
        yield chosen, np.ascontiguousarray(table.T)
        at += len(chosen)


def _slots(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint16) for value in column]


def baum_welch_round(model: HiddenMarkovModel, encoded: DataFrame, unseen: float) -> HiddenMarkovModel:
    """One round over all given texts; expected counts are added up per task, then across tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            counts = model.expected_counts(_slots(batch.column("slots")))
            total = counts if total is None else total + counts
        if total is not None:
            item = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(total[item])], ["item", "n"])

    k = len(model.start)
    rows = encoded.select("slots").mapInArrow(count, "item bigint, n double").groupBy("item").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(k + k * k + k * SLOTS)
    counts[rows["item"].to_numpy()] = rows["n"].to_numpy()
    return HiddenMarkovModel.from_counts(counts, k, unseen)


def train(encoded: DataFrame, unseen: float, states: int = 8, warm_up_texts: int = 4000, warm_up_rounds: int = 12, rounds: int = 2) -> HiddenMarkovModel:
    """Fit a model to encoded texts.

    Rounds over a bounded part of the texts, warm_up_texts in the order of a
    hash of their ids, find a starting point; the parameters then come from
    rounds over all texts.
    """
    model = HiddenMarkovModel.initial(states)
    first = encoded.orderBy(F.xxhash64("doc_id"), "doc_id").select("slots").limit(warm_up_texts).repartition(8).checkpoint()
    for texts in [first] * warm_up_rounds + [encoded] * rounds:
        model = baum_welch_round(model, texts, unseen)
    return model


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every whole document, learned from the documents outside fold 1; one row per row.

    A null or empty text consists of the end token alone; very long ones are scored whole.
    """
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    encoded, totals = encode_corpus(documents.withColumn("learned", fold_of(F.col("doc_id")) != 1))
    model = train(encoded.where("learned"), totals["unseen"])

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for slots, within in batches:
            yield pa.array(model.log10_likelihoods(_slots(slots)) + within.to_numpy(zero_copy_only=False))

    return encoded.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        "base_score", F.arrow_udf(score, "double")("slots", "within").alias("score"),
    )
