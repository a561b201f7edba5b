"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF
vectors.  The index lists, for each term, the examples that hold it, in blocks
of examples, with the largest weight in each block.  These maxima bound the
similarity that a block can reach, so a search skips every block that cannot
enter the result and still returns the exact nearest examples.  The neighbours'
votes, weighted by similarity, are mapped to probabilities on the examples
themselves, each scored without its own vote.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.documents import bounded_sample, fold_of, read_documents
from paddock.session import checkpoint_root

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTH = 5
LEVELS = (2, 3, 5, 8)

NEIGHBOURS = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
RESULT = "struct<score:double,neighbours:array<struct<doc_id:bigint,similarity:double,toxic:int>>>"


def terms_of(word: str) -> tuple[str, ...]:
    """Terms of a word: the word, and for a longer one its first letters, which inflected forms share."""
    return (word, f"{word[:STEM_LENGTH]}*") if len(word) > STEM_LENGTH else (word,)


def term_counts(text: str | None, wanted: set[str] | None = None) -> Counter:
    """How often each term occurs in a text; of the plain terms only the wanted ones, if given.

    A term that occurs at least 2, 3, 5 or 8 times also counts as a term of its
    own ("stem* 5+"), because the cosine itself forgets how often a lone term occurs.
    """
    counts: Counter = Counter()
    for word, n in Counter(WORD.findall(text.lower()) if text else []).items():
        for term in terms_of(word):
            if wanted is None or term in wanted:
                counts[term] += n
    for term, n in list(counts.items()):
        for level in LEVELS:
            if n >= level:
                counts[f"{term} {level}+"] = 1
    return counts


class Vocabulary(dict):
    """Number of each term that the index knows."""

    def __init__(self, terms: list[str]):
        super().__init__((term, i) for i, term in enumerate(terms))
        self.plain = {term.split(" ")[0] for term in terms}

    def count(self, text: str | None) -> dict[int, int]:
        """How often each known term occurs in a text, by term number."""
        return {self[term]: n for term, n in term_counts(text, self.plain).items() if term in self}


@dataclass
class ExampleIndex:
    """Block-max inverted index over the unit TF-IDF vectors of labelled examples."""

    idf: np.ndarray
    starts: np.ndarray  # of the postings of each (term, block)
    examples: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray  # largest weight of each term in each block
    block: int

    @classmethod
    def build(cls, vectors: list[dict[int, int]], n_terms: int, block: int = 64) -> ExampleIndex:
        """Index of the given term counts; example numbers are list positions."""
        example = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
        term = np.array([t for v in vectors for t in v], np.int64)
        count = np.array([n for v in vectors for n in v.values()], np.float64)
        idf = np.log((1 + len(vectors)) / (1 + np.bincount(term, minlength=n_terms))) + 1
        weight = (1 + np.log(count)) * idf[term]
        norm = np.sqrt(np.bincount(example, weight**2, minlength=len(vectors)))
        weight = weight / norm[example]
        n_blocks = max(1, -(-len(vectors) // block))
        cell = term * n_blocks + example // block
        order = np.lexsort((example, cell))
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, cell, weight)
        starts = np.searchsorted(cell[order], np.arange(n_terms * n_blocks + 1))
        return cls(idf, starts, example[order], weight[order], maxima.reshape(n_terms, n_blocks), block)

    def _similarities(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = (terms[:, None] * self.maxima.shape[1] + blocks).ravel()
        lengths = self.starts[cells + 1] - self.starts[cells]
        ends = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(self.starts[cells] - ends + lengths, lengths)
        found, slot = np.unique(self.examples[at], return_inverse=True)
        return found, np.bincount(slot, self.weights[at] * np.repeat(np.repeat(weights, len(blocks)), lengths))

    def nearest(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest positive cosine, and these cosines, highest first.

        Of examples with equal cosines at the last place, any may be returned.
        """
        if not counts:
            return np.empty(0, np.int64), np.empty(0)
        terms = np.fromiter(counts, np.int64)
        weights = (1 + np.log(np.fromiter(counts.values(), np.float64))) * self.idf[terms]
        weights /= np.sqrt((weights**2).sum())
        bounds = weights @ self.maxima[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        found, similarity, done, step = np.empty(0, np.int64), np.empty(0), 0, 2
        while done < len(order):
            if len(found) == k and bounds[order[done]] <= similarity[-1] + 1e-12:
                break
            more, values = self._similarities(terms, weights, order[done : done + step])
            found, similarity = np.concatenate([found, more]), np.concatenate([similarity, values])
            best = np.lexsort((found, -similarity))[:k]
            found, similarity, done, step = found[best], similarity[best], done + step, step * 2
        return found, similarity


@dataclass
class ToxicityModel:
    """Labelled examples, their index and the calibration of votes."""

    vocabulary: Vocabulary
    index: ExampleIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray  # rows of the labelled table that each example stands for
    k: int = 15
    calibration: np.ndarray | None = None  # probability per tenth of the vote; last: no neighbour

    def neighbours(self, text: str | None, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Example numbers and cosines of a text's nearest examples."""
        found, similarity = self.index.nearest(self.vocabulary.count(text), self.k + (leave_out is not None))
        others = found != (-1 if leave_out is None else leave_out)
        return found[others][: self.k], similarity[others][: self.k]

    def vote(self, found: np.ndarray, similarity: np.ndarray) -> float | None:
        """Share of the neighbours' similarity that toxic ones hold; None without neighbours."""
        weight = similarity * self.weights[found]
        return float(weight @ self.toxic[found] / weight.sum()) if len(found) else None

    def probability(self, vote: float | None) -> float:
        """Calibrated probability for a vote, interpolated between the centres of the tenths."""
        if vote is None:
            return float(self.calibration[-1])
        return float(np.interp(vote, np.linspace(0, 1, 10), self.calibration[:-1]))


def calibrate(votes: list[float | None], toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of toxic rows per tenth of the vote, made non-decreasing, and without neighbours."""
    slot = np.array([10 if v is None else round(v * 9) for v in votes], np.int64)
    rows = np.bincount(slot, weights, minlength=11)
    hits = np.bincount(slot, weights * toxic, minlength=11)
    groups: list[list[float]] = []  # (toxic rows, rows, tenths) of neighbouring tenths with one share
    for tenth in range(10):
        groups.append([hits[tenth] + 0.5 * tenth / 9, rows[tenth] + 0.5, 1])
        while len(groups) > 1 and groups[-2][0] / groups[-2][1] >= groups[-1][0] / groups[-1][1]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last, strict=True)]
    shares = [share for hit, row, n in groups for share in [hit / row] * int(n)]
    return np.array([*shares, (hits[10] + 0.5 * toxic.mean()) / (rows[10] + 0.5)])


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = (Counter(), Counter())
        for toxic, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seen[toxic].update(term_counts(text).keys())
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)],
            ["term", "clean", "toxic"],
        )


def learn_toxicity(
    labelled: DataFrame,
    examples_per_label: int = 8192,
    max_terms: int = 20_000,
    min_association: float = 40.0,
    min_odds_ratio: float = 4.0,
) -> ToxicityModel | None:
    """Fit a model on (doc_id, text, toxic) rows; None if they lack either label.

    At most examples_per_label rows of each label are used, taken in the order
    of a hash of their ids.  Of examples with the same three longest words one
    is kept, since near copies are no independent evidence.  The vocabulary is
    the terms whose chi-squared association with the label is at least
    min_association, strongest first and at most max_terms.  These limits bound
    what each task holds.  Terms that change the odds of a label by less than
    min_odds_ratio, such as common words, are left out.
    """
    usable = labelled.where("text IS NOT NULL AND doc_id IS NOT NULL AND toxic IN (0, 1)")
    totals = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    chosen = F.broadcast(bounded_sample(usable, "toxic", examples_per_label))  # 2 * examples_per_label ids
    examples = usable.join(chosen, "doc_id", "left_semi").select(F.col("toxic").cast("int"), "text", "doc_id")
    words = F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))
    longest = F.slice(F.sort_array(F.transform(words, lambda w: F.struct(F.length(w), w)), asc=False), 1, 3)
    examples = examples.withColumn("longest", longest).dropDuplicates(["doc_id"]).dropDuplicates(["toxic", "longest"])
    examples = examples.drop("longest").checkpoint()
    sizes = {row.toxic: row["count"] for row in examples.groupBy("toxic").count().collect()}
    counts = (
        examples.select("toxic", "text").mapInArrow(_count_by_label, "term string, clean bigint, toxic bigint")
        .groupBy("term").agg(F.sum("clean").alias("a"), F.sum("toxic").alias("b"))
    )
    n, clean, toxic = sum(sizes.values()), sizes.get(0, 0), sizes.get(1, 0)
    held = F.col("a") + F.col("b")
    association = n * F.pow(F.col("b") * clean - F.col("a") * toxic, F.lit(2)) / (held * (n - held) * clean * toxic)
    odds_ratio = (F.col("b") + 0.5) * (clean - F.col("a") + 0.5) / ((F.col("a") + 0.5) * (toxic - F.col("b") + 0.5))
    terms = (
        counts.where((held < n) & (F.abs(F.log(odds_ratio)) >= math.log(min_odds_ratio))).withColumn("association", association)
        .where(F.col("association") >= min_association).orderBy(F.desc("association"), "term").limit(max_terms).collect()
    )
    vocabulary = Vocabulary([row.term for row in terms])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [vocabulary.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([list(c.items()) for c in counted], pa.map_(pa.int32(), pa.int32()))],
                ["doc_id", "toxic", "counts"],
            )

    rows = examples.mapInArrow(vectors, "doc_id bigint, toxic int, counts map<int,int>").collect()
    rows.sort(key=lambda row: (min(row.counts, default=len(vocabulary)), row.doc_id))  # like examples share blocks
    label = np.array([row.toxic for row in rows])
    model = ToxicityModel(
        vocabulary, ExampleIndex.build([row.counts for row in rows], len(vocabulary)),
        np.array([row.doc_id for row in rows]), label, np.array([totals[t] / sizes[t] for t in label]),
    )
    place = {doc_id: i for i, doc_id in enumerate(model.doc_ids.tolist())}

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            cast = [model.vote(*model.neighbours(text, place[i])) for i, text in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(cast, pa.float64())], ["doc_id", "vote"])

    cast = {row.doc_id: row.vote for row in examples.mapInArrow(votes, "doc_id bigint, vote double").collect()}
    model.calibration = calibrate([cast[i] for i in model.doc_ids.tolist()], label, model.weights)
    return model


def score_toxicity(text: Column, model: ToxicityModel | None, evidence: int = 3) -> Column:
    """Probability that a text is toxic, and its most similar labelled examples.

    Null, empty and unlike texts have no neighbours; they get the rate among
    examples without neighbours.  Without a model every text gets score 0.
    """

    def result(value: str | None) -> dict:
        if model is None:
            return {"score": 0.0, "neighbours": []}
        found, similarity = model.neighbours(value)
        nearest = [
            {"doc_id": int(model.doc_ids[i]), "similarity": float(s), "toxic": int(model.toxic[i])}
            for i, s in zip(found[:evidence], similarity)
        ]
        return {"score": model.probability(model.vote(found, similarity)), "neighbours": nearest}

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([result(t.as_py()) for t in batch], pa.struct([("score", pa.float64()), ("neighbours", NEIGHBOURS)]))

    return F.arrow_udf(score, RESULT)(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every whole document, learned from the labelled documents outside fold 0; one row per row."""
    documents = read_documents(spark, tables_dir, "doc_id", "text")
    checkpoint_root(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = learn_toxicity(documents.where(fold_of(F.col("doc_id")) != 0).join(labels, "doc_id"))
    return documents.select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), score_toxicity(F.col("text"), model).alias("found")
    ).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.neighbours"
    )
